import os

import pytest


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make(spark):
    """Documents (doc_id, text, lang) from texts, in several partitions."""

    def build(texts, **more):
        rows = [(i, text, *(v[i] for v in more.values())) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in more)).repartition(3)

    return build
