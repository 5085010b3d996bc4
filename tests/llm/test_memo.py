"""Python tasks give back the memory that they no longer use."""

from __future__ import annotations

import pyarrow as pa

from gaugeqc.llm import arrow_text, jaccard_join, line_dedup
from gaugeqc.llm.memo import release_memory


def test_released_memory_is_rebuilt_when_needed():
    texts = pa.array(["one two three " * 10_000, None, "four"])
    before = arrow_text.word_hashes(texts)[0]
    assert len(arrow_text._POWERS) > 100_000
    release_memory()
    assert len(arrow_text._POWERS) == 1
    assert (arrow_text.word_hashes(texts)[0] == before).all()


def test_tasks_leave_no_stored_powers_behind(spark, make, folder):
    docs = make(["one two three four five six " * 1000, "another text of six words here\n" * 1000])

    def stored(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"powers": [len(arrow_text._POWERS)]})

    for step in (jaccard_join.jaccard_join, line_dedup.remove_repeated_lines):
        assert step(docs, f"{folder}/{step.__name__}").count() == 2
        # Spark gives these tasks the Python processes of the ones before.
        left = spark.range(0, 32, 1, 32).mapInArrow(stored, "powers long").collect()
        assert {row.powers for row in left} == {1}
