"""Every job with a reference SQL statement must return exactly the rows that SQL states."""

from __future__ import annotations

import os

import pytest

from gaugeqc.plans import load, policy, quality, reference_sql, views
from tests.compare import assert_same, duck_for

MODULES = (quality, policy, views, load)


def _job(name):
    for m in MODULES:
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    return None


CASES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(reference_sql)
    if n.endswith("_SQL") and _job(n[: -len("_SQL")].lower()) is not None
)
FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    assert_same(_job(name)(spark, path), duck_for(path), sql, f"{name}@{folder}")
