"""Every report with a reference SQL file matches DuckDB on the same tables."""

import os
from pathlib import Path

import pytest

from churnwise.plans import queries, warehouse_run
from churnwise.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows

SQL_DIR = Path(queries.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def resolve(name):
    """The report or job of that name: reports as named, jobs with a ``_job`` suffix."""
    for module, suffix in ((queries, ""), (streaming_jobs, ""), (warehouse_run, "_job")):
        found = getattr(module, name + suffix, None)
        if callable(found):
            return found
    raise LookupError(name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR", ""), scale)
    if not os.environ.get("TEST_DATA_DIR") or not os.path.isdir(folder):
        pytest.skip("test data not available")
    df = resolve(name)(spark, folder)
    assert_same_rows(df, (SQL_DIR / f"{name}.sql").read_text(), folder)
