"""Each profiling and audit job equals its reference SQL over the same tables."""

from __future__ import annotations

import pytest

from tidyspark.jobs import auditing
from conftest import assert_same_rows, rows_of_duck, rows_of_spark

JOBS = sorted(name[:-4].lower() for name in dir(auditing) if name.endswith("_SQL") and not name.startswith("_"))


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, duck, base, job):
    df = getattr(auditing, job)(spark, base)
    expected = rows_of_duck(duck, getattr(auditing, job.upper() + "_SQL"))
    assert_same_rows(rows_of_spark(df), expected)
