"""Each cleaning job equals its reference SQL over the same tables, row for row."""

from __future__ import annotations

import pytest

from tidyspark.jobs import cleaning
from conftest import assert_same_rows, rows_of_duck, rows_of_spark

JOBS = [name[:-4].lower() for name in dir(cleaning) if name.endswith("_SQL")]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, duck, base, job):
    df = getattr(cleaning, job)(spark, base)
    expected = rows_of_duck(duck, getattr(cleaning, job.upper() + "_SQL"))
    assert_same_rows(rows_of_spark(df), expected)
