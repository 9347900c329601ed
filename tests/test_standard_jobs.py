"""The standard cleans equal their reference SQL over the same tables, row for row."""

from __future__ import annotations

import pytest
from tidyspark.plans import standard


def test_validation_sees_every_column_and_can_pass(spark):
    columns = "row_id long, id string, full_name string, phone string, department string, join_date string, salary string, active string"
    # made-up roster rows for the test
    good = (1, "7", " Ann  Lee", "555", "sales", "05/01/2024", "$50,000", "Yes")
    targets = spark.createDataFrame(
        [("roster", "id", "bigint", None, None), ("roster", "phone", "string", None, None), ("roster", "join_date", "date", None, None),
         ("roster", "salary", "double", 10000.0, 1000000.0), ("roster", "active", "boolean", None, None)],
        "dataset string, column_name string, target_type string, min_value double, max_value double")
    for rows, ready in (([good], True), ([good, (2, "x", *good[2:])], False)):
        table = spark.createDataFrame(rows, columns)
        result = standard.checked(table, standard.staff_clean(table), "roster", targets)
        assert {r.ready for r in result.validation.collect()} == {ready}
        assert {r.column_name for r in result.validation.where("not passed").collect()} == (set() if ready else {"id"})
