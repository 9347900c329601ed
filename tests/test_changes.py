"""The change log names every changed cell, and puts the old values back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidyspark.plans import changes, standard
from tidyspark.plans.plan import Step, apply_plan
from tidyspark.tables import read_table


def test_expected_changes(spark):
    # made-up employees for the test
    schema = "row_id long, id string, department string, full_name string, join_date string, salary string, active string"
    rows = [(1, "7", "sales", " Jo  Hu", "01/02/2024", "$5", "Yes"), (2, "8", "N/A", "Al", "2024-01-02 10:00", "12.50", "maybe"), (3, None, None, None, "soon", None, "0")]
    log = changes.change_log(spark.createDataFrame(rows, schema), standard.staff_clean)
    assert sorted(tuple(r) for r in log.cells.collect()) == [
        (1, "department", "sales", "Sales", False), (1, "full_name", " Jo  Hu", "Jo Hu", False), (1, "join_date", "01/02/2024", "2024-01-02", False),
        (1, "salary", "$5", "5.0", False), (2, "active", "maybe", None, True), (2, "department", "N/A", None, False),
        (2, "join_date", "2024-01-02 10:00", None, True), (3, "join_date", "soon", None, True)]
    assert {r.column_name: (r.changed_values, r.lost_values) for r in log.report.collect()}["join_date"] == (3, 2)


@pytest.mark.parametrize("name, clean", [("staff_roster", standard.staff_clean), ("order_sheet", standard.order_clean)])
def test_old_values_restore_the_table(spark, base, name, clean):
    before = read_table(spark, base, name)
    cells = changes.change_log(before, clean).cells
    columns = [c for c in before.columns if c != "row_id"]
    restored = changes.undone(clean(before), cells, columns)
    differing = restored.join(before.select("row_id", F.struct(*columns).alias("old")), "row_id")
    for c in columns:
        wrong = differing.where(~F.col(c).eqNullSafe(F.col(f"old.{c}")))
        # values that count as unchanged may be written in another way, as 12.5 for 12.50
        assert wrong.join(cells.where(F.col("column_name") == c), "row_id", "left_semi").count() == 0
        assert wrong.where(f"{c} is null or old.{c} is null").count() == 0
    assert restored.count() == before.count()


def test_bad_patterns_and_date_formats_are_logged(spark):
    df = spark.createDataFrame([(1, "a1", "01/02/2024")], "row_id long, a string, d string")
    plan = [Step("regex_replace", "a", "1\\", ""), Step("format_dates", "d", "MM/dd/yyyy", "bbb"), Step("format_dates", "d", "{x", "yyyy"), Step("change_case", "a", "upper")]
    result = apply_plan(df, plan)
    assert [entry[3] for entry in result.log] == ["error", "error", "error", "ok"]
    assert result.table.first().a == "A1"
