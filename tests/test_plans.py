"""Plans keep every row, log failed and blocked steps, and preview what apply produces."""

from __future__ import annotations

import pytest

from tidyspark.plans import plan as planning
from tidyspark.plans.plan import Step


@pytest.fixture()
def table(spark):
    # made-up roster rows for the test
    rows = [(i, f" dept{i % 3} ", str(1000 * i) if i % 4 else "N/A", "x" if i % 5 == 0 else None) for i in range(1, 31)]
    return spark.createDataFrame(rows, "row_id long, department string, salary string, extra string")


def test_bad_step_is_logged_and_skipped(table):
    steps = [Step("trim_whitespace", "department", "collapse"), Step("null_placeholders", "missing_col"),
             Step("explode_rows", "department"), Step("unknown_op", "salary"), Step("cast_safe", "salary", "double")]
    result = planning.apply_plan(table, steps)
    assert [e[3] for e in result.log] == ["ok", "error", "blocked", "error", "ok"]
    assert "available columns" in result.log[1][4]
    assert result.table.count() == table.count()
    assert result.table.filter("salary IS NULL").count() == 7


def test_preview_equals_apply_on_the_previewed_rows(table):
    steps = [Step("flag_duplicates", "department"), Step("title_case", "department", "3")]
    rows, log = planning.preview(table, steps, rows=10)
    applied = {r.row_id: r for r in planning.apply_plan(table, steps).table.collect()}
    got = rows.orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(1, 11))
    for r in got:
        assert r.after["department"] == applied[r.row_id].department
        assert r.after["is_duplicate"] == str(applied[r.row_id].is_duplicate).lower()


def test_impact_counts_changed_rows_per_step(table):
    steps = [Step("trim_whitespace", "department"), Step("null_placeholders", "salary"),
             Step("drop_column", "extra")]
    counts, log = planning.impact(table, steps)
    row = counts.first().asDict()
    assert row == {"s1": 30, "s2": 7, "s3": 6}


def test_rows_preserved_detects_loss_additions_and_repeats(table):
    ok = planning.rows_preserved(table, table.select("*")).first()
    assert ok.preserved
    lost = planning.rows_preserved(table, table.filter("row_id > 2")).first()
    assert (lost.lost_ids, lost.added_ids, lost.preserved) == (2, 0, False)
    doubled = planning.rows_preserved(table, table.unionByName(table.filter("row_id = 1"))).first()
    assert (doubled.repeated_ids, doubled.preserved) == (1, False)
    with pytest.raises(planning.RowsNotPreserved):
        planning.require_rows_preserved(table, table.filter("row_id > 2"))


def test_follow_up_sql_and_errors(spark, table):
    out = planning.run_sql(spark, "SELECT count(*) AS n FROM {t}", {"t": table}).first()
    assert out.n == 30
    with pytest.raises(ValueError) as e:
        planning.run_sql(spark, "SELECT nope FROM {t}", {"t": table})
    assert "department" in str(e.value)
    with pytest.raises(Exception):
        planning.run_sql(spark, "DROP TABLE x", {"t": table})


def test_page_bounds_and_total(table):
    page = planning.page(table, offset=25, limit=10).collect()
    assert [r.row_id for r in page] == [26, 27, 28, 29, 30]
    assert {r.total_rows for r in page} == {30}
    with pytest.raises(ValueError):
        planning.page(table, limit=501)
