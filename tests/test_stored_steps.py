"""Steps read from stored plans, with expected values written out."""

import pytest

from tidyspark.operators import audit
from tidyspark.plans.plan import Step, apply_plan
from tidyspark.plans.standard import auto_plan
from tidyspark.sources.loader import staff_layout


def test_stored_update_replaces_the_old_value(spark):
    df = spark.createDataFrame([(1, " people "), (2, "HR"), (3, None)], "row_id long, department string")
    result = apply_plan(df, [Step("update_where", "department", "People", "Human Resources")])
    assert [r.department for r in result.table.orderBy("row_id").collect()] == ["Human Resources", "HR", None]


@pytest.mark.parametrize("op, pattern, group", [("regex_replace", "(", ""), ("regex_extract", "[0-9", "0"), ("regex_extract", "[0-9]+", "3")])
def test_bad_pattern_is_logged_and_later_steps_run(spark, op, pattern, group):
    df = spark.createDataFrame([(1, " a1 ")], "row_id long, code string")
    result = apply_plan(df, [Step(op, "code", pattern, group), Step("trim_whitespace", "code")])
    assert [entry[3] for entry in result.log] == ["error", "ok"]
    assert result.table.first().code == "a1"


def test_rare_number_words_and_symbols_enter_the_plan(spark):
    """Seven more common pollutants stand before the one word and the one symbol."""
    values = [str(i) for i in range(200)] + [f"junk{i % 7}" for i in range(21)] + ["three", "$5"]
    df = spark.createDataFrame(list(enumerate(values)), "row_id long, amount string")
    steps = {s.op for s in auto_plan("sheet", df).steps if s.target == "amount"}
    assert {"number_words", "strip_number_symbols"} <= steps


def test_outliers_of_a_replaced_table(spark, scratch):
    path = f"{scratch}/numbers.parquet"
    for top in (100, 1000):
        spark.range(1, top + 1).selectExpr("id row_id", "cast(id as string) v").union(spark.createDataFrame([(top + 1, "99999")], "row_id long, v string")).write.mode("overwrite").parquet(path)
        rows = audit.outlier_counts(spark, {"t": spark.read.parquet(path)}).collect()
        assert [(r.column_name, r.upper_fence, r.outliers) for r in rows] == [("v", {100: 151.0, 1000: 1501.0}[top], 1)]


def test_unknown_staff_column_does_not_replace_a_named_one(spark):
    names = ["id", "full_name", "nickname", "email", "phone", "column_6", "department", "salary"]
    headers = spark.createDataFrame([(1, i, n) for i, n in enumerate(names, 1)], "file_id long, position int, name string")
    fields = {r.position: r.field for r in staff_layout(headers).collect()}
    assert fields[4] == "email_address" and 3 not in fields
