"""Plans that share one table give the results that each gives on its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tidyspark.plans import plan as planning
from tidyspark.plans.plan import Step

PLANS = {
    1: [Step("trim_whitespace", "city", "collapse"), Step("null_placeholders", "city"), Step("rename_column", "city", "town"), Step("change_case", "town", "upper")],
    2: [Step("trim_whitespace", "city", "collapse"), Step("cast_safe", "price", "double"), Step("drop_column", "note"), Step("fill_nulls", "note", "x")],
    3: [Step("explode_rows", "city"), Step("regex_replace", "city", "\\"), Step("format_dates", "ship_date", "bbbb")],
    4: [Step("flag_duplicates", "city"), Step("add_column", "price", "string", "1"), Step("bucket_values", "price", "10|50", "low|mid|high"), Step("fill_nulls", "price_size", "none")],
    5: [Step("flag_duplicates", "city"), Step("update_where", "is_duplicate", "true", "false"), Step("cast_strict", "price", "double"), Step("concat_columns", "city", "note", "-")],
}


@pytest.fixture(scope="module")
def sheet(spark):
    # made-up orders for the test
    cities = [" Rome", "rome", "Oslo", "N/A", None]
    rows = [(i, cities[i % 5], "free" if i % 8 == 0 else str(i % 40), "a" if i % 3 else None, "2024-01-05", "2024-01-04" if i % 10 == 0 else "2024-01-06") for i in range(80)]
    rows += [(100, *rows[7][1:]), (101, None, None, None, None, None)]
    return spark.createDataFrame(rows, "row_id long, city string, price string, note string, order_date string, ship_date string").repartition(3)


def test_ids_repeated_by_the_input_are_no_loss(spark):
    twice = spark.createDataFrame([(1,), (1,), (2,)], "row_id long")
    assert planning.rows_preserved(twice, twice.orderBy("row_id")).first().preserved
    swapped = spark.createDataFrame([(1,), (2,), (2,)], "row_id long")
    assert not planning.rows_preserved(twice, swapped).first().preserved
