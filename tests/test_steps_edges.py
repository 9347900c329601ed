"""Edge cases of the guarded expressions and cleaning steps on small rows built here."""

from __future__ import annotations

import datetime

import pytest

from tidyspark.functions import dates, text
from tidyspark.operators import steps, structure


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"row_id long, {name} string")


def col_values(df, name):
    return [r[name] for r in df.orderBy("row_id").collect()]


def test_num_accepts_only_plain_finite_decimals(spark):
    values = ["12", " 12.50 ", "1.", ".5", "+3e2", "1d", "0x1p3", "1_000", "nan", "inf", "1e999", "$100", "1,000",
              "12\n", " 12 ", "\t12", None, ""]
    df = one_col(spark, values).select("row_id", text.num("v").alias("n"))
    assert col_values(df, "n") == [12.0, 12.5, 1.0, 0.5, 300.0, None, None, None, None, None, None, None, None,
                                   None, 12.0, None, None, None]


def test_strip_removes_space_separators_only(spark):
    df = one_col(spark, ["  a b  ", "\ta\t", " x\n"]).select("row_id", text.strip("v").alias("s"))
    assert col_values(df, "s") == ["a b", "\ta\t", "x\n"]


def test_whole_number_casts(spark):
    df = one_col(spark, ["5", "5.0", "1.5", "1e2", "9223372036854775808", "-2147483649", "abc"])
    out = df.select("row_id", text.whole_bigint("v").alias("b"), text.whole_int("v").alias("i"))
    rows = out.orderBy("row_id").collect()
    assert [r.b for r in rows] == [5, 5, None, 100, None, -2147483649, None]
    assert [r.i for r in rows] == [5, 5, None, 100, None, None, None]


def test_date_formats_are_strict_and_valid(spark):
    values = ["2024-1-5", "1/2/2024", "13/2/2024", "2023-02-30", "2024/01/05", "5-Jan-2024", "January 5, 2024",
              "Jan 5, 2024", "1/2/99", "1/2/68", "Jan 16 2023", "2024-01-05 junk", "2024-01-05 10:00", "2024-01/05"]
    df = one_col(spark, values)
    std = col_values(df.select("row_id", dates.standardize_text("v").alias("s")), "s")
    assert std == ["2024-01-05", "2024-01-02", "2024-02-13", "2023-02-30", "2024-01-05", "5-Jan-2024",
                   "2024-01-05", "2024-01-05", "1999-01-02", "2068-01-02", "Jan 16 2023", "2024-01-05 junk",
                   "2024-01-05 10:00", "2024-01/05"]
    day = col_values(df.select("row_id", dates.day("v").alias("d")), "d")
    assert day[0] == datetime.date(2024, 1, 5)
    assert day[4] == datetime.date(2024, 1, 5)
    assert day[11] is None and day[12] == datetime.date(2024, 1, 5) and day[13] is None
    assert col_values(df.select("row_id", dates.parse_format("v", "d_mon_y").alias("d")), "d")[5] == \
        datetime.date(2024, 1, 5)


def test_standardize_is_idempotent(spark):
    df = one_col(spark, ["3/4/2020", "2020-3-4", "bad", None, "31/12/2020"])
    once = steps.standardize_dates(df, "v")
    twice = steps.standardize_dates(once, "v")
    assert col_values(once, "v") == col_values(twice, "v")


def test_title_case_and_booleans(spark):
    df = one_col(spark, ["n/a", "sales ", "rESEARCH and dev", " it", None])
    assert col_values(steps.title_case(df, "v"), "v") == ["N/A", "Sales ", "Research And Dev", " IT", None]
    b = one_col(spark, ["YES", "f", " yes", "maybe", "1", None])
    assert col_values(steps.normalize_booleans(b, "v"), "v") == ["true", "false", None, None, "true", None]


def test_eras(spark):
    # made-up founding years for the test
    df = one_col(spark, ["44 BC", "AD1066", "500 b.c.e.", "1999", "France", " 12 ce ", "B.C 7", None], "founded")
    out = structure.era_extract(df, "founded").orderBy("row_id").collect()
    assert [r.founded for r in out] == ["44", "1066", "500", "1999", "France", "12", "7", None]
    assert [r.era for r in out] == ["BC", "AD", "b.c.e.", None, None, "ce", "B.C", None]
    det = structure.era_detect(df.withColumnRenamed("founded", "founded")).first()
    assert (det.total, det.era_rows, det.bc_rows, det.ad_rows) == (7, 5, 3, 2)
    assert det.samples == ["44 BC", "AD1066", "500 b.c.e.", " 12 ce ", "B.C 7"]


def test_flag_duplicates_groups_nulls_and_keeps_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "a"), (4, None), (5, "b"), (6, "A")],
                               "row_id long, k string")
    out = steps.flag_duplicates(df, ["k"])
    assert out.count() == 6
    assert col_values(out, "is_duplicate") == [False, False, True, True, False, False]


def test_cast_strict_refuses_and_cast_safe_nulls(spark):
    df = one_col(spark, ["1", "2", "x"])
    with pytest.raises(steps.StepFailed) as e:
        steps.cast_strict(df, "v", "bigint")
    assert e.value.failures == 1
    assert col_values(steps.cast_safe(df, "v", "bigint"), "v") == [1, 2, None]


def test_missing_column_is_an_error_listing_columns(spark):
    df = one_col(spark, ["1"])
    with pytest.raises(steps.ColumnNotFound) as e:
        steps.drop_column(df, "nope")
    assert "row_id" in str(e.value) and "v" in str(e.value)
    with pytest.raises(steps.ColumnNotFound):
        steps.rename_column(df, "nope", "x")


def test_symbols_words_rounding_and_bands(spark):
    df = one_col(spark, ["$85,000", "50%", "85k", " three ", "1.005", "-2.5", None])
    assert col_values(steps.strip_number_symbols(df, "v"), "v") == ["85000", "50", "85k", " three ", "1.005",
                                                                   "-2.5", None]
    assert col_values(steps.number_words(df, "v"), "v") == ["$85,000", "50%", "85k", "3", "1.005", "-2.5", None]
    assert col_values(steps.round_values(df, "v", 2), "v") == [None, None, None, None, 1.01, -2.5, None]
    bands = steps.bucket_values(one_col(spark, ["99.99", "100", "9999", "10000", "x"]), "v",
                                [100, 1000, 10000], ["small", "medium", "large", "huge"])
    assert col_values(bands, "size") == ["small", "medium", "large", "huge", "unknown"]


def test_epoch_seconds_ignores_session_time_zone(spark):
    df = one_col(spark, ["1970-01-02", "2024-01-01 00:00:01", "2024-1-1", "2024-02-30"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = col_values(steps.epoch_seconds(df, "v", "e"), "e")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [86400.0, 1704067201.0, None, None]


def test_empty_and_all_null_inputs(spark):
    empty = spark.createDataFrame([], "row_id long, a string, b string")
    assert structure.detect_overflow("t", empty).verdict is False
    assert structure.drop_empty_rows(empty).count() == 0
    nulls = spark.createDataFrame([(1, None, None), (2, None, "x")], "row_id long, a string, b string")
    assert structure.drop_empty_rows(nulls).count() == 1
