"""Text rules that must hold for every character."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from tidyspark.functions import dates, text


def test_strip_removes_every_space_separator_and_nothing_else(spark):
    spaces = [chr(i) for i in range(0x10000) if unicodedata.category(chr(i)) == "Zs"]
    assert sorted(text.SPACES) == spaces
    rows = [(f"{s}{s}a{s}b{s}", f"a{s}b") for s in spaces] + [("\ta\n", "\ta\n"), ("  ", ""), ("", ""), (None, None)]
    got = spark.createDataFrame(rows, "v string, expected string").select(text.strip("v").alias("v"), "expected").collect()
    assert all(r.v == r.expected for r in got)


def test_dates_of_every_format_are_found_with_short_days(spark):
    written = ["2024-3-5", "3/5/2024", "25/3/2024", "3-5-2024", "2024/3/5", "25-3-2024", "March 5, 2024", "Mar 5, 2024", "3/5/24", "25/3/24", " 2024-3-5 "]
    got = spark.createDataFrame([(w,) for w in [*written, "room 7", "5", "1234"]], "v string").select(F.col("v"), dates.standardize_text("v").alias("iso")).collect()
    assert {r.v: r.iso for r in got} == {w: "2024-03-25" if "25" in w else "2024-03-05" for w in written} | {"room 7": "room 7", "5": "5", "1234": "1234"}
