"""Uploads of one layout become one typed table."""

from __future__ import annotations

import datetime
import os

from tidyspark.sources import datasets


def _lines(spark, files):
    rows = [(f, no, line, line.encode()) for f, text in files.items() for no, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string, raw binary")


def test_types_counts_and_tables(spark, scratch):
    # made-up uploads for the test: two of one layout, one of another, one without records
    files = {
        1: 'ID,Big,Open,Day,At,Note\n1,9007199254740993,TRUE,2024-02-29,2024-01-01 10:00:00, x\n5.0,-2,false,,2024-01-02 00:00:00,x\n1,2\n"a\nb",1',
        2: "id,big,open,day,at,note\n 5 ,2,,2023-01-01,,",
        3: "id,big\n1,2023-02-29\n-0.0,2\n0,2",
        4: "only,header",
    }
    found = datasets.merge_uploads(_lines(spark, files))
    first, second = "id,big,open,day,at,note", "id,big"
    assert sorted(tuple(r) for r in found.columns.collect()) == sorted([
        (first, 1, "id", "double", 2, 3, 2, 3, 2), (first, 2, "big", "bigint", 2, 3, 2, 3, 3), (first, 3, "open", "boolean", 2, 3, 2, 2, 2),
        (first, 4, "day", "date", 2, 3, 2, 2, 2), (first, 5, "at", "timestamp", 2, 3, 2, 2, 2), (first, 6, "note", "string", 2, 3, 2, 2, 2),
        (second, 1, "id", "double", 1, 3, 0, 3, 2), (second, 2, "big", "string", 1, 3, 0, 3, 2),
        ("only,header", 1, "only", "string", 1, 0, 0, 0, 0), ("only,header", 2, "header", "string", 1, 0, 0, 0, 0)])
    paths = datasets.write_datasets(found, os.path.join(scratch, "out"))
    rows = spark.read.parquet(paths[first]).orderBy("file_id", "record_no").collect()
    assert tuple(rows[0]) == (1, 1, 1.0, 9007199254740993, True, datetime.date(2024, 2, 29), datetime.datetime(2024, 1, 1, 10), " x")
    assert [r.file_id for r in rows] == [1, 1, 2] and spark.read.parquet(paths["only,header"]).count() == 0
    malformed = spark.read.parquet(os.path.join(scratch, "out", "malformed")).orderBy("record_no").collect()
    assert [(r.file_id, r.record_no, r.text) for r in malformed] == [(1, 3, "1,2"), (1, 4, '"a\nb",1')]


def test_text_is_not_converted_to_count_it(spark):
    recs = spark.createDataFrame([("a,b,c", v) for v in (["1", "x", None], ["01", "x ", None], ["+1", "1", None])], "layout string, values array<string>")
    kinds = datasets.column_types(recs)
    assert sorted(map(tuple, kinds.collect())) == [("a,b,c", 0, "bigint", 3, 3), ("a,b,c", 1, "string", 3, 3)]
    assert [tuple(r) for r in datasets.converted_counts(recs, kinds).collect()] == [("a,b,c", 0, 1)]


def test_types_merge_in_any_order(spark):
    values = [["true", "1"], ["1", "2024-01-01"], ["+7", "7."], ["99999999999999999999"], ["2024-02-30"], [], ["FALSE", " true "]]
    df = spark.createDataFrame([(i, v) for i, vs in enumerate(values) for v in vs or [None]], "i int, v string")
    bits = df.where("v is not null").groupBy("i").agg({"v": "count"}).select("i")
    merged = df.selectExpr("i", "v").groupBy("i").agg(datasets.F.bit_and(datasets.F.when(df.v.isNotNull(), datasets.possible_types(df.v))).alias("bits"))
    found = {r.i: r.t for r in merged.select("i", datasets.merged_type(datasets.F.col("bits")).alias("t")).collect()}
    assert found == {0: "string", 1: "string", 2: "double", 3: "double", 4: "string", 5: "string", 6: "boolean"} and bits.count() == 6
