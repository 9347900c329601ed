"""The distributed record scan equals a brute-force parse of each file."""

from __future__ import annotations

import os

import pytest

from tidyspark.sources import records
from csv_brute_force import parse_file


def _expected(file_lines_rows, dialect):
    by_file: dict[int, dict[int, str]] = {}
    for fid, no, line in file_lines_rows:
        by_file.setdefault(fid, {})[no] = line
    out = set()
    for fid, lines in by_file.items():
        ordered = [lines[k] for k in sorted(lines)]
        for rno, fields in enumerate(parse_file(ordered, dialect)):
            for fno, (value, _quoted) in enumerate(fields, start=1):
                out.add((fid, rno, fno, value))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    fl = spark.read.parquet(os.path.join(base, "file_lines.parquet"))
    got = {tuple(r) for r in records.csv_scan_text(fl).collect()}
    rows = [tuple(r) for r in fl.select("file_id", "line_no", "line").collect()]
    expected = _expected(rows, "dq")
    assert got == expected


@pytest.mark.parametrize("dialect", ["bs", "sq", "none"])
def test_other_dialects_match_brute_force(spark, base, dialect):
    fl = spark.read.parquet(os.path.join(base, "file_lines.parquet"))
    got = {(r.file_id, r.record_no, r.field_no, r.value)
           for r in records.scan_fields(fl, (dialect,)).collect()}
    rows = [tuple(r) for r in fl.select("file_id", "line_no", "line").collect()]
    assert got == _expected(rows, dialect)


def test_small_chunks_give_the_same_records(spark, base):
    fl = spark.read.parquet(os.path.join(base, "file_lines.parquet"))
    whole = {tuple(r) for r in records.csv_scan_text(fl).collect()}
    chunked = {tuple(r) for r in records.csv_scan_text(fl, chunk_lines=7).collect()}
    assert whole == chunked


def test_sparse_line_numbers_keep_chunks_small_and_records_right(spark):
    import datetime
    t = datetime.datetime(2024, 1, 1)
    # made-up upload for the test: line numbers a billion apart, with a value spanning lines
    texts = ["a,b", '1,"x', 'y"', "2,z", "", '3,"q""r"']
    rows = [(9, (i + 1) * 1_000_000_000, line, line.encode(), t) for i, line in enumerate(texts)]
    fl = spark.createDataFrame(rows, "file_id long, line_no long, line string, raw binary, ingested_at timestamp_ntz")
    states = records.line_states(fl, ("dq",), chunk_lines=2)
    assert states.select("record_no").distinct().count() == 5
    got = {tuple(r) for r in records.csv_scan_text(fl, chunk_lines=2).collect()}
    expected = _expected([(9, n, line) for _, n, line, _, _ in rows], "dq")
    assert got == expected


def test_lines_without_quote_marks_are_split_apart_from_the_rest(spark):
    lines = ["a|b", "1|", '"x|y"|2', '"open', "still", 'end"|3']
    fl = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], "file_id long, line_no long, line string")
    whole, rest = records._plain_lines(records.line_states(fl, ("dq",)))
    assert [r.fields for r in whole.orderBy("line_no").collect()] == [["a", "b"], ["1", ""]]
    assert sorted(r.line_no for r in rest.collect()) == [3, 4, 5, 6]
    found = {r.record_no: r["values"] for r in records.scan_records(fl, ("dq",)).collect()}
    assert found == {0: ["a", "b"], 1: ["1", None], 2: ["x|y", "2"], 3: ["open\nstill\nend", "3"]}
    filled = {(r.field_no, r.present, r.non_null) for r in records.filled_fields(fl, ("dq",)).collect()}
    assert filled == {(1, 3, 3), (2, 3, 2)}
