"""Per-upload facts equal a brute-force computation over each file's lines."""

from __future__ import annotations

import datetime
import os
import re

import pytest

from pyspark.sql import functions as F

from tidyspark.functions.names import snake_case_columns, strict_columns
from tidyspark.sources import records, uploads
from csv_brute_force import parse_file

CODECS = [("UTF-8", "utf-8"), ("ISO-8859-1", "latin-1"), ("windows-1252", "cp1252"), ("ISO-8859-15", "iso8859_15"),
          ("IBM437", "cp437"), ("x-MacRoman", "mac_roman")]


def _files(fl):
    by_file: dict[int, dict[int, tuple]] = {}
    for r in fl.select("file_id", "line_no", "line", "raw").collect():
        by_file.setdefault(r.file_id, {})[r.line_no] = (r.line, bytes(r.raw))
    return {fid: [lines[k] for k in sorted(lines)] for fid, lines in by_file.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines_of(request, spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    fl = spark.read.parquet(os.path.join(base, "file_lines.parquet"))
    return fl, _files(fl)


def _score(recs):
    data = recs[1:]
    if not data:
        return 0, 0
    width = max(len(r) for r in data)
    score = 0
    for pos in range(width, 0, -1):
        nulls = sum(1 for r in data if len(r) < pos or r[pos - 1][0] is None)
        if nulls * 5 >= 4 * len(data):
            score += 1
        else:
            break
    return score, width


def test_dialect_select(lines_of):
    fl, files = lines_of
    got = {r.file_id: (r.dialect, r.score, r.width) for r in uploads.dialect_select(fl).collect()}
    expected = {}
    for fid, lines in files.items():
        texts = [t for t, _ in lines]
        best = None
        for d in records.DIALECT_ORDER:
            score, width = _score(parse_file(texts, d))
            if best is None or score < best[1]:
                best = (d, score, width)
        expected[fid] = best
    assert got == expected


def test_load_reconcile_and_damage(lines_of):
    fl, files = lines_of
    recon = {r.file_id: (r.source_lines, r.records, r.empty_records, r.extra_lines)
             for r in uploads.load_reconcile(fl).collect()}
    damage = {r.file_id: (r.lines, r.damaged_lines, r.unknown_fields) for r in uploads.encoding_damage(fl).collect()}
    for fid, lines in files.items():
        recs = parse_file([t for t, _ in lines], "dq")
        data = recs[1:]
        empty = sum(1 for r in data if all(v in (None, "") for v, _ in r))
        assert recon[fid] == (len(lines), len(data), empty, len(lines) - 1 - len(data))
        unknown = sum(1 for r in data for v, _ in r
                      if v is not None and re.sub(r"^\s+|\s+$", "", v).lower() == "unknown")
        assert damage[fid] == (len(lines), sum(1 for t, _ in lines if "�" in t), unknown)


def test_encoding_repair(lines_of):
    fl, files = lines_of
    got = {(r.file_id, r.line_no): (r.charset, r.line) for r in uploads.encoding_repair(fl).collect()}
    chosen = {k[0]: v[0] for k, v in got.items()}
    for fid, lines in files.items():
        raws = [raw for _, raw in lines]
        if raws and raws[0].startswith(b"\xef\xbb\xbf"):
            raws[0] = raws[0][3:]
        scores = []
        for _, codec in CODECS:
            texts = [r.decode(codec, errors="replace") for r in raws]
            scores.append((sum("�" in t for t in texts), sum(bool(re.search("[\x80-\x9f]", t)) for t in texts)))
        best = min(range(len(CODECS)), key=lambda i: (scores[i], i))
        want = CODECS[best][0] if scores[best] < scores[0] else "UTF-8"
        assert chosen[fid] == want, (fid, scores)
        codec = dict(CODECS)[want]
        first_no = min(k for (f, k) in got if f == fid)
        text = raws[0].decode(codec, errors="replace")
        assert got[(fid, first_no)][1] == (text[:-1] if text.endswith("\r") else text)


def test_header_names_examples(spark):
    # made-up header names for the test
    raw = ["OrderID", "Total Amount ($)", "2024 Sales", "%%", "OrderID", None]
    assert snake_case_columns(raw) == ["order_id", "total_amount", "2024_sales", "column_3", "order_id_1", "column_5"]
    assert strict_columns(raw) == ["orderid", "total_amount", "col_2024_sales", "column_3", "orderid_1", "column_5"]
    df = spark.createDataFrame([(1, 0, i + 1, v) for i, v in enumerate(raw)],
                               "file_id long, record_no long, field_no int, value string")
    snake = [r.name for r in uploads.header_names(df, "snake").orderBy("position").collect()]
    strict = [r.name for r in uploads.header_names(df, "strict").orderBy("position").collect()]
    assert snake == snake_case_columns(raw)
    assert strict == strict_columns(raw)


def test_repeated_names_take_the_smallest_free_suffix(spark):
    raw = ["a", "a", "a_1", "a"]
    assert snake_case_columns(raw) == ["a", "a_1", "a_1_1", "a_2"]
    df = spark.createDataFrame([(1, 0, i + 1, v) for i, v in enumerate(raw)],
                               "file_id long, record_no long, field_no int, value string")
    assert [r.name for r in uploads.header_names(df).orderBy("position").collect()] == ["a", "a_1", "a_1_1", "a_2"]


def test_header_only_file_and_upload_without_lines(spark):
    t = datetime.datetime(2024, 5, 1)
    # made-up uploads for the test: file 1 is a header only, file 2 has no lines at all
    lines = spark.createDataFrame([(1, 1, "a,b,c\r", b"a,b,c\r", t), (3, 1, "x;y", b"x;y", t), (3, 2, "1;2", b"1;2", t)],
                                  "file_id long, line_no long, line string, raw binary, ingested_at timestamp_ntz")
    files = spark.createDataFrame([(1, "h.csv", t), (2, "none.csv", t), (3, "s.csv", t)],
                                  "file_id long, file_name string, uploaded_at timestamp_ntz")
    recon = {r.file_id: r for r in uploads.load_reconcile(lines).collect()}
    assert (recon[1].source_lines, recon[1].records, recon[1].extra_lines, recon[1].warn) == (1, 0, 0, False)
    health = {r.file_id: r for r in uploads.upload_health(files, lines).collect()}
    assert (health[2].separator, health[2].dialect, health[2].charset, health[2].source_lines) == (None, None, None, 0)
    assert (health[3].separator, health[3].records) == (";", 1)
    choice = {r.file_id: (r.dialect, r.score, r.width) for r in uploads.dialect_select(lines).collect()}
    assert choice[1] == ("dq", 0, 0)


def test_damage_is_judged_from_bytes_as_from_decoded_text(spark):
    lines = spark.createDataFrame([(bytearray([65, b]),) for b in range(256)], "raw binary").withColumn("utf8", F.decode("raw", "ISO-8859-1"))
    for charset in uploads.CHARSETS[1:]:
        decoded = uploads._decoded(F.col("raw"), F.col("utf8"), charset)
        bad, control = uploads._damage(F.col("raw"), F.col("utf8"), charset)
        differing = lines.filter((bad != decoded.contains("\ufffd")) | (control != decoded.rlike("[\\x{80}-\\x{9F}]")))
        assert differing.count() == 0, charset
