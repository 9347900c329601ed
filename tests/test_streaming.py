"""The line ingest is exactly-once across restarts and keeps late and repeated deliveries once."""

from __future__ import annotations

import datetime
import os

from tidyspark.streaming import ingest


def _lines(spark, rows):
    return spark.createDataFrame(rows, ingest.LINES_SCHEMA)


def test_restart_resumes_without_loss_or_double_count(spark, scratch):
    t0 = datetime.datetime(2024, 1, 1)
    src = os.path.join(scratch, "src")
    # made-up upload lines for the test
    first = [(1, n, f"line {n}", f"line {n}".encode(), t0 + datetime.timedelta(minutes=n)) for n in range(1, 6)]
    _lines(spark, first).write.parquet(os.path.join(src, "part1"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    out = ingest.ingest_once(spark, os.path.join(src, "*"), table, ckpt)
    assert out.count() == 5
    # a restart with new files: a repeat of line 2 and line 3, and a line that arrives days late
    late = [(1, 2, "line 2", b"line 2", t0 + datetime.timedelta(days=3)),
            (1, 3, "line 3", b"line 3", t0 - datetime.timedelta(days=1)),
            (2, 1, "other", b"other", t0 + datetime.timedelta(days=9))]
    _lines(spark, late).write.parquet(os.path.join(src, "part2"))
    out = ingest.ingest_once(spark, os.path.join(src, "*"), table, ckpt)
    got = {(r.file_id, r.line_no): (r.deliveries, r.first_ingested_at) for r in out.collect()}
    assert len(got) == 6
    assert got[(1, 2)] == (2, t0 + datetime.timedelta(minutes=2))
    assert got[(1, 3)] == (2, t0 - datetime.timedelta(days=1))
    assert got[(2, 1)][0] == 1
    # running again with nothing new changes nothing
    again = ingest.ingest_once(spark, os.path.join(src, "*"), table, ckpt)
    assert {(r.file_id, r.line_no): (r.deliveries, r.first_ingested_at) for r in again.collect()} == got
