"""Loading files by path equals parsing each file's bytes with a plain parser."""

from __future__ import annotations

import os
from urllib.parse import unquote

from csv_brute_force import parse_file
from tidyspark.sources import folder

# made-up files for the test
FILES = {
    "plain.csv": b'Order ID,Total ($)\n1,"a, b"\n\n2,\n,\n3,"x\ny",spilled\n',
    "latin.csv": "Name;Stadt\r\nZoë;Köln\r\n'x;y';z".encode("latin-1"),
    "bom.csv": "﻿\"a\"\tb\n1\t2\n".encode(),
    "header only.csv": b"a|b",
    "empty.csv": b"",
    "long.csv": b"n,n\n" + b"".join(b'%d,"%d\n%d"\n' % (i, i, i) for i in range(900)),
}
NAMES = {
    "plain.csv": ["order_id", "total", "column_2"], "latin.csv": ["name", "stadt", "column_2"], "bom.csv": ["a", "b"],
    "header only.csv": ["a", "b"], "empty.csv": [], "long.csv": ["n", "n_1"],
}


def _written(scratch):
    for name, content in FILES.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(content)
    return os.path.join(scratch, "*.csv")


def _lines(content: bytes) -> list[bytes]:
    """The lines as the loader reads them: without a byte-order mark at the start of the file."""
    return content.removeprefix(b"\xef\xbb\xbf").removesuffix(b"\n").split(b"\n") if content else []


def test_lines_are_numbered_across_tasks(spark, scratch):
    path = _written(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        found = folder.numbered_lines(spark, path)
        assert found.rdd.getNumPartitions() > 10
        rows = sorted((unquote(os.path.basename(r.path)), r.line_no, bytes(r.raw)) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == sorted((name, i, line) for name, content in FILES.items() for i, line in enumerate(_lines(content)))


def test_cells_and_report(spark, scratch):
    loaded = folder.load_folder(spark, _written(scratch))
    found = sorted((unquote(os.path.basename(r.path)), r.record_no, r.position, r.column_name, r.value) for r in loaded.cells.collect())
    expected = []
    for name, content in FILES.items():
        texts = [line.decode("latin-1" if name == "latin.csv" else "utf-8") for line in _lines(content)]
        for no, record in enumerate(parse_file(texts, "dq")):
            values = [v for v, _ in record]
            if no and any(v is not None for v in values):
                values += [None] * (len(NAMES[name]) - len(values))
                expected += [(name, no, i + 1, NAMES[name][i], v) for i, v in enumerate(values)]
    assert found == sorted(expected, key=lambda r: r[:3])
    report = {unquote(os.path.basename(r.path)): r for r in loaded.report.collect()}
    assert {name: r.columns for name, r in report.items()} == NAMES
    assert [(report[n].lines, report[n].records, report[n].charset) for n in ("empty.csv", "header only.csv", "latin.csv")] == [
        (0, 0, None), (1, 0, "UTF-8"), (3, 2, "ISO-8859-1")]
    assert (report["plain.csv"].records, report["plain.csv"].empty_records) == (5, 2)
