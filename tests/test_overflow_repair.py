"""Repaired overflow equals a brute-force choice of dialect and columns over each file's lines."""

from __future__ import annotations

import os
import re
import unicodedata

import pytest

from csv_brute_force import parse_file
from tidyspark.sources import loader, records


def _tail(data):
    """Number of last columns that are NULL in at least 80 % of the records, and all columns."""
    width = max(map(len, data), default=0)
    sparse = 0
    while sparse < width and 5 * sum(len(r) < width - sparse or r[width - sparse - 1] is None for r in data) >= 4 * len(data):
        sparse += 1
    return sparse, width


def _strict_names(header, width):
    names = []
    for i in range(width):
        raw = header[i] if i < len(header) and header[i] is not None else ""
        name = re.sub(r"_+", "_", re.sub(r"[^a-z0-9_]", "", re.sub(r"[\s-]+", "_", raw.lower()))).strip("_")
        name = ("col_" + name if name[:1].isdigit() else name) or f"column_{i}"
        k = next(k for k in range(width + 1) if (f"{name}_{k}" if k else name) not in names)
        names.append(f"{name}_{k}" if k else name)
    return names


def _expected(lines):
    parses = {d: [[v for v, _ in r] for r in parse_file(lines, d)] for d in records.DIALECT_ORDER}
    scores = {d: _tail(p[1:])[0] for d, p in parses.items()}
    best = min(scores, key=scores.get)
    if scores["dq"] == 0:
        return
    dialect = best if scores[best] < scores["dq"] else "dq"
    sparse, width = _tail(parses[dialect][1:])
    kept = width - (sparse if dialect == "dq" else 0)
    names = _strict_names(parses[dialect][0], width)
    for no, record in enumerate(parses[dialect][1:], 1):
        spilled = any(v is not None and any(unicodedata.category(c) != "Zs" for c in v) for v in record[kept:])
        for i in range(kept):
            yield no, names[i], record[i] if i < len(record) else None, dialect, spilled


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_equals_brute_force(spark, table):
    lines = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "file_lines.parquet"))
    files = {}
    for r in lines.select("file_id", "line_no", "line").distinct().orderBy("line_no").collect():
        files.setdefault(r.file_id, []).append(r.line)
    repaired = loader.overflow_repair(lines)
    found = sorted((tuple(r) for r in repaired.cells.collect()), key=str)
    assert found == sorted(((f, *row) for f, texts in files.items() for row in _expected(texts)), key=str)
    assert {r.file_id for r in repaired.report.collect()} == {r[0] for r in found}


def test_only_dialects_that_can_differ_are_parsed(spark):
    # made-up uploads for the test: no marks, a mark inside a word, an opening apostrophe, all of them
    texts = {1: ["a,b", "1,2"], 2: ["a,b", "don't,5\" x"], 3: ["a;b", "'tis;late", "x;y"], 4: ["a,b", '"x \\" y",\'z\'']}
    lines = spark.createDataFrame([(f, i, t) for f, ts in texts.items() for i, t in enumerate(ts)], "file_id long, line_no long, line string")
    assert {r.file_id: list(r.dialects) for r in records.file_heads(lines).collect()} == {
        1: ["dq"], 2: ["dq"], 3: ["dq", "sq"], 4: ["dq", "bs", "sq", "none"]}
