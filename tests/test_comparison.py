"""Uploads against earlier ones, and columns of different layouts against each other, equal brute force."""

from __future__ import annotations

import datetime
import re
from collections import Counter
from fractions import Fraction

from tidyspark.session import written
from tidyspark.sources import comparison

# made-up uploads for the test: (day of upload, text); 4 is older than 1, and 3 and 5 came at the same time
FILES = {
    1: (2, "id,team\n1,Sales\n2,\n2,HR"),
    3: (3, "id,team\n7,Sales\n8,Legal\n9.5,sales\nbroken"),
    4: (1, "ID,Team\n,\n5,HR"),
    5: (3, "id,team"),
    6: (3, "id,team\nx9,Legal"),
    7: (1, "staff no,dept,day\n1,sales ,2024-01-01\n2,HR,2024-01-02"),
    8: (1, "who,mail\nélan,a@x.test"),
    9: (1, "empty,columns"),
}


def _lines(spark):
    rows = [(f, no, line, line.encode()) for f, (_, text) in FILES.items() for no, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string, raw binary")


def _tables():
    """{file_id: (column names, records as lists with None for empty fields)}, malformed records left out."""
    for f, (_, text) in FILES.items():
        head, *rows = [[v or None for v in line.split(",")] for line in text.split("\n")]
        yield f, [h.lower().replace(" ", "_") for h in head], [r for r in rows if len(r) == len(head)]


def _type(values):
    fits = {"bigint": r"[0-9]+", "double": r"[0-9]+(\.[0-9]+)?", "date": r"\d{4}-\d\d-\d\d", "string": ".*"}
    return next(t for t, p in fits.items() if all(re.fullmatch(p, v) for v in values)) if values else None


def test_drift(spark):
    times = [(f, datetime.datetime(2024, 1, day, 9)) for f, (day, _) in FILES.items()]
    found = comparison.upload_drift(_lines(spark), spark.createDataFrame(times, "file_id long, uploaded_at timestamp_ntz"))
    expected = []
    tables = sorted(_tables(), key=lambda t: (FILES[t[0]][0], t[0]))
    share = lambda values: sum(v is None for v in values) / len(values) if values else None
    for i, (f, names, rows) in enumerate(tables):
        for p, name in enumerate(names):
            own, before = [r[p] for r in rows], [r[p] for _, n, rs in tables[:i] if n == names for r in rs]
            texts, old = {v for v in own if v is not None}, {v for v in before if v is not None}
            expected.append((f, name, ",".join(names), len(rows), share(own), share(before), len(texts), len(texts - old),
                             _type(texts), _type(old), bool(old) and _type(texts | old) != _type(old)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_value_facts_share_one_pass(spark):
    # a made-up upload that is listed at two times, and one whose second column is empty
    rows = [(1, ["a", "1"]), (1, ["a", None]), (2, ["a", None]), (2, ["b", None])]
    kept = written(spark.createDataFrame(rows, "file_id long, values array<string>"), "kept-records")
    day = lambda d: datetime.datetime(2024, 1, d)
    uploads = spark.createDataFrame([(1, "x,y", day(3)), (1, "x,y", day(1)), (2, "x,y", day(2))], "file_id long, layout string, uploaded_at timestamp_ntz")
    facts = comparison._value_facts(kept, uploads)
    assert sorted((r.file_id, r.p, r.distinct_values, r.new_values) for r in facts.collect()) == [(1, 0, 1, 1), (1, 1, 1, 1), (2, 0, 2, 1)]
    plan = facts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1


def test_matching_columns(spark):
    columns = {}
    for _, names, rows in _tables():
        for p, name in enumerate(names):
            columns.setdefault((",".join(names), p, name), []).extend(r[p].strip(" ").lower() for r in rows if r[p] is not None)
    shape = lambda v: re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", v))

    def overlap(a, b):
        a, b = Counter(a), Counter(b)
        return sum(min(Fraction(a[v], a.total()), Fraction(b[v], b.total())) for v in a.keys() & b.keys())

    best = {}
    for a, va in columns.items():
        for b, vb in columns.items():
            if a[0] != b[0]:
                mean = (overlap(va, vb) + overlap(map(shape, va), map(shape, vb))) / 2
                rounded = int(mean * 10**6 + Fraction(1, 2))
                if rounded and (rounded, -b[1]) > best.get((a, b[0]), ((0, 0), None))[0]:
                    best[a, b[0]] = (rounded, -b[1]), b
    expected = {(a[0], a[2], layout, b[2], millionths / 10**6, best[b, a[0]][1] == a) for (a, layout), ((millionths, _), b) in best.items()}
    found = comparison.column_match(_lines(spark)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
