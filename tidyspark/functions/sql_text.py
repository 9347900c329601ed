"""The library's text rules written as plain SQL, for checking results with another engine.

These builders return SQL text (DuckDB dialect) for the same rules as the Spark
expressions in ``text`` and ``dates``: stripping, the number test, the strict date
formats. Tests run the reference SQL over the same tables and compare.
"""

from __future__ import annotations

from .dates import MONTH_NAMES
from .text import AUDIT_PLACEHOLDERS, CLEAN_PLACEHOLDERS, NUMBER_WORDS

NUM_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(q(v) for v in values) + ")"


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def num(x: str) -> str:
    s = strip(x)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({s}, '{NUM_RE}') AND isfinite({d}) THEN {d} END)"


def whole_bigint(x: str) -> str:
    n = num(x)
    return (f"(CASE WHEN {n} = floor({n}) AND {n} >= -9223372036854775808.0 AND {n} < 9223372036854775808.0 "
            f"THEN CAST({n} AS BIGINT) END)")


def whole_int(x: str) -> str:
    n = num(x)
    return f"(CASE WHEN {n} = floor({n}) AND {n} >= -2147483648 AND {n} <= 2147483647 THEN CAST({n} AS INTEGER) END)"


def _ymd(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(lpad({y}, 4, '0') || '-' || {m} || '-' || {d} AS DATE)"


def _group(s: str, pattern: str, i: int) -> str:
    return f"regexp_extract({s}, '{pattern}', {i})"


def _by_re(x: str, pattern: str, y: int, m: int, d: int) -> str:
    s = strip(x)

    def g(i: int) -> str:
        return _group(s, pattern, i)
    return f"(CASE WHEN regexp_full_match({s}, '{pattern}') THEN {_ymd(g(y), g(m), g(d))} END)"


def _month_case(expr: str, full: bool) -> str:
    names = MONTH_NAMES if full else [n[:3] for n in MONTH_NAMES]
    whens = " ".join(f"WHEN {q(n)} THEN '{i + 1}'" for i, n in enumerate(names))
    return f"(CASE lower({expr}) {whens} END)"


def date_fmt(x: str, fmt: str) -> str:
    """The date a value writes in one of the library's named formats, else NULL."""
    s = strip(x)
    if fmt == "mdy":
        return _by_re(x, "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 1, 2)
    if fmt == "dmy":
        return _by_re(x, "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 2, 1)
    if fmt == "ymd":
        return _by_re(x, "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3)
    if fmt == "ymd_slash":
        return _by_re(x, "([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", 1, 2, 3)
    if fmt == "mdy_dash":
        return _by_re(x, "([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", 3, 1, 2)
    if fmt == "dmy_dash":
        return _by_re(x, "([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", 3, 2, 1)
    if fmt in ("d_mon_y", "month_d_y", "mon_d_y"):
        if fmt == "d_mon_y":
            pat, mg, dg, yg, full = "([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})", 2, 1, 3, False
        else:
            pat, mg, dg, yg, full = "([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", 1, 2, 3, fmt == "month_d_y"
        def g(i: int) -> str:
            return _group(s, pat, i)
        month = _month_case(g(mg), full)
        return f"(CASE WHEN regexp_full_match({s}, '{pat}') AND {month} IS NOT NULL THEN {_ymd(g(yg), month, g(dg))} END)"
    if fmt in ("mdy_short", "dmy_short"):
        pat = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"
        def g(i: int) -> str:
            return _group(s, pat, i)
        yy = f"CAST({g(3)} AS INTEGER)"
        year = f"CAST(CASE WHEN {yy} <= 68 THEN {yy} + 2000 ELSE {yy} + 1900 END AS VARCHAR)"
        m, d = (g(1), g(2)) if fmt == "mdy_short" else (g(2), g(1))
        return f"(CASE WHEN regexp_full_match({s}, '{pat}') THEN {_ymd(year, m, d)} END)"
    raise ValueError(fmt)


def day(x: str, allow_time: bool = True) -> str:
    s = strip(x)
    tail = "([ T][0-9].*)?" if allow_time else ""
    parts = []
    for sep in ("-", "/"):
        pat = f"([0-9]{{4}}){sep}([0-9]{{1,2}}){sep}([0-9]{{1,2}}){tail}"
        y, m, d = (_group(s, pat, i) for i in (1, 2, 3))
        parts.append(f"WHEN regexp_full_match({s}, '{pat}') THEN {_ymd(y, m, d)}")
    return f"(CASE {' '.join(parts)} END)"


def number_word(x: str) -> str:
    whens = " ".join(f"WHEN {q(k)} THEN {q(v)}" for k, v in NUMBER_WORDS.items())
    return f"(CASE lower({strip(x)}) {whens} END)"


def recoverable(x: str) -> str:
    return f"({number_word(x)} IS NOT NULL OR contains({x}, '$') OR contains({x}, '%'))"


def audit_placeholder(x: str) -> str:
    return f"(lower({strip(x)}) IN {in_list(AUDIT_PLACEHOLDERS)})"


def clean_placeholder(x: str) -> str:
    return f"(lower({strip(x)}) IN {in_list(CLEAN_PLACEHOLDERS)})"
