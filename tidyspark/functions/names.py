"""Column-name normalisation: the snake-case rule and the strict rule.

Both exist as Spark expressions (to name the header fields of many uploads at
once) and as plain functions over a DataFrame's column list (to rename a loaded
table). Repeated names get ``_1``, ``_2``, ... in position order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_case_name(raw: Column, position: Column) -> Column:
    """Split camelCase, lower-case, turn every other character into '_', collapse and trim '_'.

    An empty result or a NULL name gives ``column_<position - 1>``.
    """
    s = F.regexp_replace(raw, "(?s)(?<=.)([A-Z])(?=[a-z])", "_$1")
    s = F.regexp_replace(s, "([a-z0-9])(?=[A-Z])", "$1_")
    s = F.regexp_replace(F.lower(s), "[^a-z0-9_]", "_")
    s = F.regexp_replace(F.regexp_replace(s, "_+", "_"), "^_+|_+\\z", "")
    fallback = F.concat(F.lit("column_"), (position - 1).cast("string"))
    return F.when(raw.isNull() | (s == ""), fallback).otherwise(s)


def strict_name(raw: Column, position: Column) -> Column:
    """Lower-case; whitespace and '-' runs become '_'; other punctuation is deleted; a leading digit gets 'col_'."""
    s = F.regexp_replace(F.lower(raw), "(?U)[\\s-]+", "_")
    s = F.regexp_replace(s, "[^a-z0-9_]", "")
    s = F.regexp_replace(F.regexp_replace(s, "_+", "_"), "^_+|_+\\z", "")
    s = F.when(s.rlike("^[0-9]"), F.concat(F.lit("col_"), s)).otherwise(s)
    fallback = F.concat(F.lit("column_"), (position - 1).cast("string"))
    return F.when(raw.isNull() | (s == ""), fallback).otherwise(s)


def dedupe_names(names: Column) -> Column:
    """Make an ordered array of names unique: a repeat gets the smallest free suffix ``_k``."""
    def pick(acc: Column, x: Column) -> Column:
        candidates = F.transform(F.sequence(F.lit(0), F.size(acc)),
                                 lambda k: F.when(k == 0, x).otherwise(F.concat(x, F.lit("_"), k.cast("string"))))
        free = F.filter(candidates, lambda c: ~F.array_contains(acc, c))
        return F.concat(acc, F.array(F.element_at(free, 1)))
    return F.aggregate(names, F.array().cast("array<string>"), pick)


def _py_snake(raw: str | None, index: int) -> str:
    if raw is None:
        return f"column_{index}"
    s = re.sub(r"(?<=.)([A-Z])(?=[a-z])", r"_\1", raw, flags=re.S)
    s = re.sub(r"([a-z0-9])(?=[A-Z])", r"\1_", s)
    s = re.sub(r"[^a-z0-9_]", "_", s.lower())
    s = re.sub(r"_+", "_", s).strip("_")
    return s or f"column_{index}"


def _py_strict(raw: str | None, index: int) -> str:
    if raw is None:
        return f"column_{index}"
    s = re.sub(r"[\s-]+", "_", raw.lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    s = re.sub(r"_+", "_", s).strip("_")
    if s[:1].isdigit():
        s = "col_" + s
    return s or f"column_{index}"


def unique(names: list[str]) -> list[str]:
    out: list[str] = []
    for n in names:
        k, cand = 0, n
        while cand in out:
            k += 1
            cand = f"{n}_{k}"
        out.append(cand)
    return out


def snake_case_columns(columns: list[str]) -> list[str]:
    """Snake-case names for a column list, unique across all columns."""
    return unique([_py_snake(c, i) for i, c in enumerate(columns)])


def strict_columns(columns: list[str]) -> list[str]:
    """Strict-rule names for a column list, unique across all columns."""
    return unique([_py_strict(c, i) for i, c in enumerate(columns)])
