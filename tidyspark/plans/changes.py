"""What a clean changed: a list of cells with their old and new values, to review it and to undo it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, text
from ..functions.text import col_of

BEFORE = "values before the clean"


@dataclass
class ChangeLog:
    cells: DataFrame   # row_id, column_name, old_value, new_value, lost
    report: DataFrame  # one row per changed column: changed and lost values


def _unchanged(old: Column, new: Column, data_type: str) -> Column:
    """Equal texts, two NULLs, or a typed value that the old text stands for."""
    same = old.eqNullSafe(new.cast("string"))
    readers = {"double": text.num, "date": dates.day, "boolean": text.boolean_value, "bigint": text.whole_bigint, "int": text.whole_int}
    return same | F.coalesce(readers[data_type](old) == new, F.lit(False)) if data_type in readers else same


def change_log(df: DataFrame, clean: Callable[[DataFrame], DataFrame], id_column: str = "row_id") -> ChangeLog:
    """Every cell that ``clean`` changes in the columns that it keeps.

    A value is lost if it became NULL without being a placeholder for a missing one. Rows carry their
    old values through the clean, so no join is needed, and ids may repeat.
    """
    columns = [c for c in df.columns if c != id_column]
    after = clean(df.withColumn(BEFORE, F.struct(*[col_of(c) for c in columns])))
    types = dict(after.dtypes)
    cells = []
    for c in columns:
        if c in types:
            old, new = F.col(BEFORE)[c], col_of(c)
            lost = new.isNull() & old.isNotNull() & ~F.lower(text.strip(old)).isin(text.CLEAN_PLACEHOLDERS)
            change = F.struct(F.lit(c).alias("column_name"), old.alias("old_value"), new.cast("string").alias("new_value"),
                              F.coalesce(lost, F.lit(False)).alias("lost"))
            cells.append(F.when(~_unchanged(old, new, types[c]), change))
    changed = after.select(id_column, F.inline(F.array_compact(F.array(*cells))))
    report = changed.groupBy("column_name").agg(F.count(F.lit(1)).alias("changed_values"), F.count_if("lost").alias("lost_values"))
    return ChangeLog(changed, report)


def undone(after: DataFrame, cells: DataFrame, columns: list[str], id_column: str = "row_id") -> DataFrame:
    """``columns`` of a cleaned table as text, with every old value put back. Ids must be unique."""
    old = cells.groupBy(id_column).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "old_value"))).alias(BEFORE))
    joined = after.select(id_column, *[col_of(c).cast("string").alias(c) for c in columns]).join(old, id_column, "left")
    put_back = lambda c: F.when(F.coalesce(F.map_contains_key(BEFORE, F.lit(c)), F.lit(False)), F.try_element_at(F.col(BEFORE), F.lit(c))).otherwise(col_of(c))
    return joined.select(id_column, *[put_back(c).alias(c) for c in columns])
