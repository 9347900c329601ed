"""Typed tables from uploads of the same layout.

Uploads whose column names are equal, in equal order, form one dataset. The type of a column is the
first that fits all of its values. Every distinct value has a bit for each type that it could be; the
bits that all values share remain, so uploads and partitions are judged apart and merged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..functions.text import col_of
from ..session import written
from . import loader, records, uploads

# In order of preference; a column that none of them fits is text.
TYPES = ["boolean", "bigint", "double", "date", "timestamp"]


def typed_value(value: Column, data_type: str) -> Column:
    """The value as ``data_type``, without spaces around it, or NULL if it is none. Text stays as it is."""
    return _typed(text.strip(value), value, data_type)


def _typed(plain: Column, value: Column, data_type: str) -> Column:
    """``typed_value`` of a value whose text without outer spaces is ``plain``."""
    if data_type == "boolean":
        return F.when(F.lower(plain).isin("true", "false"), F.lower(plain) == "true")
    if data_type == "bigint":
        return F.when(plain.rlike(r"^[+-]?[0-9]+\z"), plain.try_cast("bigint"))
    if data_type == "double":
        return text.num(value)
    if data_type == "date":
        return F.when(plain.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), plain.try_cast("date"))
    if data_type == "timestamp":
        return F.when(plain.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), plain.try_cast("timestamp_ntz"))
    return value


def possible_types(value: Column, plain: Column | None = None) -> Column:
    """One bit for each of ``TYPES`` that the value could be. ``plain`` is the value without spaces around it, if known."""
    plain = text.strip(value) if plain is None else plain
    fits = {t: _typed(plain, plain, t).isNotNull() for t in TYPES}
    for t, length in {"date": 10, "timestamp": 19}.items():
        fits[t] = (F.length(plain) == length) & fits[t]
    bits = sum((F.when(fits[t], F.lit(1 << i)).otherwise(F.lit(0)) for i, t in enumerate(TYPES)), F.lit(0))
    # numbers, dates, true and false begin with one of these; most text needs no further test
    return F.when(F.substring(plain, 1, 1).isin(*"0123456789+-.tTfF"), bits).otherwise(F.lit(0))


def with_possible_types(values: DataFrame) -> DataFrame:
    """Add ``bits``, the ``possible_types`` of each row's ``value``; spaces around it are taken off once."""
    return values.withColumn("plain", text.strip("value")).withColumn("bits", possible_types(F.col("value"), F.col("plain"))).drop("plain")


def merged_type(bits: Column) -> Column:
    """The type that is left when all values of a column have been merged with a bitwise and; text for no values."""
    kind = F.lit("string")
    for i in reversed(range(len(TYPES))):
        kind = F.when(bits.bitwiseAND(F.lit(1 << i)) != 0, F.lit(TYPES[i])).otherwise(kind)
    return F.when(bits.isNull(), F.lit("string")).otherwise(kind)


@dataclass
class Datasets:
    records: DataFrame    # file_id, record_no, values, layout: well-formed data records
    malformed: DataFrame  # file_id, record_no, layout, text: records set aside, as delivered
    columns: DataFrame    # one row per dataset and column: type and counts


@dataclass
class UploadRecords:
    states: DataFrame   # file_id, record_no, line_no, text: every line with its record
    uploads: DataFrame  # file_id, names, layout
    data: DataFrame     # file_id, record_no, values, names, layout, fits: false for malformed records


def upload_records(file_lines: DataFrame) -> UploadRecords:
    """The data records of all uploads with the layout of their upload.

    A record whose number of fields differs from the header's is malformed.
    """
    lines = written(loader.repaired_lines(file_lines).select("file_id", "line_no", "line"), "repaired-lines")
    states, _ = loader.chosen_states(lines)
    recs = written(records.joined_records(states), "records")
    columns = written(uploads.table_columns(recs.filter(F.col("record_no") == 0)).select(
        "file_id", "names", F.array_join("names", ",").alias("layout")), "upload-columns")
    data = records.attach_per_file(recs.filter(F.col("record_no") >= 1), columns)
    return UploadRecords(states.select("file_id", "record_no", "line_no", "text"), columns, data.withColumn("fits", F.size("values") == F.size("names")))


def _column_values(recs: DataFrame) -> DataFrame:
    """(layout, p, value): every non-NULL value of ``recs`` with its column's place, from 0."""
    return recs.select("layout", F.posexplode("values").alias("p", "value")).filter("value is not null")


def column_types(recs: DataFrame) -> DataFrame:
    """(layout, p, column_type, non_null, distinct_texts) of every column that has values."""
    # tests run once for each distinct value of a column
    values = _column_values(recs).groupBy("layout", "p", "value").agg(F.count(F.lit(1)).alias("n"))
    kinds = with_possible_types(values).groupBy("layout", "p").agg(
        F.bit_and("bits").alias("bits"), F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("distinct_texts"))
    return written(kinds.select("layout", "p", merged_type(F.col("bits")).alias("column_type"), "non_null", "distinct_texts"), "column-types")


def converted_counts(recs: DataFrame, kinds: DataFrame) -> DataFrame:
    """(layout, p, converted_values): how many values of a column differ once they have its type.

    Text is left out: it is not converted, so its distinct texts are its distinct values.
    """
    converted = F.lit(None).cast("string")
    for t in TYPES:
        value = typed_value(F.col("value"), t)
        # 0.0 turns a negative zero into zero
        as_text = (value + F.lit(0.0) if t == "double" else value).cast("string")
        converted = F.when(F.col("column_type") == t, as_text).otherwise(converted)
    typed = kinds.filter(F.col("column_type") != "string").select("layout", "p", "column_type")
    values = records.attach_per_file(_column_values(recs), typed, ["layout", "p"])
    return values.select("layout", "p", converted.alias("converted")).distinct().groupBy("layout", "p").agg(
        F.count(F.lit(1)).alias("converted_values"))


def merge_uploads(file_lines: DataFrame) -> Datasets:
    """Merge all uploads of the same layout and infer the types of their columns from every value.

    Malformed records are set aside.
    """
    parsed = upload_records(file_lines)
    columns, data = parsed.uploads, parsed.data
    fits = F.col("fits")
    good = data.filter(fits).select("file_id", "record_no", "values", "layout")

    bad = data.filter(~fits).select("file_id", "record_no", "layout")
    malformed = parsed.states.join(bad, ["file_id", "record_no"]).groupBy("file_id", "record_no", "layout").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n").alias("text"))

    kinds = column_types(good)
    counts = converted_counts(good, kinds)

    sizes = data.groupBy("layout").agg(F.count_if(fits).alias("rows"), F.count_if(~fits).alias("malformed"))
    layouts = columns.groupBy("layout", "names").agg(F.count(F.lit(1)).alias("uploads"))
    table = layouts.select("layout", "uploads", F.posexplode("names").alias("p", "column_name"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    table = table.join(kinds, ["layout", "p"], "left").join(counts, ["layout", "p"], "left").join(sizes, "layout", "left")
    table = table.withColumn("distinct_values", F.coalesce("converted_values", "distinct_texts")).select(
        "layout", (F.col("p") + 1).cast("int").alias("position"), "column_name", F.coalesce("column_type", F.lit("string")).alias("column_type"),
        "uploads", *map(zero, ("rows", "malformed", "non_null", "distinct_values")))
    return Datasets(good, malformed, written(table, "dataset-columns"))


def write_datasets(found: Datasets, folder: str) -> dict[str, str]:
    """Write one typed table per dataset and the malformed records below a new ``folder``; returns the path of each layout's table.

    A table has the file_id and record_no of each row and its columns in their types. The layouts, not
    the data, pass through the driver; every table is written from its own part of the stored records.
    """
    layouts: dict[str, list] = {}
    for row in found.columns.orderBy("layout", "position").collect():
        layouts.setdefault(row["layout"], []).append(row)
    found.malformed.write.parquet(f"{folder}/malformed")
    found.records.withColumn("dataset", F.sha2("layout", 256)).write.partitionBy("dataset").parquet(f"{folder}/records")
    stored = found.records.sparkSession.read.schema("file_id long, record_no long, values array<string>, layout string, dataset string").parquet(f"{folder}/records")
    paths = {}
    for number, (layout, columns) in enumerate(layouts.items()):
        own = stored.filter(F.col("dataset") == F.sha2(F.lit(layout), 256))
        taken = {"file_id", "record_no"} & {c["column_name"] for c in columns}
        keys = [col_of(k).alias(f"{k}_of_upload" if k in taken else k) for k in ("file_id", "record_no")]
        values = [typed_value(F.element_at("values", c["position"]), c["column_type"]).alias(c["column_name"]) for c in columns]
        paths[layout] = f"{folder}/dataset_{number}"
        own.select(*keys, *values).write.parquet(paths[layout])
    return paths
