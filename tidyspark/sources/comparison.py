"""Compare uploads with earlier ones of their layout, and the columns of differently headed uploads.

Both work on the distinct values of each column with their counts, so a value that fills a column
crosses the network once for each partition that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..session import written
from . import datasets, records

SUMS = ["records", "nulls"]
#: Uploads without a known time come first.
NO_TIME = "0001-01-01 00:00:00"


def _earlier(totals: DataFrame) -> DataFrame:
    """Add to each upload's column the sums and possible types of all earlier uploads of the layout.

    Days are added up first and then the uploads within a day, so no task has to order all uploads of a layout.
    """
    column = ["layout", "p"]
    merged = lambda over: [F.sum(c).over(over).alias(f"{c}_before") for c in SUMS] + [F.bit_and("bits").over(over).alias("bits_before")]
    before = (Window.unboundedPreceding, -1)
    days = totals.groupBy(*column, "day").agg(*[F.sum(c).alias(c) for c in SUMS], F.bit_and("bits").alias("bits"))
    days = days.select(*column, "day", *merged(Window.partitionBy(*column).orderBy("day").rowsBetween(*before)))
    days = days.select(*column, "day", *[F.col(f"{c}_before").alias(f"{c}_days") for c in [*SUMS, "bits"]])
    within = Window.partitionBy(*column, "day").orderBy("uploaded_at", "file_id").rowsBetween(*before)
    both = totals.select("*", *merged(within)).join(days, [*column, "day"])
    known = lambda c: F.coalesce(c, F.lit(0))
    return both.select(*totals.columns, *[(known(f"{c}_before") + known(f"{c}_days")).alias(f"earlier_{c}") for c in SUMS],
                       _both_bits(F.col("bits_before"), F.col("bits_days")).alias("earlier_bits"))


def _both_bits(a: Column, b: Column) -> Column:
    """The types that both sides leave possible; a side without values (NULL) leaves all."""
    return F.coalesce(a.bitwiseAND(b), a, b)


def _value_facts(kept: DataFrame, uploads: DataFrame) -> DataFrame:
    """(file_id, p, distinct_values, bits, new_values) of every upload's column that has values.

    ``kept`` has file_id and values, ``uploads`` the layout and uploaded_at of each file_id. Both counts use
    the same distinct values, in one plan, so the records are read and shuffled once for both.
    """
    values = kept.select("file_id", F.posexplode("values").alias("p", "value")).filter("file_id is not null and value is not null").distinct()
    own = datasets.with_possible_types(values).groupBy("file_id", "p").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.bit_and("bits").alias("bits"))
    # a value is new in the first upload that has it
    dated = records.attach_per_file(values, uploads.select("file_id", "layout", "uploaded_at"))
    new = dated.groupBy("layout", "p", "value").agg(F.min(F.struct("uploaded_at", "file_id")).alias("first")).groupBy(
        F.col("first.file_id").alias("file_id"), "p").agg(F.count(F.lit(1)).alias("new_values"))
    return own.join(new, ["file_id", "p"], "left")


def upload_drift(file_lines: DataFrame, uploads_table: DataFrame) -> DataFrame:
    """Each upload's columns against all earlier uploads of the same layout: missing values, new values, types.

    Uploads are ordered by time, then id. Columns: file_id, column_name, layout, records, null_share,
    earlier_null_share, distinct_values, new_values (texts that no earlier upload has in this column),
    column_type, earlier_type and widens (whether this upload's values change the type inferred so far).
    Shares and types are NULL where there is nothing to judge.
    """
    parsed = datasets.upload_records(file_lines)
    kept = parsed.data.filter("fits")
    time = F.coalesce("uploaded_at", F.lit(NO_TIME).cast("timestamp_ntz"))
    uploads = parsed.uploads.join(uploads_table.select("file_id", "uploaded_at"), "file_id", "left").withColumn("uploaded_at", time)
    columns = uploads.select("file_id", "layout", "uploaded_at", F.posexplode("names").alias("p", "column_name"))
    # every kept record has all columns of its upload
    sizes = kept.select("file_id", F.posexplode("values").alias("p", "value")).groupBy("file_id", "p").agg(
        F.count(F.lit(1)).alias("records"), F.count("value").alias("non_null"))
    columns = written(columns.join(sizes, ["file_id", "p"], "left").withColumn("records", F.coalesce("records", F.lit(0))), "column-sizes")
    totals = columns.join(_value_facts(kept, uploads), ["file_id", "p"], "left").withColumns({
        "nulls": F.col("records") - F.coalesce("non_null", F.lit(0)), "day": F.to_date("uploaded_at")})
    kind = lambda bits: F.when(bits.isNotNull(), datasets.merged_type(bits))
    share = lambda nulls, of: F.when(F.col(of) > 0, F.col(nulls) / F.col(of))
    earlier = kind(F.col("earlier_bits"))
    widens = earlier.isNotNull() & (datasets.merged_type(_both_bits(F.col("bits"), F.col("earlier_bits"))) != earlier)
    return _earlier(written(totals, "upload-columns")).select(
        "file_id", "column_name", "layout", "records", share("nulls", "records").alias("null_share"),
        share("earlier_nulls", "earlier_records").alias("earlier_null_share"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("distinct_values", "new_values")],
        kind(F.col("bits")).alias("column_type"), earlier.alias("earlier_type"), F.coalesce(widens, F.lit(False)).alias("widens"))


def shape(value: Column) -> Column:
    """The value with ``a`` for each run of letters and ``9`` for each run of digits."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), r"\p{Nd}+", "9")


def column_match(file_lines: DataFrame) -> DataFrame:
    """For each column and each other layout, the column there whose values are most alike.

    Likeness is the mean of two overlaps: that of the values, without outer spaces and case, and that of
    their shapes. An overlap adds up the lower of the two shares of each common value. All sums are whole
    numbers, so equal columns get exactly 1. Columns: layout, column_name, match_layout, match_column,
    similarity (6 decimals) and mutual, true if the match's own best match is this column.
    """
    parsed = datasets.upload_records(file_lines)
    # a layout is a long text; the lowest upload id stands for it
    layouts = written(parsed.uploads.groupBy("layout", "names").agg(F.min("file_id").alias("dataset")), "layouts")
    kept = records.attach_per_file(parsed.data.filter("fits").select("layout", "values"), layouts.select("layout", "dataset"), "layout")
    column = ["dataset", "p"]
    value = F.lower(text.strip("value"))
    values = written(kept.select("dataset", F.posexplode("values").alias("p", "value")).filter("value is not null")
                     .groupBy(*column, value.alias("value")).agg(F.count(F.lit(1)).alias("n")), "dataset-values")
    shapes = values.groupBy(*column, shape(F.col("value")).alias("value")).agg(F.sum("n").alias("n"))
    sizes = values.groupBy(*column).agg(F.sum("n").alias("size"))
    both = values.withColumn("is_shape", F.lit(False)).unionByName(shapes.withColumn("is_shape", F.lit(True)))
    both = written(records.attach_per_file(both, sizes, column), "values-and-shapes")

    whole = lambda c: F.col(c).cast("decimal(18,0)")
    left = both.select("is_shape", "value", *[F.col(c).alias(f"{c}_a") for c in (*column, "n", "size")])
    right = both.select("is_shape", "value", *[F.col(c).alias(f"{c}_b") for c in (*column, "n", "size")])
    # each pair of columns meets once, in the order of their datasets
    pairs = left.join(right, ["is_shape", "value"]).filter("dataset_a < dataset_b").groupBy(
        "dataset_a", "p_a", "dataset_b", "p_b", "size_a", "size_b").agg(
        F.sum(F.least(whole("n_a") * whole("size_b"), whole("n_b") * whole("size_a"))).alias("common"))
    # half up to millionths: common / (2 * size_a * size_b)
    millionths = F.expr("cast((cast(common as decimal(31,0)) * 1000000 + cast(size_a as decimal(18,0)) * cast(size_b as decimal(18,0)))"
                        " div (2 * cast(size_a as decimal(18,0)) * cast(size_b as decimal(18,0))) as bigint)")
    pairs = written(pairs.withColumn("millionths", millionths).filter("millionths > 0"), "column-pairs")
    turned = pairs.select(*[F.col(f"{c}_{x}").alias(f"{c}_{y}") for x, y in ("ab", "ba") for c in column], "millionths")
    best = pairs.select(*turned.columns).union(turned).groupBy("dataset_a", "p_a", "dataset_b").agg(
        F.max(F.struct("millionths", (-F.col("p_b")).alias("minus_p"))).alias("best"))
    best = written(best.select("dataset_a", "p_a", "dataset_b", (-F.col("best.minus_p")).alias("p_b"), "best.millionths"), "column-matches")

    back = best.select(F.col("dataset_b").alias("dataset_a"), F.col("p_b").alias("p_a"), F.col("dataset_a").alias("dataset_b"),
                       F.col("p_a").alias("p_b"), F.lit(True).alias("mutual"))
    named = layouts.select("dataset", "layout", F.posexplode("names").alias("p", "column_name"))
    name = lambda side, layout, col: named.select(F.col("dataset").alias(f"dataset_{side}"), F.col("p").alias(f"p_{side}"),
                                                  F.col("layout").alias(layout), F.col("column_name").alias(col))
    return best.join(back, ["dataset_a", "p_a", "dataset_b", "p_b"], "left").join(
        name("a", "layout", "column_name"), ["dataset_a", "p_a"]).join(name("b", "match_layout", "match_column"), ["dataset_b", "p_b"]).select(
        "layout", "column_name", "match_layout", "match_column", (F.col("millionths") / 1000000.0).alias("similarity"),
        F.coalesce("mutual", F.lit(False)).alias("mutual"))
