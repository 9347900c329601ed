"""Clean every upload by what the values of its columns call for, and write one CSV for each.

All uploads are treated together. Values lose stray spaces and placeholders for missing values first.
One pass over the distinct values of each column then decides which further treatments it needs:
number words and symbols, dates in several formats, and years with an era do not affect each other's
tests, so the three are judged at once. Spellings that differ only by case are judged afterwards. The
decisions are a few positions for each upload; records stay whole while they are treated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, text
from ..functions.names import dedupe_names
from ..operators import profile, structure
from ..session import written
from ..sources import datasets, loader, records
from .plan import RowsNotPreserved

#: A column is judged for case variants if it has this many distinct values.
CASING_DISTINCT = (2, 100)
#: Values written month first, day first or year first with dashes or slashes count as mixed dates.
MIXED_FORMATS = ("mdy", "dmy", "ymd", "ymd_slash")
#: Records in one part of a written CSV.
PART_RECORDS = 1_000_000

TREATMENTS = ("numbers", "dates", "eras", "titles")
KEY = ["file_id", "position"]


@dataclass
class CleanedUploads:
    records: DataFrame  # file_id, record_no, names, values, changed, is_duplicate
    columns: DataFrame  # file_id, names, and the positions that each treatment applies to
    report: DataFrame   # one row per upload and column: what was done and what is left


def tidied(value: Column) -> Column:
    """The value without outer and doubled spaces; NULL if it stands for a missing one."""
    plain = text.strip(value)
    plain = F.when(plain.contains("  "), F.regexp_replace(plain, " {2,}", " ")).otherwise(plain)
    return F.when(~F.lower(plain).isin(text.CLEAN_PLACEHOLDERS), plain)


def as_number(value: Column) -> Column:
    """Digits for a number word, and no currency, percent or thousands signs where that leaves a number."""
    digits = F.coalesce(text.number_word_value(value), value)
    plain = text.without_number_symbols(digits)
    return F.when(text.num(plain).isNotNull(), plain).otherwise(digits)


def without_era(value: Column) -> Column:
    return F.coalesce(structure.era_parts(value)[0], value)


def titled(value: Column) -> Column:
    return F.when(F.length(text.strip(value)) <= 3, F.upper(value)).otherwise(F.initcap(value))


def column_treatments(cells: DataFrame) -> DataFrame:
    """(file_id, and for each treatment the sorted positions of the columns that need it).

    ``cells`` has file_id, position and value. Columns without values need nothing.
    """
    v, n = F.col("value"), F.col("n")
    values = cells.select(*KEY, tidied(v).alias("value")).filter("value is not null").groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("n"))
    formats = sum((F.max(dates.parse_format(v, f).isNotNull()).cast("int") for f in MIXED_FORMATS), F.lit(0))
    needs = written(values.groupBy(*KEY).agg(
        (F.sum(F.when(profile.number_rows(v), n).otherwise(0)) > F.lit(0.9) * F.sum(n)).alias("numbers"),
        (formats > 1).alias("dates"),
        F.max(structure.era_parts(v)[0].isNotNull()).alias("eras"),
        F.count(F.lit(1)).alias("distinct_values"), F.max(F.lower(v) != v).alias("has_capitals")), "column-needs")

    # Treatments can make values equal, but neither add distinct values nor capitals. So the spellings of
    # most columns, such as names or numbers, need not be gathered to know that they keep their case
    fewest, most = CASING_DISTINCT
    changes = F.col("numbers") | F.col("dates") | F.col("eras")
    open_columns = needs.filter(F.col("has_capitals") & (F.col("distinct_values") >= fewest) & (changes | (F.col("distinct_values") <= most)))
    treated = records.attach_per_file(cells.select(*KEY, "value"), open_columns, KEY).withColumn("value", tidied(v))
    for need, treat in (("numbers", as_number), ("dates", dates.standardize_text), ("eras", without_era)):
        treated = treated.withColumn("value", F.when(F.col(need), treat(v)).otherwise(v))
    # first the distinct values, then how many share a lower-case form: no group is gathered. NULL counts as none
    spellings = treated.select(*KEY, "value").distinct().groupBy(*KEY, F.lower("value").alias("lowered")).agg(
        F.count("value").alias("variants"))
    casing = spellings.groupBy(*KEY).agg(
        (F.sum("variants").between(*CASING_DISTINCT) & (F.max("variants") > 1)).alias("titles"))
    positions = [F.sort_array(F.collect_list(F.when(F.col(t), F.col("position")))).alias(t) for t in TREATMENTS]
    return needs.join(casing, KEY, "left").groupBy("file_id").agg(*positions)


def _with_era_names(columns: DataFrame) -> DataFrame:
    """Add the columns that take the eras: ``era``, or ``<column>_era`` if that name is taken."""
    free = ~F.array_contains("names", "era")
    added = F.transform("eras", lambda p, i: F.when((i == 0) & free, F.lit("era")).otherwise(
        F.concat(F.element_at("names", p), F.lit("_era"))))
    return columns.withColumn("width", F.size("names")).withColumn("names", dedupe_names(F.concat("names", added)))


def clean_uploads(file_lines: DataFrame) -> CleanedUploads:
    """Load every upload and treat each column by what its own values call for.

    No record is removed, added or moved, and all values stay text. Short records get NULL up to the last
    column. A record is a duplicate if one before it in the same upload has equal values in every column,
    eras included. Case is left alone in the columns added for eras.
    """
    loaded = loader.load_uploads(file_lines)
    names = written(loaded.columns, "upload-columns")
    needed = column_treatments(loader.cells(loaded.records, names))
    none = F.array().cast("array<int>")
    columns = names.join(needed, "file_id", "left").select(
        "file_id", "names", *[F.coalesce(t, none).alias(t) for t in TREATMENTS])
    columns = written(_with_era_names(columns), "cleaned-columns")

    def where(treatment: str, treat) -> Column:
        return F.transform("values", lambda v, i: F.when(F.array_contains(treatment, i + 1), treat(v)).otherwise(v))

    recs = records.attach_per_file(loaded.records.select("file_id", "record_no", "values"), columns)
    recs = recs.withColumn("loaded", F.transform(F.sequence(F.lit(1), "width"), lambda i: F.try_element_at("values", i)))
    recs = recs.withColumn("values", F.transform("loaded", tidied))
    recs = recs.withColumn("values", where("numbers", as_number)).withColumn("values", where("dates", dates.standardize_text))
    recs = recs.withColumn("found_eras", F.transform("eras", lambda p: structure.era_parts(F.element_at("values", p))[1]))
    recs = recs.withColumn("values", where("eras", without_era)).withColumn("values", where("titles", titled))
    recs = recs.withColumn("changed", F.zip_with("loaded", "values", lambda a, b: ~a.eqNullSafe(b)))
    recs = recs.withColumn("values", F.concat("values", "found_eras"))
    # the JSON text of the values tells NULL from '' and one column from the next
    digest = F.sha2(F.to_json("values"), 256)
    recs = written(recs.select("file_id", "record_no", "names", "values", "changed", digest.alias("digest")), "cleaned-records")
    _require_all_records(loaded.records, recs)

    # few records repeat, so they are found once and joined as a short table, without a shuffle of all values
    repeated = written(recs.groupBy("file_id", "digest").agg(F.min("record_no").alias("first_no"), F.count(F.lit(1)).alias("n"))
                       .filter("n > 1").drop("n"), "repeated-records")
    # known to be unique, they are joined only where is_duplicate is read
    marked = recs.join(repeated.dropDuplicates(["file_id", "digest"]), ["file_id", "digest"], "left").select(
        "file_id", "record_no", "names", "values", "changed",
        F.coalesce(F.col("record_no") > F.col("first_no"), F.lit(False)).alias("is_duplicate"))
    return CleanedUploads(marked, columns, _report(recs, columns))


def _require_all_records(before: DataFrame, after: DataFrame) -> None:
    """Raise ``RowsNotPreserved`` unless both hold the same record numbers for every upload."""
    def per_file(df: DataFrame, label: str) -> DataFrame:
        return df.groupBy("file_id").agg(F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("record_no"))).alias(label))
    both = per_file(before, "loaded").join(per_file(after, "cleaned"), "file_id", "full")
    wrong = [r["file_id"] for r in both.filter(~F.col("loaded").eqNullSafe(F.col("cleaned"))).select("file_id").limit(10).collect()]
    if wrong:
        raise RowsNotPreserved(f"cleaning changed the records of uploads such as {wrong}")


def _report(recs: DataFrame, columns: DataFrame) -> DataFrame:
    """Per upload and column: records, changed and missing values, the type that all values fit, and the treatments."""
    value = F.col("cell.values")
    found = recs.select("file_id", F.posexplode(F.arrays_zip("values", "changed")).alias("p", "cell")).groupBy("file_id", "p").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("cell.changed").alias("changed_values"),
        F.count_if(value.isNull()).alias("missing_values"),
        F.bit_and(F.when(value.isNotNull(), datasets.possible_types(value))).alias("bits"))
    treatments = F.array_compact(F.array(*[F.when(F.array_contains(t, F.col("p") + 1), F.lit(t)) for t in TREATMENTS]))
    listed = columns.select("file_id", *TREATMENTS, F.posexplode("names").alias("p", "column_name"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return listed.join(found, ["file_id", "p"], "left").select(
        "file_id", (F.col("p") + 1).alias("position"), "column_name", *map(zero, ("records", "changed_values", "missing_values")),
        datasets.merged_type(F.col("bits")).alias("column_type"), treatments.alias("treatments"))


def cleaned_cells(cleaned: CleanedUploads) -> DataFrame:
    """(file_id, record_no, column_name, value, is_duplicate): one row for every column of every record."""
    return cleaned.records.select("file_id", "record_no", "values", "is_duplicate", F.posexplode("names").alias("p", "column_name")).select(
        "file_id", "record_no", "column_name", F.try_element_at("values", F.col("p") + 1).alias("value"), "is_duplicate")


def _csv_line(values: Column) -> Column:
    """One CSV record: NULL is an empty field, '' is quoted, and so is a value with a comma, quote or line end."""
    quoted = lambda v: F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    fields = F.transform(values, lambda v: F.when(v.isNull(), F.lit("")).when(v.rlike('[,"\r\n]') | (v == ""), quoted(v)).otherwise(v))
    return F.array_join(fields, ",")


def write_uploads(cleaned: CleanedUploads, uploads_table: DataFrame, folder: str, part_records: int = PART_RECORDS) -> None:
    """Write one CSV per upload, and the report, below a new ``folder``.

    The CSV of upload 7, ``staff.csv``, is the folder ``file_id=7/file_name=staff_cleaned.csv``, so equal
    file names do not meet. Each of its parts holds a header and up to ``part_records`` records in order.
    """
    pieces = [F.regexp_extract("file_name", r"(?s)^(.*?)(_cleaned)?(\.[^.]*)?\z", i) for i in (1, 3)]
    names = uploads_table.select("file_id", F.concat(pieces[0], F.lit("_cleaned"), pieces[1]).alias("file_name"))
    part = F.floor((F.col("record_no") - 1) / part_records).alias("part")
    rows = cleaned.records.select("file_id", part, "record_no", _csv_line(F.col("values")).alias("line"))
    # every upload has a first part, if only for its header; just records beyond it are read to find more
    later = cleaned.records.filter(F.col("record_no") > part_records).select("file_id", part)
    parts = later.union(cleaned.columns.select("file_id", F.lit(0).cast("bigint"))).distinct()
    headers = parts.join(cleaned.columns, "file_id").select("file_id", "part", F.lit(0).cast("bigint").alias("record_no"), _csv_line(F.col("names")).alias("line"))
    lines = rows.union(headers).join(names, "file_id", "left").withColumn("file_name", F.coalesce("file_name", F.lit("upload_cleaned.csv")))
    folders = ["file_id", "file_name", "part"]
    lines.repartition(*folders).sortWithinPartitions(*folders, "record_no").select(*folders, "line").write.partitionBy(*folders).text(f"{folder}/csv")
    cleaned.report.write.parquet(f"{folder}/report")
