"""Loading every upload into all-text tables, and typed reads built on them.

``load_uploads`` runs the loader's whole sequence on the stored lines of all
uploads at once: re-decode each file with its best charset, score the four
quoting dialects and parse each file with its winner, name the header fields in
snake case, drop rows that are NULL in every field, and reconcile lines with
records. The result is a long table of records (one row per record, values as an
array aligned with the file's header names), since uploads have different
columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, text
from ..session import written
from . import records, uploads


@dataclass
class LoadedUploads:
    records: DataFrame  # file_id, dialect, record_no, values (data records, empty rows removed)
    headers: DataFrame  # file_id, position, raw_name, name
    columns: DataFrame  # file_id, names: all columns of the table, surplus ones included
    report: DataFrame   # one row per file: dialect, separator, charset, columns, counts


def repaired_lines(file_lines: DataFrame) -> DataFrame:
    """(file_id, line_no, line, charset): lines re-decoded with their file's best charset.

    The BOM is dropped at decoding, and repeated deliveries count once.
    """
    return uploads.encoding_repair(file_lines).select("file_id", "line_no", "line", "charset")


def chosen_states(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(line states of each file under its winning dialect, the per-file choice).

    The states under all dialects serve the choice first and then the parse, so lines are scanned once.
    """
    states = records.line_states(lines, None)
    choice = written(uploads.dialect_select(lines, states), "dialects")
    return records.attach_per_file(states, choice.select("file_id", "dialect"), ["file_id", "dialect"]), choice


def chosen_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of each file under its winning dialect, the per-file choice)."""
    states, choice = chosen_states(lines)
    return written(records.joined_records(states), "records"), choice


def load_uploads(file_lines: DataFrame, uploads_table: DataFrame | None = None) -> LoadedUploads:
    """Load every upload: charset repair, dialect search, snake-case headers, empty-row removal,
    sparse-column check and line reconciliation, with a per-file schema report."""
    # the repaired lines feed the parse, the separator and the charset report
    lines = written(repaired_lines(file_lines), "repaired-lines")
    charsets = lines.select("file_id", "charset").distinct()
    recs, choice = chosen_records(lines.select("file_id", "line_no", "line"))
    header_fields = recs.filter(F.col("record_no") == 0).select(
        "file_id", F.posexplode("values").alias("p", "value")).select(
        "file_id", F.lit(0).cast("bigint").alias("record_no"),
        (F.col("p") + 1).cast("int").alias("field_no"), "value")
    headers = uploads.header_names(header_fields, "snake")
    data = recs.filter(F.col("record_no") >= 1)
    empty = F.forall("values", lambda v: v.isNull())
    kept = data.filter(~empty)
    # per-file shape of the loaded table (one aggregate, combined map-side)
    shape = data.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(empty).alias("empty_rows_removed"),
        F.max(F.size("values")).alias("widest"))
    positions = kept.select("file_id", F.posexplode("values").alias("p", "v")).groupBy("file_id", "p").agg(
        F.count("v").alias("non_null"))
    loaded_rows = kept.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    dense = positions.join(loaded_rows, "file_id").filter(5 * F.col("non_null") > F.col("rows")).groupBy(
        "file_id").agg((F.max("p") + 1).alias("last_dense"))
    names = uploads.table_columns(recs).select("file_id", "names")
    lines_per_file = file_lines.select("file_id", "line_no").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("source_lines"))
    heads = records.file_heads(lines.select("file_id", "line_no", "line")).select("file_id", "separator")
    report = (choice.select("file_id", "dialect").join(heads, "file_id").join(charsets, "file_id", "left")
              .join(names, "file_id", "left").join(shape, "file_id", "left").join(loaded_rows, "file_id", "left")
              .join(dense, "file_id", "left").join(lines_per_file, "file_id", "left"))
    columns = F.coalesce("names", F.array().cast("array<string>"))
    width = F.size(columns)
    sparse_from = F.coalesce(F.col("last_dense"), F.lit(0)) + 1
    records_n = F.coalesce(F.col("records"), F.lit(0))
    report = report.select(
        "file_id", "dialect", "separator", "charset",
        columns.alias("columns"),
        F.coalesce("rows", F.lit(0)).alias("rows_loaded"),
        F.coalesce("empty_rows_removed", F.lit(0)).alias("empty_rows_removed"),
        F.when(F.coalesce(F.col("rows"), F.lit(0)) > 0,
               F.slice(columns, sparse_from, F.greatest(width - sparse_from + 1, F.lit(0))))
        .otherwise(F.array().cast("array<string>")).alias("trailing_sparse"),
        "source_lines", (F.col("source_lines") - 1 - records_n).alias("extra_lines"),
        ((F.col("source_lines") - 1 - records_n) > 0).alias("warn"))
    if uploads_table is not None:
        report = uploads_table.select("file_id", "file_name").join(report, "file_id", "right")
    return LoadedUploads(kept, headers, names, report)


def cells(recs: DataFrame, columns: DataFrame, padded: bool = False) -> DataFrame:
    """(file_id, record_no, position, column_name, value): every field of ``recs`` with its name in ``columns``.

    ``columns`` has file_id and names. With ``padded``, short records give NULL values up to the last column.
    """
    named = records.attach_per_file(recs, columns.select("file_id", "names"))
    taken = F.col("names") if padded else F.slice("names", 1, F.size("values"))
    return named.select("file_id", "record_no", "values", F.posexplode(taken).alias("p", "column_name")).select(
        "file_id", "record_no", (F.col("p") + 1).cast("int").alias("position"), "column_name",
        F.try_element_at("values", F.col("p") + 1).alias("value"))


# Canonical employee fields in the order staff exports list them, with the header
# names (after snake-casing) that stand for each.
STAFF_FIELDS = ["id", "full_name", "email_address", "phone", "join_date", "department", "salary", "active"]
STAFF_ALIASES = {
    "id": ["id", "employee_id", "emp_id"],
    "full_name": ["full_name", "name", "employee_name"],
    "email_address": ["email_address", "email", "e_mail"],
    "phone": ["phone", "phone_number", "telephone"],
    "join_date": ["join_date", "start_date", "date", "hire_date"],
    "department": ["department", "dept"],
    "salary": ["salary", "annual_salary"],
    "active": ["active", "is_active"],
}


#: A file whose header names this many employee fields is a staff export.
STAFF_MATCHES = 5


def _fields_by_name(headers: DataFrame) -> DataFrame:
    """``headers`` with ``base``, the name without a repeat number, and ``by_name``, the employee field it stands for."""
    lookup = F.create_map(*[F.lit(x) for f, names in STAFF_ALIASES.items() for a in names for x in (a, f)])
    named = headers.withColumn("base", F.regexp_replace(F.col("name"), "_[0-9]+\\z", ""))
    return named.withColumn("by_name", F.when(F.col("name") == F.col("base"), F.try_element_at(lookup, F.col("name"))))


def staff_recognition(headers: DataFrame, min_matches: int = STAFF_MATCHES) -> DataFrame:
    """Whether each upload counts as a staff export, and why.

    Columns: file_id, fields_named (employee fields in its header, sorted), unknown_columns
    (the other header names, sorted) and is_staff_export. A folder load leaves out the files for
    which this is false, so a staff export with unusual headers shows up here.
    """
    return _fields_by_name(headers).groupBy("file_id").agg(
        F.sort_array(F.collect_set("by_name")).alias("fields_named"),
        F.sort_array(F.collect_list(F.when(F.col("by_name").isNull(), F.col("name")))).alias("unknown_columns"),
    ).withColumn("is_staff_export", F.size("fields_named") >= min_matches)


def staff_layout(headers: DataFrame, min_matches: int = STAFF_MATCHES) -> DataFrame:
    """(file_id, position, field) for files whose header names at least ``min_matches`` employee fields.

    A name maps to the field it stands for. An empty or repeated header takes the field
    of its position in the usual export order, unless another header names that field;
    other unknown columns map to nothing.
    """
    named = _fields_by_name(headers)
    order = F.array(*[F.lit(f) for f in STAFF_FIELDS])
    # empty and repeated headers carry a number
    named = named.withColumn("by_position", F.when(F.col("name") != F.col("base"), F.try_element_at(order, F.col("position"))))
    per_file = named.groupBy("file_id").agg(
        F.count_distinct("by_name").alias("matches"), F.collect_set("by_name").alias("taken"),
        F.sort_array(F.collect_list(F.struct("position", "by_name", "by_position"))).alias("h"))
    staff = per_file.filter(F.col("matches") >= min_matches)
    free = F.when(~F.array_contains("taken", F.col("x.by_position")), F.col("x.by_position"))
    out = staff.select("file_id", "taken", F.explode("h").alias("x")).select(
        "file_id", F.col("x.position").alias("position"), F.coalesce(F.col("x.by_name"), free).alias("field"))
    return out.filter(F.col("field").isNotNull())


def folder_load_staff(file_lines: DataFrame, uploads_table: DataFrame | None = None) -> DataFrame:
    """One typed employee table from every staff export among the uploads.

    Columns: file_id, record_no, row_key, id bigint, full_name, email_address, phone,
    join_date date, department, salary double (cents kept), active boolean.
    """
    loaded = load_uploads(file_lines, uploads_table)
    layout = staff_layout(loaded.headers)
    # one position per field (the first, if a header names a field twice)
    first = layout.groupBy("file_id", "field").agg(F.min("position").alias("position"))
    per_file = first.groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "position")))
                                            .alias("at"))
    recs = records.attach_per_file(loaded.records, per_file)

    def field(name: str) -> Column:
        pos = F.try_element_at(F.col("at"), F.lit(name))
        return F.when(pos.isNotNull(), F.try_element_at(F.col("values"), pos))

    dept = field("department")
    dept = F.when(~F.lower(text.strip(dept)).isin(text.CLEAN_PLACEHOLDERS), dept)
    dept = F.when(F.length(text.strip(dept)) <= 3, F.upper(dept)).otherwise(F.initcap(dept))
    salary = field("salary")
    salary = F.coalesce(text.number_word_value(salary), salary)
    salary_text = text.without_number_symbols(salary)
    salary = F.when(text.num(salary_text).isNotNull(), salary_text).otherwise(salary)
    joined = dates.standardize_text(field("join_date"))
    return recs.select(
        "file_id", "record_no", (F.shiftleft(F.col("file_id"), 32) + F.col("record_no")).alias("row_key"),
        text.whole_bigint(field("id")).alias("id"),
        F.regexp_replace(text.strip(field("full_name")), " {2,}", " ").alias("full_name"),
        F.lower(text.strip(field("email_address"))).alias("email_address"),
        text.strip(field("phone")).alias("phone"),
        F.when(joined.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), joined.try_cast("date")).alias("join_date"),
        dept.alias("department"),
        text.num(salary).alias("salary"),
        text.boolean_text(text.strip(field("active"))).cast("boolean").alias("active"))


def infer_types(cell_table: DataFrame) -> DataFrame:
    """(file_id, column_name, data_type): the narrowest type every non-NULL value of a column converts to."""
    # each value gets one bit for each type that it could be; the bits that all values share remain.
    # What several tests need is a column of its own, so that it is worked out once
    plain, number = F.col("plain"), F.col("number")
    judged = cell_table.withColumn("plain", text.strip("value")).withColumn("number", text.num(F.col("plain")))
    whole = text.is_whole(number) & (number >= F.lit(text.BIGINT_LOW)) & (number < F.lit(text.BIGINT_HIGH))
    tests = [whole, number.isNotNull(), dates.day(plain, allow_time=False).isNotNull(),
             F.lower(plain).isin(text.TRUE_WORDS + text.FALSE_WORDS)]
    bits = sum((F.when(test, F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(tests)), F.lit(0))
    judged = judged.select("file_id", "position", "column_name", F.when(plain.isNotNull(), bits).alias("bits"))
    agg = judged.groupBy("file_id", "position", "column_name").agg(F.bit_and("bits").alias("bits"))
    kind = F.lit("string")
    for i, name in reversed(list(enumerate(["bigint", "double", "date", "boolean"]))):
        kind = F.when(F.col("bits").bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)).otherwise(kind)
    return agg.select("file_id", "position", "column_name", kind.alias("data_type"))


def scan_typed(file_lines: DataFrame) -> DataFrame:
    """Every field of every well-formed record with its column's inferred type and typed value.

    Records whose field count differs from the header's are malformed and skipped.
    Columns: file_id, record_no, position, column_name, data_type, value, number,
    day, flag (the typed value sits in the column that matches data_type).
    """
    recs, _ = chosen_records(written(repaired_lines(file_lines).select("file_id", "line_no", "line"), "repaired-lines"))
    header = recs.filter(F.col("record_no") == 0).select("file_id", F.size("values").alias("width"))
    data = records.attach_per_file(recs.filter(F.col("record_no") >= 1), header)
    well_formed = data.filter(F.size("values") == F.col("width")).drop("width")
    cell_table = cells(well_formed, uploads.table_columns(recs))
    types = infer_types(cell_table)
    out = cell_table.join(types, ["file_id", "position", "column_name"])
    v = F.col("value")
    t = F.col("data_type")
    return out.select(
        "file_id", "record_no", "position", "column_name", "data_type", "value",
        F.when(t == "bigint", text.whole_bigint(v).cast("double")).when(t == "double", text.num(v)).alias("number"),
        F.when(t == "date", dates.day(v, allow_time=False)).alias("day"),
        F.when(t == "boolean", text.boolean_value(v)).alias("flag"))


def _overflow_choice(file_lines: DataFrame) -> DataFrame:
    """(file_id, current_score, current_width, dialect, score, width, adopted) of files whose standard parse overflows.

    The standard parse (double quotes) is the bar; another dialect is adopted only when its
    parse leaves strictly fewer sparse trailing columns.
    """
    scores = written(uploads.dialect_scores(file_lines), "dialect-scores")
    current = scores.filter((F.col("dialect") == "dq") & (F.col("score") > 0)).select(
        "file_id", F.col("score").alias("current_score"), F.col("width").alias("current_width"))
    return current.join(uploads.best_dialect(scores), "file_id").withColumn("adopted", F.col("score") < F.col("current_score"))


def overflow_reparse(file_lines: DataFrame) -> DataFrame:
    """Per upload whose standard parse leaves sparse trailing columns: the dialect to adopt.

    The adopted parse's header is renamed with the strict rule.
    """
    choice = written(_overflow_choice(file_lines), "overflow-choice")
    recs = records.scan_records(file_lines, choice.select("file_id", "dialect")).filter(F.col("record_no") == 0)
    names = uploads.table_columns(recs, "strict").select("file_id", F.col("names").alias("columns"))
    return choice.select("file_id", "current_score", "dialect", "score", "adopted").join(names, "file_id", "left")


@dataclass
class RepairedOverflow:
    cells: DataFrame   # file_id, record_no, column_name, value, dialect, is_shifted
    report: DataFrame  # one row per file: columns and sparse columns before and after, flagged records


def overflow_repair(file_lines: DataFrame) -> RepairedOverflow:
    """The repaired records of every upload whose values spilled into extra columns.

    Where another dialect leaves fewer sparse last columns, its table is taken. Elsewhere the
    standard table stays, loses its sparse last columns, and the records that had text there are
    flagged as shifted. No record is removed; short ones are padded with NULL.
    """
    choice = written(_overflow_choice(file_lines), "overflow-choice")
    recs = written(records.scan_records(file_lines, choice.select("file_id", "dialect")), "records")
    left = F.when(F.col("adopted"), F.col("width")).otherwise(F.col("width") - F.col("score"))
    columns = uploads.table_columns(recs, "strict", with_header=False).join(choice, "file_id").withColumn("left", left)
    data = records.attach_per_file(recs.filter(F.col("record_no") >= 1).drop("dialect"), columns)
    spilled = F.exists(F.slice("values", F.col("left") + 1, F.greatest(F.size("values"), F.lit(1))),
                       lambda v: F.coalesce(text.strip(v) != "", F.lit(False)))
    data = data.withColumn("is_shifted", ~F.col("adopted") & spilled)
    flagged = data.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), F.count_if("is_shifted").alias("shifted_records"))
    report = choice.join(flagged, "file_id").select(
        "file_id", "dialect", F.col("current_width").alias("columns_before"), F.col("current_score").alias("sparse_before"),
        left.alias("columns_after"), F.when(F.col("adopted"), F.col("score")).otherwise(F.lit(0)).alias("sparse_after"),
        "records", "shifted_records")
    exploded = data.select("file_id", "record_no", "values", "dialect", "is_shifted",
                           F.posexplode(F.slice("names", 1, F.col("left"))).alias("p", "column_name"))
    return RepairedOverflow(exploded.select(
        "file_id", "record_no", "column_name", F.try_element_at("values", F.col("p") + 1).alias("value"),
        "dialect", "is_shifted"), report)
