"""Per-upload loading facts: delimiter evidence, dialect choice, reconciliation,
decoding damage and repair, and header names.

Everything is computed from the stored lines of every upload at once: per-line
work is a projection, per-file results are grouped aggregates that combine
map-side (so one very large upload costs no more shuffle than a small one), and
per-file facts are attached back to lines through ``records.attach_per_file``.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..functions.names import dedupe_names, snake_case_name, strict_name
from . import records

# Candidate charsets for re-decoding, in preference order.
CHARSETS = ["UTF-8", "ISO-8859-1", "windows-1252", "ISO-8859-15", "IBM437", "x-MacRoman"]
_CODEC_OF = {"windows-1252": "cp1252", "ISO-8859-15": "iso8859_15", "IBM437": "cp437", "x-MacRoman": "mac_roman"}
_HIGH_HALF = "".join(chr(b) for b in range(0x80, 0x100))


def _high_half(charset: str) -> str:
    """What bytes 0x80-0xFF decode to under a single-byte charset; undefined bytes give U+FFFD."""
    return bytes(range(0x80, 0x100)).decode(_CODEC_OF[charset], errors="replace")


def raw_line_profile(file_lines: DataFrame) -> DataFrame:
    """(file_id, separator, n_fields, lines): how many lines each candidate separator would split into n fields."""
    lines = records.distinct_lines(file_lines)
    t = F.regexp_replace("line", "\r\\z", "")
    sep = F.explode(F.array(*[F.lit(s) for s in records.SEPARATORS])).alias("separator")
    per = lines.select("file_id", t.alias("t"), sep)
    n = (F.length("t") - F.length(F.replace(F.col("t"), F.col("separator"), F.lit("")))) + 1
    return per.groupBy("file_id", "separator", n.cast("int").alias("n_fields")).agg(
        F.count(F.lit(1)).alias("lines"))


def dialect_scores(file_lines: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """(file_id, dialect, score, width, records) for every dialect whose parse of a file can differ.

    score: the longest run of last columns each NULL in at least 80% of the data
    records, the table padded to its widest record. Files without data records have no rows.
    ``states`` are the ``line_states`` under all these dialects, if known.
    """
    per_pos = records.filled_fields(file_lines) if states is None else records.filled_by_state(states)
    w = Window.partitionBy("file_id", "dialect")
    # every record has a first field, so the records are the rows at position 1
    per_pos = per_pos.withColumns({
        "records": F.sum(F.when(F.col("field_no") == 1, F.col("present")).otherwise(F.lit(0))).over(w),
        "width": F.max("field_no").over(w)})
    # a position is dense when under 80% of records are NULL there, in integers: 5 * non_null > records
    scored = per_pos.groupBy("file_id", "dialect").agg(
        F.first("records").alias("records"), F.first("width").alias("width"),
        F.max(F.when(5 * F.col("non_null") > F.col("records"), F.col("field_no"))).alias("last_dense"))
    return scored.select("file_id", "dialect", "records", "width",
                         (F.col("width") - F.coalesce("last_dense", F.lit(0))).cast("int").alias("score"))


def best_dialect(scores: DataFrame) -> DataFrame:
    """(file_id, dialect, score, width) of the lowest score per file; ties go to the earlier dialect."""
    order = F.array_position(F.array(*[F.lit(d) for d in records.DIALECT_ORDER]), F.col("dialect"))
    best = scores.groupBy("file_id").agg(F.min(F.struct("score", order.alias("rank"), "dialect", "width")).alias("b"))
    return best.select("file_id", "b.dialect", "b.score", "b.width")


def dialect_select(file_lines: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """(file_id, dialect, score, width): the dialect whose parse leaves the fewest trailing sparse columns.

    Ties go to the earlier dialect in dq, bs, sq, none order. A file with no data
    records scores 0 under every dialect.
    """
    files = file_lines.select("file_id").distinct()
    return files.join(best_dialect(dialect_scores(file_lines, states)), "file_id", "left").select(
        "file_id", F.coalesce("dialect", F.lit("dq")).alias("dialect"), F.coalesce("score", F.lit(0)).alias("score"),
        F.coalesce("width", F.lit(0)).alias("width"))


def load_reconcile(file_lines: DataFrame, recs: DataFrame | None = None) -> DataFrame:
    """Per file: source lines, data records, empty records, loaded rows and lines absorbed into quoted values.

    ``recs`` are the records under the standard dialect, if known.
    """
    if recs is None:
        recs = records.scan_records(file_lines, ("dq",))
    lines = records.distinct_lines(file_lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("source_lines"))
    filled = F.coalesce(F.exists("values", lambda v: v != ""), F.lit(False))
    per_file = recs.filter(F.col("record_no") >= 1).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~filled).alias("empty_records"))
    out = lines.join(per_file, "file_id", "left").select(
        "file_id", "source_lines", F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("empty_records", F.lit(0)).alias("empty_records"))
    extra = F.col("source_lines") - 1 - F.col("records")
    return out.select("file_id", "source_lines", "records", "empty_records",
                      (F.col("records") - F.col("empty_records")).alias("loaded"),
                      extra.alias("extra_lines"), (extra > 0).alias("warn"))


def encoding_damage(file_lines: DataFrame, recs: DataFrame | None = None) -> DataFrame:
    """Per file: lines, lines holding U+FFFD, and data fields that spell the placeholder 'unknown'.

    ``recs`` are the records under the standard dialect, if known.
    """
    if recs is None:
        recs = records.scan_records(file_lines, ("dq",))
    lines = records.distinct_lines(file_lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line").contains("\ufffd")).alias("damaged_lines"))
    unknown = recs.filter(F.col("record_no") >= 1).select("file_id", F.explode("values").alias("value")).groupBy("file_id").agg(
        F.count_if(F.lower(text.strip("value")) == "unknown").alias("unknown_fields"))
    return lines.join(unknown, "file_id", "left").select(
        "file_id", "lines", "damaged_lines", F.coalesce("unknown_fields", F.lit(0)).alias("unknown_fields"))


def _decoded(raw_no_bom: Column, utf8_text: Column, charset: str) -> Column:
    if charset == "UTF-8":
        return utf8_text
    latin1 = F.decode(raw_no_bom, "ISO-8859-1")
    if charset == "ISO-8859-1":
        return latin1
    return F.translate(latin1, _HIGH_HALF, _high_half(charset))


def _damage(raw_no_bom: Column, utf8_text: Column, charset: str) -> tuple[Column, Column]:
    """Whether the line, decoded with ``charset``, holds U+FFFD, and whether it holds a C1 control character."""
    if charset == "UTF-8":
        return utf8_text.contains("\ufffd"), utf8_text.rlike("[\\x{80}-\\x{9F}]")
    # a single-byte charset decodes each byte by itself, so the bytes that give such characters tell
    latin1 = F.decode(raw_no_bom, "ISO-8859-1")
    decoded = _HIGH_HALF if charset == "ISO-8859-1" else _high_half(charset)

    def has(is_bad) -> Column:
        found = "".join(f"\\x{{{ord(b):X}}}" for b, c in zip(_HIGH_HALF, decoded) if is_bad(c))
        return latin1.rlike(f"[{found}]") if found else F.lit(False)

    return has(lambda c: c == "\ufffd"), has(lambda c: "\x80" <= c <= "\x9f")


def _without_bom(lines: DataFrame) -> DataFrame:
    """Add raw_nb and utf8: the raw bytes and UTF-8 text with a leading BOM dropped on the file's first line."""
    first = F.col("line_no") == F.col("first_line_no")
    bom = F.unhex(F.lit("EFBBBF"))
    raw = F.when(first & (F.substring("raw", 1, 3) == bom), F.expr("substring(raw, 4)")).otherwise(F.col("raw"))
    utf8 = F.when(first, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    lines = lines.withColumns({"raw_nb": raw, "utf8": utf8})
    # a line of ASCII bytes decodes the same under every candidate and holds no damage,
    # so only lines with a byte above 0x7F (seen as a non-ASCII character) are decoded six ways
    return lines.withColumn("high", F.col("utf8").rlike("[^\\x00-\\x7F]"))


def _damage_mask(lines: DataFrame) -> DataFrame:
    """Add ``mask``: bit 2i set when the line decoded with candidate i holds U+FFFD, bit 2i+1
    when it holds a C1 control character (0 for ASCII lines)."""
    mask = F.lit(0)
    for i, cs in enumerate(CHARSETS):
        bad, c1 = _damage(F.col("raw_nb"), F.col("utf8"), cs)
        mask = mask + F.when(bad, F.lit(1 << (2 * i))).otherwise(F.lit(0)) \
            + F.when(c1, F.lit(1 << (2 * i + 1))).otherwise(F.lit(0))
    return lines.withColumn("mask", F.when(F.col("high"), mask).otherwise(F.lit(0)))


def _choice_from_masks(flags: DataFrame) -> DataFrame:
    """(file_id, charset) from one row per distinct line with its damage mask."""
    def bit(k: int) -> Column:
        return F.count_if(F.shiftright(F.col("mask"), k) % 2 == 1)

    scores = flags.groupBy("file_id").agg(*[x for i in range(len(CHARSETS))
                                            for x in (bit(2 * i).alias(f"b{i}"), bit(2 * i + 1).alias(f"c{i}"))])
    best = F.least(*[F.struct(F.col(f"b{i}").alias("b"), F.col(f"c{i}").alias("c"), F.lit(i).alias("i"))
                     for i in range(len(CHARSETS))])
    utf = F.struct(F.col("b0").alias("b"), F.col("c0").alias("c"))
    chosen_index = F.when(F.struct(best["b"].alias("b"), best["c"].alias("c")) < utf, best["i"]).otherwise(F.lit(0))
    names = F.array(*[F.lit(c) for c in CHARSETS])
    return scores.select("file_id", F.element_at(names, chosen_index + 1).alias("charset"))


def charset_choice(file_lines: DataFrame, max_broadcast: int = records.BROADCAST_FILES) -> DataFrame:
    """(file_id, charset): the candidate charset that removes the most decoding damage per file.

    A file's score under a charset is (lines with U+FFFD, lines with a C1 control
    character); the first candidate with the lowest score wins only when it is
    strictly better than UTF-8. Each line's twelve damage flags are computed where
    the line is read and packed into one integer, so the deduplicating shuffle
    moves (file_id, line_no, flags) instead of the raw bytes.
    """
    heads = file_lines.groupBy("file_id").agg(F.min("line_no").alias("first_line_no"))
    lines = records.attach_per_file(file_lines.select("file_id", "line_no", "line", "raw"), heads,
                                    max_broadcast=max_broadcast)
    flags = _damage_mask(_without_bom(lines)).select("file_id", "line_no", "mask")
    return _choice_from_masks(flags.dropDuplicates(["file_id", "line_no"]))


def encoding_repair(file_lines: DataFrame, max_broadcast: int = records.BROADCAST_FILES) -> DataFrame:
    """(file_id, line_no, charset, line): every distinct line re-decoded with its file's best charset.

    The distinct lines (raw bytes included) are needed for the output anyway, so they
    are deduplicated once and both scored and decoded from there.
    """
    heads = file_lines.groupBy("file_id").agg(F.min("line_no").alias("first_line_no"))
    lines = records.distinct_lines(file_lines, with_raw=True)
    lines = _damage_mask(_without_bom(records.attach_per_file(lines, heads, max_broadcast=max_broadcast)))
    choice = _choice_from_masks(lines.select("file_id", "line_no", "mask"))
    lines = records.attach_per_file(lines, choice, max_broadcast=max_broadcast)
    decoded = None
    for cs in CHARSETS:
        d = _decoded(F.col("raw_nb"), F.col("utf8"), cs)
        decoded = F.when(F.col("charset") == cs, d) if decoded is None else decoded.when(F.col("charset") == cs, d)
    decoded = F.when(F.col("high"), decoded).otherwise(F.col("utf8"))
    return lines.select("file_id", "line_no", "charset", decoded.alias("decoded")).select(
        "file_id", "line_no", "charset", records.without_cr(F.col("decoded")).alias("line"))


def header_fields(fields: DataFrame) -> DataFrame:
    """(file_id, position, raw_name): the fields of each file's header record."""
    return fields.filter(F.col("record_no") == 0).select(
        "file_id", F.col("field_no").alias("position"), F.col("value").alias("raw_name"))


def header_names(fields: DataFrame, rule: str = "snake") -> DataFrame:
    """(file_id, position, raw_name, name): header names under the snake-case or strict rule,
    made unique within each file in position order.

    Names are gathered per file (a header's width, not its data) to number repeats.
    """
    heads = header_fields(fields)
    make = snake_case_name if rule == "snake" else strict_name
    named = heads.withColumn("base", make(F.col("raw_name"), F.col("position")))
    per_file = named.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("position", "raw_name", "base"))).alias("h"))
    unique = dedupe_names(F.transform("h", lambda x: x["base"]))
    out = per_file.select("file_id", F.explode(F.arrays_zip(F.col("h").alias("h"), unique.alias("name"))).alias("z"))
    return out.select("file_id", F.col("z.h.position").cast("int").alias("position"),
                      F.col("z.h.raw_name").alias("raw_name"), F.col("z.name").alias("name"))


def table_columns(recs: DataFrame, rule: str = "snake", with_header: bool = True) -> DataFrame:
    """(file_id, header_width, widest, names): the column names of each file's table of records.

    The table is as wide as its widest data record and, with ``with_header``, its header. Columns
    beyond the header are named like columns without a name; all names of a file differ.
    """
    header = recs.filter(F.col("record_no") == 0).select("file_id", F.col("values").alias("header"))
    widest = recs.filter(F.col("record_no") >= 1).groupBy("file_id").agg(F.max(F.size("values")).alias("widest"))
    files = header.join(widest, "file_id", "left").withColumn("widest", F.coalesce("widest", F.lit(0)))
    width = F.greatest(F.size("header"), F.col("widest")) if with_header else F.col("widest")
    make = snake_case_name if rule == "snake" else strict_name
    names = F.transform(F.sequence(F.lit(1), width), lambda i: make(F.try_element_at(F.col("header"), i), i))
    names = F.when(width > 0, dedupe_names(names)).otherwise(F.array().cast("array<string>"))
    return files.select("file_id", F.size("header").alias("header_width"), "widest", names.alias("names"))


def header_catalog(names: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per column name across uploads: files using it, first upload time, raw spellings."""
    first = uploads.select("file_id", "uploaded_at").groupBy("file_id").agg(F.min("uploaded_at").alias("uploaded_at"))
    named = names.join(first, "file_id", "left")
    return named.groupBy("name").agg(
        F.count_distinct("file_id").alias("files"), F.min("uploaded_at").alias("first_upload"),
        F.sort_array(F.collect_set("raw_name")).alias("raw_spellings"))


def record_keys(file_lines: DataFrame) -> DataFrame:
    """(file_id, record_no, first_line_no, row_key) for every data record.

    row_key = file_id * 2^32 + record_no: unique and ordered like (file_id,
    record_no) for file ids in [0, 2^31) and under 2^32 records per file, and the
    same on every run.
    """
    states = records.line_states(file_lines, ("dq",))
    starts = states.filter((F.col("start") == 0) & (F.col("record_no") >= 1))
    return starts.select("file_id", "record_no", F.col("line_no").alias("first_line_no"),
                         (F.shiftleft(F.col("file_id"), 32) + F.col("record_no")).alias("row_key"))


def upload_health(uploads: DataFrame, file_lines: DataFrame) -> DataFrame:
    """One triage row per upload: separator, dialect, charset, line and record counts, damage."""
    # one scan of the lines under all dialects serves the choice and the standard parse, and one parse two reports
    states = records.line_states(file_lines, None)
    recs = records.joined_records(states.filter(F.col("dialect") == "dq")).persist(StorageLevel.MEMORY_AND_DISK)
    heads = records.file_heads(file_lines).select("file_id", "separator")
    dialects = dialect_select(file_lines, states).select("file_id", "dialect")
    charsets = charset_choice(file_lines)
    recon = load_reconcile(file_lines, recs).select("file_id", "source_lines", "records", "empty_records",
                                                       "extra_lines")
    damage = encoding_damage(file_lines, recs).select("file_id", "damaged_lines")
    out = uploads.select("file_id", "file_name", "uploaded_at")
    for part in (heads, dialects, charsets, recon, damage):
        out = out.join(part, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id", "file_name", "uploaded_at", "separator", "dialect", "charset",
        *[F.coalesce(c, zero).alias(c) for c in ("source_lines", "records", "empty_records", "extra_lines",
                                                 "damaged_lines")])
