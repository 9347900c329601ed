"""Delimited records from uploads stored line by line.

An upload arrives as rows of ``(file_id, line_no, line)``: its bytes split at
``\\n``. Turning lines back into CSV records needs one fact per line that depends
on every earlier line of the file: whether the line starts inside a quoted value.
Each line maps that state to the state after it (one of: keep, flip, reset to
outside, reset to inside), and those maps compose, so the start states are a
prefix scan. The scan runs in two levels:

1. lines are hash-partitioned by ``(file_id, chunk)``, where a chunk is a fixed
   range of line numbers, and a window per chunk composes the maps within it;
2. one row per chunk is scanned per file (a small table), and the chunk's
   starting state and record offset are joined back to its lines.

So no task ever holds more than one chunk of one file, however large the file,
and the big table is shuffled once. Lines are tokenised with regular expressions
(JVM-side, no Python); only lines that contain a quote character need them.

Dialects: ``dq`` (quote ``"``, doubled inside), ``bs`` (quote ``"``, backslash
makes the next character literal), ``sq`` (quote ``'``, doubled), ``none`` (no
quoting).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Candidate separators, in tie-break order.
SEPARATORS = [",", ";", "\t", "|"]
DIALECT_ORDER = ["dq", "bs", "sq", "none"]
Dialects = list[str] | tuple[str, ...] | DataFrame | None
CHUNK_LINES = 65536
BROADCAST_FILES = 1_000_000


@dataclass(frozen=True)
class Dialect:
    name: str
    quote: str | None
    backslash: bool


DIALECTS = {
    "dq": Dialect("dq", '"', False),
    "bs": Dialect("bs", '"', True),
    "sq": Dialect("sq", "'", False),
    "none": Dialect("none", None, False),
}


def _sep_re(sep: str) -> str:
    return {",": ",", ";": ";", "\t": "\\t", "|": "\\|"}[sep]


def _content_re(d: Dialect) -> str:
    q = d.quote
    if d.backslash:
        return f"(?:[^{q}\\\\]|\\\\(?s:.)|\\\\\\z)*+"
    return f"(?:[^{q}]|{q}{q})*+"


def field_pattern(d: Dialect, sep: str) -> str:
    """A separator and the field after it (group 1, as written), anchored where the previous match ended.

    A line needs a separator before it, so that every field has one.
    """
    s = _sep_re(sep)
    q = d.quote
    return f"\\G{s}({q}{_content_re(d)}{q}?[^{s}]*|[^{s}]*)"


def quoted_pattern(d: Dialect) -> str:
    """A quoted field as written. Groups: 1 content, 2 text after the closing quote."""
    q = d.quote
    return f"(?s)^{q}({_content_re(d)}){q}?(.*)\\z"


def open_pattern(d: Dialect, sep: str) -> str:
    """Matches a line whose last field is a quoted value still open at the line end."""
    s = _sep_re(sep)
    q = d.quote
    c = _content_re(d)
    complete = f"(?:{q}{c}{q}[^{s}]*|[^{s}{q}][^{s}]*|)"
    return f"^(?:{complete}{s})*+{q}{c}\\z"


def _pattern_for(builder, dialect: Column, sep: Column, names: list[str]) -> Column:
    """The regex text for each row's (dialect, separator), as a CASE of literals.

    Rows reach a task grouped by file and dialect, so a regex function given this
    column recompiles only when the pattern changes, while the plan holds a single
    regex call instead of one per combination.
    """
    expr = None
    for name in names:
        d = DIALECTS[name]
        if d.quote is None:
            continue
        for s in SEPARATORS:
            cond = (dialect == F.lit(name)) & (sep == F.lit(s))
            val = F.lit(builder(d, s))
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None).cast("string")


def _quote_of(dialect: Column) -> Column:
    return F.when(dialect == "sq", F.lit("'")).when(dialect == "none", F.lit(None)).otherwise(F.lit('"'))


def distinct_lines(file_lines: DataFrame, with_raw: bool = False) -> DataFrame:
    """One row per (file_id, line_no): repeated deliveries of a line count once."""
    cols = ["file_id", "line_no", "line"] + (["raw"] if with_raw else [])
    return file_lines.select(*cols).dropDuplicates(["file_id", "line_no"])


def without_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.regexp_replace(line, "\r\\z", "")).otherwise(line)


def clean_line(line: Column, first: Column, drop_cr: bool = True) -> Column:
    """Drop one trailing carriage return, and a leading byte-order mark on the file's first line.

    ``drop_cr=False`` keeps carriage returns, for files known to end lines with ``\\n`` only.
    """
    no_cr = without_cr(line) if drop_cr else line
    return F.when(first, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def separator_of(first_line: Column) -> Column:
    """The candidate separator that occurs most often in the header line; ties go to the earlier one."""
    counts = [F.length(first_line) - F.length(F.replace(first_line, F.lit(s), F.lit(""))) for s in SEPARATORS]
    best = F.greatest(*counts)
    expr = None
    for s, c in zip(SEPARATORS, counts):
        expr = F.when(c == best, F.lit(s)) if expr is None else expr.when(c == best, F.lit(s))
    return expr


def _possible_dialects(line: Column) -> Column:
    """An aggregate: the dialects whose parses of a file can differ, each standing for the later ones equal to it.

    A quote mark counts only where it opens a field, and a backslash only between quotes. So a file
    without such marks has one parse, whatever the dialect.
    """
    opens = {q: F.bool_or(line.contains(q) & line.rlike(f"(?:^\ufeff?|[,;\t|]){q}")) for q in ('"', "'")}
    escapes = F.bool_or(line.contains("\\"))
    return F.array_compact(F.array(
        F.lit("dq"), F.when(opens['"'] & escapes, F.lit("bs")), F.when(opens['"'] | opens["'"], F.lit("sq")),
        F.when(opens['"'] & opens["'"], F.lit("none"))))


def file_heads(file_lines: DataFrame, drop_cr: bool = True) -> DataFrame:
    """(file_id, first_line_no, separator, span, lines, dialects) per file, the first two from its lowest-numbered line.

    span is the distance from the lowest to the highest line number, lines the number of
    delivered lines and dialects those whose parses can differ. A grouped aggregate that
    combines map-side: one row per file leaves each task.
    """
    heads = file_lines.groupBy("file_id").agg(
        F.min("line_no").alias("first_line_no"), F.min_by("line", "line_no").alias("__first"),
        (F.max("line_no") - F.min("line_no") + 1).alias("span"), F.count(F.lit(1)).alias("lines"),
        _possible_dialects(F.col("line")).alias("dialects"))
    first = clean_line(F.col("__first"), F.lit(True), drop_cr)
    return heads.select("file_id", "first_line_no", separator_of(first).alias("separator"), "span", "lines", "dialects")


def attach_per_file(big: DataFrame, per_file: DataFrame, key: str | list[str] = "file_id",
                    max_broadcast: int = BROADCAST_FILES) -> DataFrame:
    """Join one-row-per-file facts to a large per-line table.

    The per-file table is materialised once (checkpointed to the session's
    checkpoint folder) and counted; when it is small enough it is broadcast, so the
    large side is not shuffled by file (one file may hold a large share of all
    lines). Beyond the bound it is a shuffle join, where adaptive execution splits
    the partition of a hot file.
    """
    ensure_checkpoint_dir(per_file.sparkSession)
    small = per_file.checkpoint(eager=True)
    if small.count() <= max_broadcast:
        return big.join(F.broadcast(small), key)
    return big.join(small, key)


def _scan(df: DataFrame, part: list[str], order: str, e0: str, e1: str) -> DataFrame:
    """Compose per-row state maps (e0, e1) = state after the row when entering in state 0 / 1.

    Adds ``s0`` and ``s1``, the state before each row when the partition is entered in state 0 or 1,
    and ``a0`` and ``a1``, the state after it.
    """
    w = Window.partitionBy(*part).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_const = F.col(e0) == F.col(e1)
    is_swap = ((F.col(e0) == 1) & (F.col(e1) == 0)).cast("int")
    df = df.withColumn("swaps", F.sum(is_swap).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    df = df.withColumns({
        "last_const": F.last(F.when(is_const, F.col(e0)), ignorenulls=True).over(before),
        "swaps_at": F.last(F.when(is_const, F.col("swaps")), ignorenulls=True).over(before),
    })
    parity = (F.col("swaps") - is_swap - F.coalesce(F.col("swaps_at"), F.lit(0))) % 2
    df = df.withColumns({f"s{i}": ((F.coalesce(F.col("last_const"), F.lit(i)) + parity) % 2).cast("int") for i in (0, 1)})
    return df.withColumns({f"a{i}": F.when(F.col(f"s{i}") == 0, F.col(e0)).otherwise(F.col(e1)) for i in (0, 1)}).drop(
        "swaps", "last_const", "swaps_at")


def line_states(file_lines: DataFrame, dialects: Dialects = ("dq",),
                chunk_lines: int = CHUNK_LINES, max_broadcast: int = BROADCAST_FILES,
                drop_cr: bool = True) -> DataFrame:
    """Per distinct line and dialect: cleaned text, separator, start state and record number.

    Columns: file_id, dialect, line_no, text, separator, quoted_line (text holds the
    quote character), start (1 when the line begins inside a quoted value), end (1 when it
    ends inside one), record_no (0 for the header record), first_line_no.

    ``dialects`` names those for all files, or is a table (file_id, dialect) that gives each file
    its own; files it lacks are left out. None takes all whose parses can differ.
    """
    heads = file_heads(file_lines, drop_cr)
    if isinstance(dialects, DataFrame):
        heads = heads.drop("dialects").join(dialects.groupBy("file_id").agg(F.collect_set("dialect").alias("dialects")), "file_id")
    elif dialects is not None:
        heads = heads.withColumn("dialects", F.array(*[F.lit(d) for d in dialects]))
    lines = file_lines.select("file_id", "line_no", "line")
    lines = attach_per_file(lines, heads, max_broadcast=max_broadcast)
    # chunks are ranges of line numbers about chunk_lines lines long: for numbering with
    # gaps the range widens with the file's span per line, so the chunk count stays near
    # lines / chunk_lines
    width = F.greatest(F.lit(float(chunk_lines)),
                       F.lit(float(chunk_lines)) * F.col("span").cast("double") / F.col("lines").cast("double"))
    chunk = F.floor((F.col("line_no") - F.col("first_line_no")).cast("double") / width).cast("bigint")
    lines = lines.withColumns({"chunk": chunk, "dialect": F.explode("dialects")}).drop("dialects")
    # the one shuffle of the lines: every later step keys on (file, dialect, chunk)
    lines = lines.repartition("file_id", "dialect", "chunk")
    lines = lines.dropDuplicates(["file_id", "dialect", "chunk", "line_no"])
    lines = lines.withColumn("text", clean_line(F.col("line"), F.col("line_no") == F.col("first_line_no"), drop_cr))

    quote = _quote_of(F.col("dialect"))
    quoted_line = F.coalesce(F.col("text").contains(quote), F.lit(False))
    d, s, t = F.col("dialect"), F.col("separator"), F.col("text")
    named = list(dialects) if isinstance(dialects, (list, tuple)) else DIALECT_ORDER
    open_re = _pattern_for(open_pattern, d, s, named)
    e0 = F.regexp_like(t, open_re)
    e1 = F.regexp_like(F.concat(quote, t), open_re)
    lines = lines.withColumns({
        "quoted_line": quoted_line,
        "e0": F.when(quoted_line, e0.cast("int")).otherwise(F.lit(0)),
        "e1": F.when(quoted_line, e1.cast("int")).otherwise(F.lit(1)),
    }).select("file_id", "dialect", "chunk", "line_no", "text", "separator", "quoted_line", "first_line_no", "e0", "e1")

    # level 1: compose within each chunk, for both possible chunk entry states
    part = ["file_id", "dialect", "chunk"]
    lines = _scan(lines, part, "line_no", "e0", "e1").drop("e0", "e1")
    wcum = Window.partitionBy(*part).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumns({f"c{i}": F.sum((F.col(f"s{i}") == 0).cast("int")).over(wcum) for i in (0, 1)})

    # the per-line result feeds both the chunk summary and the join back: keep it, so
    # the lines are scanned and shuffled once (lost blocks are recomputed from lineage)
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)

    # level 2: one row per chunk, scanned per file
    chunks = lines.groupBy(*part).agg(
        F.max_by("a0", "line_no").alias("ce0"), F.max_by("a1", "line_no").alias("ce1"),
        F.max_by("c0", "line_no").alias("n0"), F.max_by("c1", "line_no").alias("n1"))
    chunks = _scan(chunks, ["file_id", "dialect"], "chunk", "ce0", "ce1").withColumnRenamed("s0", "entry")
    wc = Window.partitionBy("file_id", "dialect").orderBy("chunk")
    taken = F.when(F.col("entry") == 0, F.col("n0")).otherwise(F.col("n1"))
    chunks = chunks.withColumn("offset", F.coalesce(
        F.sum(taken).over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chunks = chunks.select(*part, "entry", "offset")

    out = lines.join(chunks, part)
    start, end, starts = (F.when(F.col("entry") == 0, F.col(f"{c}0")).otherwise(F.col(f"{c}1")) for c in "sac")
    return out.select(
        "file_id", "dialect", "line_no", "text", "separator", "quoted_line", "first_line_no",
        start.alias("start"), end.alias("end"), (F.col("offset") + starts - 1).cast("bigint").alias("record_no"))


def _plain_lines(states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines that are a whole record without quote marks, with their ``fields``; all other lines).

    Most lines are plain: splitting them at the separator is all that they need.
    """
    plain = ~F.col("quoted_line") & (F.col("start") == 0)
    # a pattern of one character, or one escaped sign, splits without a regular expression
    sep_re = F.when(F.col("separator") == "|", F.lit("\\|")).otherwise(F.col("separator"))
    whole = states.filter(plain & F.col("text").isNotNull()).withColumn("fields", F.split("text", sep_re, -1))
    return whole, states.filter(~plain)


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add ``tokens``, the fields as written, and ``multi``, of lines that are not plain.

    A line that starts inside a quoted value gets a quote mark before it, so its first token continues
    that value. ``multi`` tells lines of records that span lines. It depends on the states alone, so lines
    are chosen by it before they are split.
    """
    s, t = F.col("separator"), F.col("text")
    field_re = _pattern_for(field_pattern, F.col("dialect"), s, DIALECT_ORDER)
    scanned = F.when(F.col("start") == 1, F.concat(_quote_of(F.col("dialect")), t)).otherwise(t)
    # a line without quote characters that starts inside a quoted value continues it whole
    tokens = F.when(F.col("quoted_line"), F.regexp_extract_all(F.concat(s, scanned), field_re, 1)).otherwise(F.array(scanned))
    return lines.withColumns({"multi": (F.col("start") == 1) | (F.col("end") == 1), "tokens": tokens})


def _quoted_parts(token: Column, dialect: Column) -> tuple[Column, Column]:
    """The content of a quoted token and the text after its closing quote."""
    pattern = None
    for name in DIALECT_ORDER[:3]:
        value = F.lit(quoted_pattern(DIALECTS[name]))
        pattern = F.when(dialect == name, value) if pattern is None else pattern.when(dialect == name, value)
    # most have a quote mark at either end and none between
    quote = _quote_of(dialect)
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    simple = (F.length(token) > 1) & token.endswith(quote) & ~inner.contains(quote) & ~inner.contains("\\")
    return (F.when(simple, inner).otherwise(F.call_function("regexp_extract", token, pattern, F.lit(1))),
            F.when(simple, F.lit("")).otherwise(F.call_function("regexp_extract", token, pattern, F.lit(2))))


def _unescape(content: Column, dialect: Column) -> Column:
    return (F.when(dialect == "bs", F.regexp_replace(content, r"(?s)\\(.)", "$1"))
            .when(dialect == "sq", F.replace(content, F.lit("''"), F.lit("'")))
            .otherwise(F.replace(content, F.lit('""'), F.lit('"'))))


def _value(quoted: Column, content: Column, after: Column, dialect: Column) -> Column:
    return (F.when(quoted, F.concat(_unescape(content, dialect), F.coalesce(after, F.lit(""))))
            .otherwise(F.when(content != "", content)))


def scan_records(file_lines: DataFrame, dialects: Dialects = ("dq",),
                 chunk_lines: int = CHUNK_LINES, max_broadcast: int = BROADCAST_FILES,
                 drop_cr: bool = True) -> DataFrame:
    """Every record as an array of field values: (file_id, dialect, record_no, values).

    A value is NULL for an empty unquoted field and '' for an empty quoted one.
    Records on a single line (the usual case) are built in place with no further
    shuffle; only the lines of records that span lines are grouped by record.
    """
    return joined_records(line_states(file_lines, dialects, chunk_lines, max_broadcast, drop_cr))


def joined_records(states: DataFrame) -> DataFrame:
    """The records of ``scan_records`` from lines whose ``line_states`` are known."""
    whole, rest = _plain_lines(states)
    plain = whole.select("file_id", "dialect", "record_no", F.transform("fields", lambda v: F.when(v != "", v)).alias("values"))
    lines = _with_tokens(rest)
    opened = lambda token: token.startswith(_quote_of(F.col("dialect")))

    def token_value(t: Column) -> Column:
        content, after = _quoted_parts(t, F.col("dialect"))
        return F.when(opened(t), _value(F.lit(True), content, after, F.col("dialect"))).otherwise(F.when(t != "", t))

    single = lines.filter(~F.col("multi")).select(
        "file_id", "dialect", "record_no", F.transform("tokens", token_value).alias("values"))

    multi = lines.filter(F.col("multi")).select(
        "file_id", "dialect", "record_no", "line_no", "start", "tokens",
        (F.size("tokens") - F.col("start")).alias("new_fields"))
    # fields started by the earlier lines of the same record (a window per multi-line record)
    wr = Window.partitionBy("file_id", "dialect", "record_no").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    multi = multi.withColumn("base", F.coalesce(F.sum("new_fields").over(wr), F.lit(0)))
    frags = multi.select("file_id", "dialect", "record_no", "line_no", "start", "base",
                         F.posexplode("tokens").alias("pos0", "tok"))
    tok = F.col("tok")
    quoted = F.coalesce(opened(tok), F.lit(True))
    content, after = _quoted_parts(tok, F.col("dialect"))
    frags = frags.select(
        "file_id", "dialect", "record_no", "line_no",
        (F.col("base") + F.col("pos0") + 1 - F.col("start")).alias("field_no"),
        F.when(quoted, content).otherwise(tok).alias("content"), F.when(quoted, after).otherwise("").alias("after"),
        quoted.alias("quoted"))
    parts = frags.groupBy("file_id", "dialect", "record_no", "field_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "content", "after", "quoted"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["content"]), "\n")
    last_after = F.element_at(F.col("parts"), -1)["after"]
    first_quoted = F.element_at(F.col("parts"), 1)["quoted"]
    fields = parts.select("file_id", "dialect", "record_no", "field_no",
                          _value(first_quoted, joined, last_after, F.col("dialect")).alias("value"))
    multi_out = fields.groupBy("file_id", "dialect", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("field_no", "value"))).alias("f")).select(
        "file_id", "dialect", "record_no", F.transform("f", lambda x: x["value"]).alias("values"))
    return plain.unionByName(single).unionByName(multi_out)


def filled_fields(file_lines: DataFrame, dialects: Dialects = None) -> DataFrame:
    """(file_id, dialect, field_no, present, non_null): in how many data records a field exists and holds a value.

    Only marks of empty and filled fields are gathered, no text. So a stray quote mark that swallows
    the rest of a file under one dialect costs no more than any other value.
    """
    return filled_by_state(line_states(file_lines, dialects))


def filled_by_state(states: DataFrame) -> DataFrame:
    """The counts of ``filled_fields`` from lines whose ``line_states`` are known."""
    whole, rest = _plain_lines(states.filter(F.col("record_no") >= 1))
    plain = whole.select("file_id", "dialect", F.lit(0).cast("long").alias("before"), F.transform("fields", lambda v: v != "").alias("filled"))
    # lines amid a quoted value begin no field
    lines = _with_tokens(rest.filter(F.col("quoted_line") | (F.col("start") == 0)))
    begun = F.slice("tokens", F.col("start") + 1, F.size("tokens"))
    lines = lines.select("file_id", "dialect", "record_no", "line_no", F.transform(begun, lambda t: t != "").alias("filled"), "multi")
    earlier = Window.partitionBy("file_id", "dialect", "record_no").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    several = lines.filter("multi").withColumn("before", F.coalesce(F.sum(F.size("filled")).over(earlier), F.lit(0)))
    marks = lines.filter("not multi").withColumn("before", F.lit(0).cast("long")).unionByName(several).select(*plain.columns)
    # few records differ in which fields they fill, so equal ones are counted before their fields are told apart
    alike = plain.unionByName(marks).groupBy(*plain.columns).agg(F.count(F.lit(1)).alias("n"))
    fields = alike.select("file_id", "dialect", "before", "n", F.posexplode("filled").alias("pos0", "is_filled"))
    return fields.groupBy("file_id", "dialect", (F.col("before") + F.col("pos0") + 1).cast("int").alias("field_no")).agg(
        F.sum("n").alias("present"), F.sum(F.when(F.col("is_filled"), F.col("n")).otherwise(0)).alias("non_null"))


def scan_fields(file_lines: DataFrame, dialects: Dialects = ("dq",),
                chunk_lines: int = CHUNK_LINES, max_broadcast: int = BROADCAST_FILES,
                drop_cr: bool = True) -> DataFrame:
    """Every field of every record: (file_id, dialect, record_no, field_no, value)."""
    recs = scan_records(file_lines, dialects, chunk_lines, max_broadcast, drop_cr)
    return recs.select("file_id", "dialect", "record_no", F.posexplode("values").alias("pos0", "value")).select(
        "file_id", "dialect", "record_no", (F.col("pos0") + 1).cast("int").alias("field_no"), "value")


def csv_scan_text(file_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """(file_id, record_no, field_no, value) for every field, header included, standard double quotes."""
    return scan_fields(file_lines, ("dq",), chunk_lines).select("file_id", "record_no", "field_no", "value")
