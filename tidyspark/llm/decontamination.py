"""Finds test passages in training documents with a positional inverted index.

The index holds a posting (document, position, term) for every place where a term of the test
passages occurs in a training document. A phrase is found by intersecting posting lists shifted by
the offsets of its terms, beginning with the rarest term: its postings give the places where the
phrase could start, and only there are the other lists looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.storage import small, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: The empty string before the first word and after the last one is a term too: its last position tells a document's length.
EDGE = ""


def terms_of(text: Column) -> Column:
    """Words of a text from index 1 on, with A-Z in lower case, between two empty strings. NULL has no words."""
    return F.split(F.concat(F.lit("\n"), F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit("\n")), BETWEEN_WORDS)


def passage_terms(passages: DataFrame, item_id: str, text: str) -> DataFrame:
    """A row for each word of each passage: ``passage``, ``item_id``, ``at`` (from 1), ``term``, ``n_terms``.

    Rows with equal texts or equal ids stay separate passages. Passages without words drop out.
    """
    numbered = passages.select(F.monotonically_increasing_id().alias("passage"), F.col(item_id).alias("item_id"), terms_of(F.col(text)).alias("terms"))
    placed = numbered.select("passage", "item_id", (F.size("terms") - 2).alias("n_terms"), F.posexplode("terms").alias("at", "term"))
    return placed.where(F.col("term") != EDGE)


def numbered_terms(words: DataFrame) -> DataFrame:
    """The distinct terms of ``passage_terms`` and EDGE, with a ``term_id`` each."""
    edge = words.sparkSession.range(1).select(F.lit(EDGE).alias("term"))
    return words.select("term").union(edge).distinct().select("term", F.monotonically_increasing_id().alias("term_id"))


def positional_index(documents: DataFrame, doc_id: str, text: str, terms: DataFrame, *others: str) -> DataFrame:
    """Postings ``doc_id``, ``position``, ``term_id`` of the stored ``terms`` in whole documents, with ``others`` of their columns.

    ``doc_id`` must be unique and not NULL for matches to be found.
    """
    longest = terms.agg(F.max(F.octet_length("term"))).first()[0] or 0
    tokens = documents.select(F.col(doc_id).alias("doc_id"), *others, F.posexplode(terms_of(F.col(text))).alias("position", "term"))
    return tokens.join(small(terms, 40 + longest), "term").select("doc_id", "position", "term_id", *others)


def document_lengths(index: DataFrame, terms: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``others`` of every document, read off the postings of EDGE."""
    edge = terms.where(F.col("term") == EDGE).first()["term_id"]
    return index.where((F.col("term_id") == edge) & (F.col("position") > 0)).select("doc_id", (F.col("position") - 1).cast("long").alias("n_words"), *others)


def _starting_points(index: DataFrame, words: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """Places where a passage may lie: the two rarest terms of one of its windows stand in their right places.

    Columns: ``passage``, ``doc_id`` and ``shift``, the difference of positions in document and passage.
    """
    counted = words.join(frequencies, "term_id", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    run = Window.partitionBy("passage").orderBy("at").rowsBetween(0, window - 1)
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "at", "term_id")).over(run))
    full = F.col("at") <= F.greatest(F.lit(1), F.col("n_terms") - window + 1)
    windows = counted.select("passage", "at", "n_terms", by_rarity.alias("rarest")).where(full).where(F.col("rarest")[0]["count"] > 0)
    second = F.coalesce(F.get("rarest", F.lit(1)), F.col("rarest")[0])
    pairs = windows.select("passage", F.col("rarest")[0]["at"].alias("at"), F.col("rarest")[0]["term_id"].alias("term_id"), second["at"].alias("next_at"), second["term_id"].alias("next_term")).distinct()
    pairs = stored(pairs, "rare-terms")
    firsts = index.join(small(pairs, 60), "term_id").select("passage", "doc_id", (F.col("position") - F.col("at")).alias("shift"), "next_at", "next_term")
    nexts = index.join(small(stored(pairs.select(F.col("next_term").alias("term_id")).distinct(), "next-terms"), 30), "term_id", "left_semi")
    there = nexts.select("doc_id", F.col("position").alias("next_position"), F.col("term_id").alias("next_term"))
    return firsts.withColumn("next_position", F.col("shift") + F.col("next_at")).join(there, ["doc_id", "next_position", "next_term"], "left_semi").select("passage", "doc_id", "shift").distinct()


def phrase_matches(index: DataFrame, words: DataFrame, frequencies: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Exact matches, as long as possible, of at least ``window`` consecutive passage words or of whole shorter passages.

    ``words`` is ``passage_terms`` with ``term_id``, ``frequencies`` the number (``count``) of postings
    by ``term_id``. Returns ``passage``, ``doc_id``, ``first`` and ``last`` (positions in the document, from 1).
    """
    starts = stored(_starting_points(index, words, frequencies, window), "phrase-starts")
    documents = stored(starts.select("doc_id").distinct(), "phrase-documents")
    lists = index.join(small(documents, 40), "doc_id", "left_semi")
    expected = starts.join(words.select("passage", "at", "term_id", "n_terms"), "passage").withColumn("position", F.col("shift") + F.col("at"))
    found = expected.join(lists, ["doc_id", "position", "term_id"])
    place = Window.partitionBy("passage", "doc_id", "shift").orderBy("at")
    runs = found.withColumn("run", F.col("at") - F.row_number().over(place)).groupBy("passage", "doc_id", "shift", "run", "n_terms").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(window), F.col("n_terms"))).select("passage", "doc_id", "first", "last")


def near_matches(index: DataFrame, words: DataFrame, frequencies: DataFrame, span: int) -> DataFrame:
    """Places where all terms of a passage stand less than ``span`` words away from its rarest term, in any order.

    Returns ``passage``, ``doc_id`` and ``position`` (of the rarest term). Documents are compared in
    stretches of ``span`` words, so a posting meets only terms of its own and the next stretches.
    """
    terms = words.select("passage", "term_id").distinct()
    counted = terms.join(frequencies, "term_id", "left").groupBy("passage").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term_id")).alias("rarest"), F.count("*").alias("n"))
    centres = index.join(counted.select("passage", "n", "rarest.term_id"), "term_id").select("passage", "n", "doc_id", F.col("position").alias("centre"))
    stretch = F.floor(F.col("centre") / span)
    wanted = centres.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))).join(terms, "passage")
    there = index.withColumn("stretch", F.floor(F.col("position") / span))
    near = wanted.join(there, ["doc_id", "stretch", "term_id"]).where(F.abs(F.col("position") - F.col("centre")) < span)
    return near.groupBy("passage", "n", "doc_id", "centre").agg(F.count_distinct("term_id").alias("found")).where("found = n").select("passage", "doc_id", F.col("centre").alias("position"))


def contamination(documents: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``documents``, how much of it repeats test passages.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A document
    word is hit if it lies in an occurrence of ``window`` consecutive words of a passage, or of a
    whole shorter passage. Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items``, the sorted ids
    (as strings) of the passages that occur. NULL and empty texts have no words and no hits; a
    passage with a NULL id still hits words but is not listed. Rows are searched one by one, so
    ``doc_id`` may repeat or be NULL.
    """
    words = stored(passage_terms(passages, item_id, item_text), "passages")
    terms = stored(numbered_terms(words), "terms")
    words = stored(words.join(terms, "term").drop("term"), "passage-terms")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("given_id"), F.col(text).alias("text"))
    index = stored(positional_index(rows, "row", "text", terms, "given_id"), "postings")
    frequencies = stored(index.groupBy("term_id").count(), "frequencies")
    matches = stored(phrase_matches(index, words, frequencies, window), "phrases")
    hits = matches.select("doc_id", F.explode(F.sequence("first", "last")).alias("position")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    ids = words.select("passage", F.col("item_id").cast("string").alias("item_id")).distinct()
    items = matches.select("doc_id", "passage").distinct().join(ids, "passage").groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return (
        document_lengths(index, terms, "given_id").join(hits, "doc_id", "left").join(items, "doc_id", "left")
        .select(F.col("given_id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
