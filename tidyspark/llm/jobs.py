"""Ready-made corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm import bpe, collocations, decontamination, domain_scoring, language_id, neighbours, repeats, sharding, simhash, token_lengths, warc
from tidyspark.llm.storage import small, stored
from tidyspark.tables import read_table

SHARDS = 16


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """For every context limit, the documents and tokens that fit and the tokens kept when longer ones are cut."""
    counts = read_table(spark, folder, "documents").select(token_lengths.token_count(F.col("text"), token_lengths.rank_file()).alias("n_tokens"))
    return token_lengths.length_table(counts)


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes; equal texts share a shard.

    A document's size is its UTF-8 bytes plus 1; NULL counts as an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        read_table(spark, folder, "documents").select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group_key")
        ),
        "sizes",
    )
    starts = sharding.shard_starts(rows, SHARDS)
    sharded = sharding.with_slots(rows.withColumn("shard", sharding.shard_of(F.col("group_key"), starts)), "shard", "doc_id", rows.count())
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to BPE tokens, decode them again, and return count and digests of both."""
    coded = bpe.round_trip(F.col("text"), bpe.read_vocabulary())
    return read_table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by steps of at most 2 bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that repeat 10-word windows of benchmark items, and the items found."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its loss under a model of good documents less that under a model of all others.

    Good documents are those labelled with quality 1.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    good = stored(read_table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("is_target")).distinct(), "good-documents")
    models = domain_scoring.train(documents.join(small(good, 40), "doc_id", "left"))
    return domain_scoring.scored(documents, models)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, from which language identification never learns."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def language(documents: DataFrame) -> Column:
    """The struct ``language``, ``score`` of each of the ``documents``, learned from their labelled texts."""
    return language_id.predict(F.col("text"), language_id.known_texts(documents.where(~held_out())))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a held-out third shows how well it works."""
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", language(documents).alias("found")).select("doc_id", held_out().alias("held_out"), F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest_neighbours(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with a gzip member for each record, and read them back."""
    records = warc.read_records(warc.archive_pages(read_table(spark, folder, "pages")), with_payload=False)
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte that a 200-byte string covers which also starts elsewhere, and return digests of what is left."""
    found = repeats.without_repeats(read_table(spark, folder, "documents"), keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language, counted over all documents."""
    return collocations.collocations(read_table(spark, folder, "documents")).withColumnRenamed("language", "lang")
