import os

import pytest

import corpus_pipeline


def test_rows_with_repeated_or_missing_ids(spark, scratch):
    passage = "one two three four five six seven eight nine ten eleven"
    alone, copied, late = "a text that nobody else has written down", "green water in a small house by the sea", "many old ships sail home before the winter"
    rows = [(None, alone), (7, copied), (7, copied), (None, copied), (9, copied), (None, late), (8, late), (None, passage), (3, passage + " and more")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    unique = corpus_pipeline.without_near_duplicates(spark, documents, scratch)
    assert unique.columns == documents.columns
    clean = corpus_pipeline.without_benchmark_text(spark, unique, scratch)
    assert {tuple(r) for r in clean.collect()} == {(None, alone), (7, copied), (8, late)} and clean.count() == 3
    every = corpus_pipeline.without_benchmark_text(spark, documents, scratch)
    assert every.count() == 7


def test_columns_with_clashing_names_stay(spark, scratch):
    """All stages, on documents whose own columns are called like helper columns."""
    schema = "doc_id long, text string, lang string, row_key string, found int"
    english, german = "the old house stands by the river and nobody lives there", "das alte Haus steht am Fluss und niemand wohnt dort"
    rows = [(i, f"{text} {i}", lang, f"key {i}", i) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 6)] + [(90, "1 ½ ²", None, "x", 1), (91, None, "en", "y", 2)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, "not in any of them")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "text", "lang", "row_key", "found", "token_ids", "round_trip"]
    kept = result.collect()
    assert kept and all(r.row_key == f"key {r.doc_id}" and r.found == r.doc_id and r.round_trip for r in kept)
    with pytest.raises(ValueError):
        corpus_pipeline.as_tokens(spark, result, scratch)


def test_short_lists_of_rows_leave_the_texts_in_place(spark, scratch):
    """Even where Spark by itself would shuffle both sides of a join."""
    rows = [(i, f"{word} " * 12) for i, word in enumerate(["river", "house", "river", "green"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, "green " * 10)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for stage, kept in ((corpus_pipeline.without_near_duplicates, {0, 1, 3}), (corpus_pipeline.without_benchmark_text, {0, 1, 2})):
            found = stage(spark, documents, scratch)
            assert {r.doc_id for r in found.collect()} == kept
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
