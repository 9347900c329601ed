import os
import random
from collections import Counter
from math import log2

import numpy as np

from tidyspark.llm import domain_scoring as ds
from tidyspark.llm import jobs


def test_target_texts_score_lower(spark):
    random.seed(1)
    text = lambda words: " ".join(random.choices(words.split(), k=40))
    law, sport = "court judge law appeal claim", "goal match team score league"
    rows = [(i, text(law if i % 2 else sport), True if i % 2 else None) for i in range(200)] + [(900, None, True), (901, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    models = ds.train(df)
    fresh = spark.createDataFrame([(1, text(law)), (2, text(sport)), (3, None), (4, ""), (5, "\U0001f600" * 10)], "doc_id long, text string")
    scores = {r.doc_id: r for r in ds.scored(fresh, models).collect()}
    assert scores[1].score < -1 and scores[2].score > 1
    assert scores[3].score is None and scores[4].score is None and scores[5].score is not None
    assert abs(scores[1].target_loss - scores[1].background_loss - scores[1].score) < 1e-12


def test_chances_add_up_and_long_texts_are_read_whole(spark, monkeypatch):
    models = ds.train(spark.createDataFrame([("abcab " * 50, True)], "text string, is_target boolean"))
    for context in ("abc", "xab", "xyz"):
        first = int(ds._grams(context + "\0", 3)[0])
        losses = models.losses(spark.range(first, first + (1 << ds.SYMBOL_BITS)).withColumnRenamed("id", "gram")).toPandas()
        for side in ("target_loss", "background_loss"):
            assert len(losses) == 1 << ds.SYMBOL_BITS and np.isclose((2.0 ** -losses[side]).sum(), 1, atol=1e-4)
    text = spark.createDataFrame([(1, "abc abca bc" * 3)], "doc_id long, text string")
    whole = ds.scored(text, models).first()
    monkeypatch.setattr(ds, "CHARS_AT_ONCE", 7)
    assert np.allclose(ds.scored(text, models).first(), whole)


def test_rare_scripts_have_domains_too(spark):
    random.seed(2)
    text = lambda words: " ".join(random.choices(words.split(), k=20))
    law, sport = "δίκη νόμος έφεση", "γκολ ομάδα αγώνας"
    latin = "".join(map(chr, [*range(97, 123), *range(0xE0, 0xF7)])) * 200
    rows = [(latin, True), (latin, False)] + [(text(law), True) for _ in range(20)] + [(text(sport), False) for _ in range(20)]
    models = ds.train(spark.createDataFrame(rows, "text string, is_target boolean"))
    found = ds.scored(spark.createDataFrame([(1, text(law)), (2, text(sport))], "doc_id long, text string"), models)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[1] < -1 and scores[2] > 1


def test_empty_corpus_is_neutral(spark):
    models = ds.train(spark.createDataFrame([], "text string, is_target boolean"))
    found = ds.scored(spark.createDataFrame([(1, "anything")], "doc_id long, text string"), models).first()
    assert found.target_loss == found.background_loss


def plain_loss(text, corpus):
    """Mean loss in bits a symbol, from plain dictionaries of all n-grams and contexts."""
    padded = lambda t: "\0" * (ds.ORDER - 1) + t.lower()
    grams = [Counter(padded(t)[i - n + 1 : i + 1] for t in corpus for i in range(ds.ORDER - 1, len(padded(t)))) for n in range(1, ds.ORDER + 1)]
    contexts = [Counter() for _ in grams]
    for counts, found in zip(grams, contexts):
        for gram, n in counts.items():
            found[gram[:-1]] += n
    losses = []
    for i in range(ds.ORDER - 1, len(padded(text))):
        chance = 2.0**-ds.SYMBOL_BITS
        for n, (counts, found) in enumerate(zip(grams, contexts), 1):
            gram = padded(text)[i - n + 1 : i + 1]
            chance = (counts[gram] + ds.PRIOR * chance) / (found[gram[:-1]] + ds.PRIOR)
        losses.append(-log2(chance))
    return sum(losses) / len(losses)


def test_equals_plain_counting(spark, monkeypatch):
    """Also over several blocks that are counted piece by piece."""
    monkeypatch.setattr(ds, "CHARS_AT_ONCE", 50)
    monkeypatch.setattr(ds, "BLOCK_CHARS", 120)
    random.seed(3)
    texts = ["".join(random.choices("abcd é", k=random.randint(1, 90))) for _ in range(20)]
    corpus = spark.createDataFrame([(t, i % 3 == 0) for i, t in enumerate(texts)], "text string, is_target boolean")
    rows = ds.scored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ds.train(corpus)).collect()
    sides = [[t for i, t in enumerate(texts) if (i % 3 == 0) == target] for target in (True, False)]
    for row in rows:
        assert np.allclose([row.target_loss, row.background_loss], [plain_loss(texts[row.doc_id], side) for side in sides], atol=1e-4)
    assert len(rows) == len(texts)


def test_a_short_list_of_good_documents_leaves_the_texts_in_place(spark, scratch, monkeypatch):
    """Even where Spark by itself would shuffle both sides of a join."""
    spark.createDataFrame([(1, "law and order"), (2, "goal and match")], "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    plans, train = [], ds.train

    def planned(corpus):
        plans.append(corpus._jdf.queryExecution().executedPlan().toString())
        return train(corpus)

    monkeypatch.setattr(ds, "train", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scores = {r.doc_id: r.score for r in jobs.domain_scores(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert scores[1] < 0 < scores[2]
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
