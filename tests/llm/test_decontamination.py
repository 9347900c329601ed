import random
import re

import pytest
from pyspark.sql import functions as F

from tidyspark.llm import decontamination as d
from tidyspark.llm.storage import stored


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        passage = words_of(passage)
        size = min(window, len(passage))
        for i in range(len(passage) - size + 1) if size else []:
            for j in range(len(words) - size + 1):
                if words[j : j + size] == passage[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def made_texts():
    """Invented texts over few words, so that chance matches, overlaps and repeats occur."""
    random.seed(3)
    text = lambda n: " ".join(random.choices(["the", "a", "Red", "É", "x1", "of", "end."], k=n))
    items = [(1, text(30)), (2, text(12)), (10, text(10)), (3, "Short one"), (4, "a"), (5, ""), (6, None), (None, text(11)), (2, text(15)), (7, "same same same same same same same same same same same")]
    texts = [text(random.randrange(200)) for _ in range(20)] + ["", None, "...", "short ONE, and short one", "same " * 40, "  lead " + items[0][1] + "!"]
    for _, passage in items:
        if passage:
            cut = passage.split()
            texts += ["zz " + passage + " zz " + passage, " ".join(cut[1:]) + " q", " ".join(cut[:10] + ["q"] + cut[10:]), passage.replace(" ", "\n-- ")]
    return texts, items


@pytest.mark.parametrize("with_one_word_item", [True, False])
def test_equals_a_search_at_every_word(spark, with_one_word_item):
    texts, items = made_texts()
    items = [i for i in items if with_one_word_item or i[0] != 4]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, position string")
    passages = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in d.contamination(documents, passages).collect()}
    assert rows == {i: plain_overlap(t, items) for i, t in enumerate(texts)}


def test_repeated_and_missing_ids(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "x " + passage), (1, "x " + passage), (2, passage), (2, "clean"), (None, passage), (None, "clean too")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = d.contamination(documents, spark.createDataFrame([(5, passage)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [(0, 2, 0), (0, 11, 11), (1, 12, 11), (1, 12, 11), (2, 1, 0), (2, 11, 11)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    passages = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert d.contamination(documents.limit(0), passages).count() == 0
    assert [tuple(r) for r in d.contamination(documents, passages.limit(0)).collect()] == [(1, 2, 0, [])]


def test_words_near_each_other(spark):
    texts = ["one two three four five six seven", "six x x one x three", "one x x x x x x x three six", "three one", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = stored(d.passage_terms(spark.createDataFrame([(1, "one three six")], "item_id long, text string"), "item_id", "text"), "words")
    terms = stored(d.numbered_terms(words), "terms")
    index = stored(d.positional_index(documents, "doc_id", "text", terms), "index")
    near = d.near_matches(index, words.join(terms, "term"), index.groupBy("term_id").count(), span=6)
    assert sorted(r.doc_id for r in near.select("doc_id").distinct().collect()) == [0, 1]
