import random
from collections import defaultdict

import pytest

from tidyspark.llm import repeats

LENGTH = 80


def plain_result(texts, keep_first):
    """(bytes, removed, spans, kept) of each text, from a table of all strings of LENGTH bytes."""
    texts = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, text in enumerate(texts):
        for at in range(len(text) - LENGTH + 1):
            places[text[at : at + LENGTH]].append((i, at))
    covered = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for i, at in found[1:] if keep_first else found if len(found) > 1 else []:
            covered[i][at : at + LENGTH] = b"\1" * LENGTH
    result = []
    for text, gone in zip(texts, covered):
        spans = sum(1 for at, x in enumerate(gone) if x and not (at and gone[at - 1]))
        result.append((len(text), sum(gone), spans, bytes(b for b, x in zip(text, gone) if not x)))
    return result


def made_texts():
    """Invented words with planted copies, near copies, shared passages and repeats inside a text."""
    random.seed(3)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 7))) for _ in range(80)]
    prose = lambda n: " ".join(random.choices(words, k=n))
    passages = [prose(n) for n in (14, 25, 60)]
    texts = [prose(random.randint(1, 120)) for _ in range(30)]
    texts += [f"{prose(random.randint(0, 9))}{random.choice(passages)}{prose(random.randint(0, 9))}" for _ in range(60)]
    texts += texts[:6] + [texts[3][:-1], texts[4] + "x", texts[5][5:]]
    return texts + [None, "", "short", "a" * 300, "a" * 79, "ab" * 100, passages[2] * 3, "\0" * 100, "\0" * 99 + "b"]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowded", [2048, 3])
def test_equals_a_table_of_all_strings(spark, monkeypatch, keep_first, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = made_texts()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.without_repeats(documents, LENGTH, keep_first).collect()}
    assert [found[i] for i in range(len(texts))] == plain_result(texts, keep_first)


def test_stretches_without_a_partner_are_left_out_early(spark):
    """Real hashes of stretches are needed here, as the bitmap relies on how they are spread."""
    random.seed(7)
    texts = [bytes(random.choices(range(256), k=3000)) for _ in range(60)]
    texts = spark.createDataFrame([*enumerate(texts), (60, texts[0])], "row long, text binary")
    found = texts.mapInArrow(repeats._stretches_of_documents(200), "group long, kind long, row long, start int, size int").cache()
    kept = repeats._in_shared_groups(found).groupBy("row").count().collect()
    kept, copied = {r["row"]: r["count"] for r in kept}, found.where("row = 60").count()
    assert kept[0] == kept[60] == copied
    assert sum(kept.values()) - 2 * copied < found.count() / 10


def test_texts_longer_than_a_search_block(monkeypatch):
    monkeypatch.setattr(repeats, "PLACE_BITS", 10)
    random.seed(5)
    text = bytes(random.choices(range(256), k=5000))
    found = [(a, b) for _, starts, stops in repeats.stretches(text + text, repeats.np.array([5000, 10000]), 200) for a, b in zip(starts, stops)]
    suffixes = sorted(at for a, b in found for at in range(a, b - 199))
    assert suffixes == [*range(4801), *range(5000, 9801)]


def test_odd_rows(spark):
    rows = [(None, "x" * 100, 1), (7, "x" * 100, 2), (7, "x" * 100, 2), (8, None, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row long")
    kept = sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.without_repeats(documents, 100, keep_first=False).collect())
    assert kept == [(0, 100), (7, 100), (7, 100), (8, 0)]
    assert repeats.without_repeats(documents.limit(0), 100).count() == 0
