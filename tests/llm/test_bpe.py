import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyspark.llm import bpe

ODD_TEXTS = [
    "", " ", "   x", "a" * 3000, " " * 500, "aaaa aaa aa  aaaaaaaaa", "x<|endoftext|>y <|endoftext|>", "it's they'LL\r\n\t\n  x", "日本語 \U0001f600‍",
    "=" * 100, "՘ab ꟎1 ₏", "é" * 99, "\x00\x1c\x85\xa0�", "the the the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def test_equals_the_library(vocabulary):
    random.seed(5)
    parts = ["a", "b", "the", " ", "ing", "1", "0", "é", "ß", "-", "=", "_", "\n", "S", "er", "aa", "  ", "'s", "\t"]
    texts = ODD_TEXTS + ["".join(random.choices(parts, k=random.randrange(60))) for _ in range(3000)]
    library, own = Tokenizer.from_str(vocabulary), bpe.ByteBpe(vocabulary)
    for text, ids in zip(texts, own.encode(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted
        assert own.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_round_trip_in_a_table(spark, vocabulary):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, None, "long text " * 30000])], "token_ids int, text string")
    ids = df.select("text", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    rows = ids.withColumn("back", bpe.decode(F.col("ids"), vocabulary)).collect()
    assert all(r.back == (r.text or "") for r in rows)
    assert [r.ids for r in rows if r.text is None] == [[]]
    assert df.limit(0).select(bpe.encode(F.col("text"), vocabulary)).count() == 0


def test_checked_encoding_returns_no_texts(spark, vocabulary, monkeypatch):
    """Only ids and a flag come back from the workers, which keeps their memory small; chunks do not matter."""
    monkeypatch.setattr(bpe, "CHUNK_CHARS", 40)
    texts = [*ODD_TEXTS, None, "plain"]
    coded = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select("text", bpe.encode_checked(F.col("text"), vocabulary).alias("coded"))
    assert coded.schema["coded"].dataType.simpleString() == "struct<ids:array<int>,same:boolean>"
    own = bpe.ByteBpe(vocabulary)
    found = [(r.text, r.coded.ids, r.coded.same) for r in coded.collect()]
    assert found == [(t, own.encode([t or ""])[0].tolist(), True) for t in texts]
    assert coded.limit(0).count() == 0


def test_cut_characters_and_unknown_ids(vocabulary):
    own = bpe.ByteBpe(vocabulary)
    ids = own.encode(["\U0001f600"])[0].tolist()
    assert own.decode(ids[:1]) == "�"
    assert own.decode([10**7]) == ""


def test_other_vocabularies_are_refused(vocabulary):
    with pytest.raises(ValueError):
        bpe.ByteBpe(vocabulary.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))
