import os

from pyspark.sql import functions as F

from tidyspark.llm import token_lengths


def expected(lengths, limit):
    return (
        sum(n == limit for n in lengths), sum(n <= limit for n in lengths), sum(n for n in lengths if n <= limit),
        sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths), sum(n <= limit for n in lengths) / len(lengths),
    )


def test_every_limit_is_answered(spark):
    lengths = [0, 3, 3, 700, 5000, 5000, 5000, 12, 100000]
    df = spark.createDataFrame([(n, "x") for n in lengths] + [(None, "y")], "n_tokens long, n_docs string")
    rows = {r[0]: tuple(r)[1:] for r in token_lengths.length_table(df, limits=(0, 512, 4096)).collect()}
    assert rows == {limit: expected([*lengths, 0], limit) for limit in {*lengths, 0, 512, 4096}}


def test_no_documents_give_only_the_asked_limits(spark):
    rows = token_lengths.length_table(spark.createDataFrame([], "n_tokens long"), limits=(5,)).collect()
    assert [tuple(r) for r in rows] == [(5, 0, 0, 0, 0, 0, None)]


def test_counts_whole_texts(spark):
    texts = ["the end", "", None, "a b " * 50000, "<|endoftext|>"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").coalesce(1)
    counted = df.select("i", token_lengths.token_count(F.col("text"), token_lengths.rank_file(os.environ["TOKENIZER_DIR"])).alias("n"))
    assert [r.n for r in counted.orderBy("i").collect()] == [2, 0, 0, 100001, 7]
