import random
import re
from collections import Counter

import pytest

from tidyspark.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_counts(rows):
    """Occurrences of every phrase of up to 4 words, and of all words, by language."""
    counts, totals = Counter(), Counter()
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[language or "und"] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts[language or "und", tuple(words[i : i + k])] += 1
    return counts, totals


def plain_collocations(rows, min_count, top):
    counts, totals = plain_counts(rows)
    frequent = {key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1}
    result = []
    for language in totals:
        found = []
        for (lang, words), a in frequent.items():
            if lang != language:
                continue
            score, _, l, r = min((2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
            inside = any(other == lang and len(long) > len(words) and 100 * n >= 80 * a and any(long[i : i + len(words)] == words for i in range(len(long))) for (other, long), n in frequent.items())
            if not inside:
                found.append((-score, -a, " ".join(words).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((language, rank, phrase.decode(), -a, l, r, totals[language], -score))
    return sorted(result)


def made_rows():
    """Invented sentences, with set phrases that most words never leave."""
    random.seed(1)
    words = [f"w{i}" for i in range(25)] + ["Élan", "élan", "B2"]
    phrases = ["New  York\tcity", "new york", "as far as I know", "in order to", "a a a a a"]
    sentence = lambda: " ".join(random.choices(words + phrases, weights=[3] * len(words) + [6] * len(phrases), k=random.randint(1, 12)))
    text = lambda: "".join(sentence() + random.choice([". ", ", ", "\n", "?", " \x0b", ";"]) for _ in range(random.randint(1, 9)))
    rows = [(random.choice(["en", "de", None, "und"]), text()) for _ in range(150)]
    return rows + rows[:9] + [("en", None), ("en", ""), (None, " . "), ("fr", "once"), ("en", "x " * 5000)]


@pytest.mark.parametrize("sampled", [4, 1000])
def test_equals_counting_everything(spark, monkeypatch, sampled):
    """Also with a sample that proposes almost nothing, so that further passes must find all."""
    monkeypatch.setattr(collocations, "SAMPLED", sampled)
    monkeypatch.setattr(collocations, "TEXT_AT_ONCE", 3000)
    rows = made_rows()
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = sorted(tuple(r) for r in collocations.collocations(documents, min_count=8, top=40).collect())
    assert found == plain_collocations(rows, 8, 40)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string, phrase string")).count() == 0
