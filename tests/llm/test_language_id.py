import random

from pyspark.sql import functions as F

from tidyspark.llm import language_id as li

WORDS = {"en": "the and with this house water green small never", "de": "der und nicht haus wasser grün klein niemals über", "fr": "le et avec cette maison eau verte petite jamais"}


def made_text(language, n, seed):
    random.seed(f"{language}{seed}")
    return " ".join(random.choices(WORDS[language].split(), k=n))


def plain_phrases(known, text):
    """Number of longest phrases of ``text`` that occur in ``known``; single unknown characters are phrases."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in known:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_are_the_longest_matches():
    known = {name: made_text(name, 300, 0) for name in WORDS}
    parser = li.CrossParser(tuple(sorted(known.items())))
    texts = [made_text("en", 20, 1), made_text("de", 30, 2), "zzz the qq", "t", "the   the"]
    blocks = [parser.symbols(t)[: li.BLOCK] for t in texts]
    assert parser.phrases(blocks).tolist() == [[plain_phrases(bytes(parser.symbols(known[n])), bytes(b)) for b in blocks] for n in parser.languages]


def test_languages_in_a_table(spark):
    labelled = [(made_text(name, 60, i), name) for name in WORDS for i in range(40)] + [(None, "en"), ("x", None)]
    known = li.known_texts(spark.createDataFrame(labelled, "text string, lang string"))
    assert sorted(known) == ["de", "en", "fr"]
    texts = [(made_text(name, n, 99), name) for name in WORDS for n in (12, 5000)] + [(t, "und") for t in (None, "", "12 ... 7\n")]
    rows = spark.createDataFrame(texts, "text string, language string").select("language", li.predict(F.col("text"), known).alias("found")).collect()
    assert all(r.language == r.found.language and 0 <= r.found.score <= 1 for r in rows)
    unknown = spark.createDataFrame([("some text",)], "text string").select(li.predict(F.col("text"), {}).alias("found")).first()
    assert tuple(unknown.found) == ("und", 0.0)
    assert li.known_texts(spark.createDataFrame([], "text string, lang string")) == {}


def test_scripts_with_many_letters():
    random.seed(5)
    scripts = {"ko": range(0xAC00, 0xAC00 + 400), "zh": range(0x4E00, 0x4E00 + 400), "zz": range(0x20000, 0x20000 + 400), "en": range(ord("a"), ord("z") + 1)}
    words = {name: ["".join(chr(random.choice(letters)) for _ in range(3)) for _ in range(200)] for name, letters in scripts.items()}
    text = lambda name, n: " ".join(random.choices(words[name], k=n))
    known = {name: text(name, 2000 if name != "en" else 50) for name in scripts}
    parser = li.CrossParser(tuple(sorted(known.items())))
    texts = {name: text(name, 30) for name in scripts}
    assert parser.predict(list(texts.values()))[0] == list(texts)
    symbols = lambda t: "".join(map(chr, parser.symbols(t)))
    counts = parser.phrases([parser.symbols(t)[: li.BLOCK] for t in texts.values()])
    assert counts.tolist() == [[plain_phrases(symbols(known[n]), symbols(t)[: li.BLOCK]) for t in texts.values()] for n in parser.languages]


def test_signs_are_no_letters():
    assert not any(map(li.has_letter, ["½ ²", "12 _ !", "", "①"])) and li.has_letter("½ ª")
