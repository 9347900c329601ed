"""Finds word phrases that are more than chance neighbours, by Toivonen's sampling method.

A phrase can only be frequent if both phrases that lack its first or last word are. A sample of the
documents proposes phrases. One pass over all documents then counts the proposed phrases and their
negative border: phrases that were not proposed though both of their parts were. If a border phrase
turns out frequent, longer phrases may have been missed. One more pass then counts all that can be
built on such phrases, up to the greatest length, which closes the search. So the result is exact,
whatever the sample held.

Tasks look proposals up in a bitmap of their hashes, whose size is bounded. Where two hashes meet,
some more phrases are counted and nothing is missed. The last pass counts frequent phrases by text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.bitmap import Bitmap, bits_for
from tidyspark.llm.storage import stored

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
#: One in so many documents is in the sample; a phrase that occurs there so often is proposed.
SAMPLED = 4
MIN_IN_SAMPLE = 2
#: Bytes of text split into words at once, and phrases counted at once.
TEXT_AT_ONCE = 1 << 18
PHRASES_AT_ONCE = 1 << 20

BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_WORD = ~np.isin(np.arange(256), list(BREAKS + BLANKS))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


@lru_cache(maxsize=2)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word, wherever it stands.

    Byte codes are weighted by powers of an odd number and summed up once. What a word adds to the
    sum, divided by the power at its start, depends on its bytes only.
    """
    size = 1 << int(len(data)).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_ODD, size)[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers(_ODD_INVERSE, size)[starts])


class Words(NamedTuple):
    """Words of some texts in order: where they lie in ``data``, and hashes of the phrases of 1, 2, ... words from each on.

    ``complete[k]`` tells for which words the next k lie in the same piece of text.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    phrases: list[np.ndarray]
    complete: list[np.ndarray]
    owner: np.ndarray

    def text(self, first: int, words: int) -> str:
        return b" ".join(self.data[self.starts[first] : self.ends[first + words - 1]].split()).decode("utf-8", "replace")


def split_words(texts: list[bytes], languages: np.ndarray) -> Words:
    """Words of joined texts; a phrase of another language, given as a number, has another hash."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    data = _LOWER[raw]
    word = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = _word_hashes(data, starts, ends)
    piece = np.cumsum(_IS_BREAK[data], dtype=np.int32)[starts]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    phrases, complete = [_mixed(hashes + languages[owner])], [np.ones(len(hashes), bool)]
    for k in range(1, MAX_WORDS):
        whole = np.zeros(len(hashes), bool)
        whole[: max(0, len(hashes) - k)] = piece[k:] == piece[: len(hashes) - k]
        phrases.append(_mixed(phrases[-1] * _ODD + np.append(hashes[k:], np.zeros(min(k, len(hashes)), np.uint64))))
        complete.append(whole)
    return Words(data.tobytes(), starts, ends, phrases, complete, owner)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Words]]:
    """Words of about ``TEXT_AT_ONCE`` bytes at a time. A longer text is cut where a piece ends."""
    names, texts, held = [], [], 0

    def words() -> tuple[list[str], Words]:
        return names, split_words(texts, np.array([xxhash.xxh3_64_intdigest(name) for name in names], np.uint64))

    for batch in batches:
        for name, text in zip(batch["language"], batch["text"]):
            name, text, at = name.as_py(), text.as_py(), 0
            while at < len(text):
                end = len(text)
                if end - at > TEXT_AT_ONCE:
                    end = max(text.rfind(b, at, at + TEXT_AT_ONCE) for b in BREAKS) + 1 or end
                names.append(name), texts.append(text[at:end])
                held, at = held + end - at, end
                if held >= TEXT_AT_ONCE:
                    yield words()
                    names, texts, held = [], [], 0
    if texts:
        yield words()


def _whole(words: Words, k: int, part: np.ndarray) -> np.ndarray:
    """Where phrases of ``k`` words start whose two parts of one word less both start at a ``part``."""
    return words.complete[k - 1] & part & np.append(part[1:], False)


def _possible(words: Words, proposed: Bitmap) -> list[np.ndarray]:
    """Where phrases of 1, 2, ... words start whose two parts of one word less are both proposed."""
    return [words.complete[0], *(_whole(words, k, proposed.has(words.phrases[k - 2])) for k in range(2, MAX_WORDS + 1))]


def _missed(words: Words, proposed: Bitmap, failed: Bitmap) -> list[np.ndarray]:
    """Where phrases start that ``_possible`` leaves out and that may be frequent because of the ``failed`` ones.

    A part may be proposed, failed, or missed itself. So no frequent phrase stays uncounted, however
    many words it has more than the failed phrase in it.
    """
    missed = [np.zeros(len(words.starts), bool)]
    for k in range(2, MAX_WORDS + 1):
        known = proposed.has(words.phrases[k - 2])
        part = known | missed[-1] | failed.has(words.phrases[k - 2])
        missed.append(_whole(words, k, part) & ~_whole(words, k, known))
    return missed


def _counted(wanted: Callable[[Words], list[np.ndarray]]):
    """Counts of the phrases that start where ``wanted`` says, summed up over a bounded number of phrases."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [[] for _ in range(MAX_WORDS)], 0

        def counts() -> Iterator[pa.RecordBatch]:
            for k, hashes in enumerate(waiting, 1):
                found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
                hashes.clear()
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(n), k, np.int32)), pa.array(n)], ["phrase", "words", "n"])

        for _, words in _parts(batches):
            for hashes, phrases, places in zip(waiting, words.phrases, wanted(words)):
                hashes.append(phrases[places])
                held += len(hashes[-1])
            if held >= PHRASES_AT_ONCE:
                yield from counts()
                held = 0
        yield from counts()

    return count


class Tally:
    """Counts of phrases over several parts of a task; the text of each is put together only once."""

    def __init__(self):
        self.totals: Counter[str] = Counter()
        self.hashes = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)
        #: Language, number of words and text of each phrase; ``places`` tells where that of each hash is.
        self.languages: list[str] = []
        self.sizes: list[int] = []
        self.phrases: list[str] = []
        self.places = np.zeros(0, np.int64)

    def add(self, names: list[str], words: Words, wanted: Bitmap) -> None:
        for owner, n in enumerate(np.bincount(words.owner, minlength=len(names)).tolist()):
            self.totals[names[owner]] += n
        at = [np.flatnonzero(complete & wanted.has(phrases)) for complete, phrases in zip(words.complete, words.phrases)]
        sizes = np.repeat(np.arange(1, MAX_WORDS + 1), [len(a) for a in at])
        hashes, first, n = np.unique(np.concatenate([p[a] for p, a in zip(words.phrases, at)]), return_index=True, return_counts=True)
        near = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[near] == hashes
        known &= near < len(self.hashes)
        self.counts[self.places[near[known]]] += n[known]
        new, starts = ~known, np.concatenate(at)
        places = len(self.phrases) + np.arange(np.count_nonzero(new))
        for i, k in zip(starts[first[new]].tolist(), sizes[first[new]].tolist()):
            self.languages.append(names[words.owner[i]])
            self.sizes.append(k)
            self.phrases.append(words.text(i, k))
        self.counts = np.append(self.counts, n[new])
        self.hashes, self.places = np.insert(self.hashes, near[new], hashes[new]), np.insert(self.places, near[new], places)

    def batch(self) -> pa.RecordBatch:
        """All counts, and the number of words of each language as a row of 0 words."""
        none = [0] * len(self.totals)
        languages, sizes, phrases = self.languages + list(self.totals), self.sizes + none, self.phrases + [""] * len(none)
        counts = np.append(self.counts, np.array(list(self.totals.values()), np.int64))
        return pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(sizes, pa.int32()), pa.array(phrases, pa.string()), pa.array(counts)], ["language", "words", "phrase", "n"])


def _count_table(texts: DataFrame, wanted: Callable[[Words], list[np.ndarray]], least: int) -> DataFrame:
    """Hashes ``phrase`` of the wanted phrases that occur at least ``least`` times, and their ``words``."""
    counts = texts.mapInArrow(_counted(wanted), "phrase long, words int, n long")
    return stored(counts.groupBy("phrase").agg(F.first("words").alias("words"), F.sum("n").alias("n")).where(F.col("n") >= least).select("phrase", "words"), "phrases")


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, text: str = "text", language: str = "lang") -> DataFrame:
    """``language``, ``words``, ``phrase`` and exact ``n`` of every phrase of 1 to 4 words that occurs ``min_count`` times.

    Words lie between spaces and tabs, A-Z count as lower case, and phrases end at punctuation and
    line ends; overlaps count. Rows with 0 ``words`` hold the number of all words of a language. NULL
    texts are empty; NULL languages count as ``und``.
    """
    texts = documents.select(F.coalesce(language, F.lit("und")).alias("language"), F.col(text).cast("binary").alias("text")).where(F.octet_length("text") > 0)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    proposals = _count_table(sample, lambda words: words.complete[: MAX_WORDS - 1], min(MIN_IN_SAMPLE, min_count))
    bits = bits_for(proposals.count())
    context = documents.sparkSession.sparkContext
    proposed = Bitmap(bits).with_all(proposals.select("phrase"))
    known = context.broadcast(proposed)
    frequent = [_count_table(texts, lambda words: _possible(words, known.value), min_count)]
    failed = stored(frequent[0].where(F.col("words") < MAX_WORDS).join(proposals.select("phrase"), "phrase", "left_anti"), "border-failures")
    if not failed.isEmpty():
        added = context.broadcast(Bitmap(bits).with_all(failed.select("phrase")))
        frequent.append(_count_table(texts, lambda words: _missed(words, known.value, added.value), min_count))
    found = Bitmap(bits)
    for table in frequent:
        found = found.with_all(table.select("phrase"))
    wanted = context.broadcast(found)

    def with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for names, words in _parts(batches):
            tally.add(names, words, wanted.value)
            if len(tally.phrases) >= PHRASES_AT_ONCE:
                yield tally.batch()
                tally = Tally()
        yield tally.batch()

    counts = texts.mapInArrow(with_text, "language string, words int, phrase string, n long")
    return counts.groupBy("language", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, text: str = "text", language: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: ``language``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times, where that
    gives the lowest score, 2,000,000 * a / (l + r) rounded down. Phrases that mostly, in 80 % of their
    occurrences or more, lie inside the same longer one are left out. ``n`` counts the words of the
    language. Ties go to the more frequent phrase, then by text.
    """
    counts = stored(frequent_phrases(documents, min_count, text, language), "phrase-counts")
    candidates = counts.where("words >= 2").select("language", "words", "phrase", F.col("n").alias("a"))
    parts = lambda name, n: counts.where(f"words between 1 and {MAX_WORDS - 1}").select("language", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    cuts = cuts.join(parts("first", "l"), ["language", "first"]).join(parts("rest", "r"), ["language", "rest"])
    score = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div (cast(l as decimal(19)) + cast(r as decimal(19)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("language", "phrase", "a").agg(lowest)

    longer = candidates.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("skipped", F.explode(F.sequence(F.lit(0), F.col("words") - F.col("size"))))
    inner = F.expr("substring_index(substring_index(phrase, ' ', skipped + size), ' ', -size)")
    longest = longer.groupBy("language", inner.alias("phrase")).agg(F.max("a").alias("inside"))
    apart = scored.join(longest, ["language", "phrase"], "left").where("inside is null or cast(inside as decimal(19)) * 100 < cast(a as decimal(19)) * 80")

    order = Window.partitionBy("language").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    best = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("language", F.col("n"))
    return best.join(totals, "language").select("language", F.col("rank").cast("long"), "phrase", "a", "lowest.l", "lowest.r", "n", F.col("lowest.score").cast("long"))
