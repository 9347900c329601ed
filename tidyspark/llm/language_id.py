"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in known text of a language. The better
the language fits, the longer and fewer the phrases. A suffix automaton of the known text finds each
longest match letter by letter.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.models import loaded

#: Characters of known text in all automata together; each language gets an equal share.
KNOWN_CHARS = 1 << 17
#: Known texts for a language, and characters taken from each, at most.
KNOWN_TEXTS = 64
CHARS_OF_A_TEXT = 4096
#: The commonest letters have their transitions in a dense table, which is faster; those of all others are looked up in a sorted list.
DENSE_LETTERS = 62
SPACE, UNKNOWN = 0, 1
BLOCK = 256
BLOCKS_AT_ONCE = 8192
UNDETERMINED = "und"

def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def known_texts(labelled: DataFrame, text: str = "text", language: str = "lang") -> dict[str, str]:
    """Known text for each language, from a bounded sample of the labelled rows.

    The sample holds the distinct texts with the smallest hashes, so that copies and row order do
    not matter. Rows without text or language are left out.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(language).alias("language"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    order = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    chosen = usable.groupBy("language", "hash").count().withColumn("place", order).where(F.col("place") <= KNOWN_TEXTS).select("language", "hash").collect()
    if not chosen:
        return {}
    rows = usable.where(F.col("hash").isin([r["hash"] for r in chosen])).groupBy("language", "hash").agg(F.min(F.substring("text", 1, CHARS_OF_A_TEXT)).alias("text")).collect()
    wanted, found = {tuple(r) for r in chosen}, defaultdict(list)
    for row in sorted(rows):
        if (row["language"], row["hash"]) in wanted:
            found[row["language"]].append(row["text"])
    return {name: "\n".join(texts)[: KNOWN_CHARS // len(found)] for name, texts in sorted(found.items())}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``symbols``; it starts in state 0."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Suffix automata of all languages in one table, read by many texts at a time."""

    def __init__(self, known: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in known]
        letters = [letter for letter, _ in Counter(c for _, text in known for c in text.lower() if c.isalpha()).most_common()]
        self.n_codes = len(letters) + 2
        self.code = np.full(sys.maxunicode + 1, SPACE, np.min_scalar_type(self.n_codes))
        self.code[[i for i in range(sys.maxunicode + 1) if chr(i).isalpha()]] = UNKNOWN
        self.code[[ord(letter) for letter in letters]] = np.arange(2, self.n_codes)
        self.width = min(len(letters), DENSE_LETTERS) + 2
        tables, self.starts, self.scale, size, others = [np.zeros((1, self.width), np.int32)], [], [], 1, []
        for _, text in known:
            symbols = self.symbols(text)
            moves = suffix_automaton(symbols.tolist())
            table = np.zeros((len(moves), self.width), np.int32)
            for state, after in enumerate(moves):
                for symbol, target in after.items():
                    if symbol < self.width:
                        table[state, symbol] = target + size
                    else:
                        others.append(((state + size) * self.n_codes + symbol, target + size))
            tables.append(table)
            self.starts.append(size)
            self.scale.append(log2(len(symbols) + 2))
            size += len(moves)
        others = np.array([*sorted(others), (np.iinfo(np.int64).max, 0)], np.int64)
        self.keys, self.targets = others[:, 0].copy(), others[:, 1].astype(np.int32)
        self.table = np.concatenate(tables).ravel()
        self.starts = np.array(self.starts, np.int32).reshape(-1, 1)
        first = self.after(np.repeat(self.starts, self.n_codes, axis=1), np.arange(self.n_codes)) if known else np.zeros((0, self.n_codes), np.int32)
        self.first = np.where(first == 0, self.starts, first)

    def after(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The state that follows each of the ``states`` (languages x symbols), or 0 if the phrase ends."""
        dense = symbols < self.width
        if dense.all():
            return self.table[states.astype(np.intp) * self.width + symbols]
        after = self.table[states.astype(np.intp) * self.width + np.where(dense, symbols, UNKNOWN)]
        others = np.flatnonzero(~dense)
        keys = states[:, others].astype(np.int64) * self.n_codes + symbols[others]
        at = np.searchsorted(self.keys, keys)
        after[:, others] = np.where(self.keys[at] == keys, self.targets[at], 0)
        return after

    def symbols(self, text: str) -> np.ndarray:
        """Codes of the lower-case letters, with one space for all that lies between words."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        codes = self.code[points]
        return codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))] if len(codes) else codes

    def phrases(self, blocks: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each block in each language (languages x blocks)."""
        sizes = np.array([len(b) for b in blocks])
        order = np.argsort(-sizes, kind="stable")
        symbols = np.zeros((BLOCK, len(blocks)), np.intp)
        for column, i in enumerate(order):
            symbols[: sizes[i], column] = blocks[i]
        reading = np.searchsorted(-sizes[order], -np.arange(BLOCK), "left")
        state = np.repeat(self.starts, len(blocks), axis=1)
        count = np.zeros(state.shape, np.int32)
        for step, n in enumerate(reading):
            if not n:
                break
            symbol, now = symbols[step, :n], state[:, :n]
            after = self.after(now, symbol)
            stuck = after == 0
            count[:, :n] += stuck | (now == self.starts)
            state[:, :n] = np.where(stuck, self.first[:, symbol], after)
        back = np.empty_like(count)
        back[:, order] = count
        return back

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Best language of each text and its lead over the second: 0 for a tie, towards 1 for a clear case."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return names, scores
        totals, lengths = np.zeros((len(self.languages), len(texts))), np.ones(len(texts))
        blocks, owners = [], []

        def read() -> None:
            if blocks:
                np.add.at(totals, (slice(None), owners), self.phrases(blocks))
                blocks.clear(), owners.clear()

        for i, text in enumerate(texts):
            if text is None or not has_letter(text):
                continue
            symbols = self.symbols(text)
            lengths[i] = len(symbols)
            for at in range(0, len(symbols), BLOCK):
                blocks.append(symbols[at : at + BLOCK])
                owners.append(i)
                if len(blocks) == BLOCKS_AT_ONCE:
                    read()
        read()
        entropy = totals * np.array(self.scale)[:, None] / lengths
        best = np.argmin(entropy, axis=0)
        ranked = np.sort(entropy, axis=0)
        for i in np.flatnonzero(totals.any(axis=0)):
            names[i] = self.languages[best[i]]
            scores[i] = float(1 - ranked[0, i] / ranked[1, i]) if len(ranked) > 1 else 1.0
        return names, scores


def predict(text: Column, known: dict[str, str]) -> Column:
    """Struct ``language``, ``score`` for whole texts; ``und`` and 0 for NULL and for texts without a letter.

    Texts are parsed in blocks of 256 letters, so a phrase ends at the end of its block in every
    language alike. Equal languages go to the first name. Without known texts all is ``und``.
    """
    known = tuple(sorted(known.items()))

    @F.arrow_udf("struct<language: string, score: double>")
    def languages(texts: pa.Array) -> pa.Array:
        names, scores = loaded(CrossParser, known).predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return languages(text)
