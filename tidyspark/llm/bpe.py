"""Byte-level BPE encoding by walking a trie of distinct words, and decoding.

Every prefix of a word has exactly one BPE encoding, and its last token determines the rest: the
encoding of the bytes before that token. So a trie node needs a single token. Sorted distinct words
visit the nodes of their trie depth first; words with a common prefix share the nodes of that prefix
and these are computed once.

A token can follow another one if BPE, run over the bytes of both, would never merge across the
boundary between them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyspark.llm.models import loaded

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 40
CHUNK_CHARS = 250_000
KEPT_WORDS = 200_000
KEPT_PAIRS = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file of the tokenizers library.

    The file must describe plain byte-level BPE in which each token comes from one merge; added
    tokens must match literally. Anything else raises ValueError.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        model, added = spec["model"], spec["added_tokens"]
        letters = byte_letters()
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec.get("normalizer"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in spaces or need word borders are not supported")
        self.added = {t["content"]: t["id"] for t in added}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items() if token not in self.added}
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}
        ids = model["vocab"]
        self.made_from: dict[int, tuple[int, int, int]] = {}
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token = ids[left + right]
            if token in self.made_from:
                raise ValueError("a token comes from two merges")
            self.made_from[token] = ids[left], ids[right], rank
            self.merge_rank[ids[left], ids[right]] = rank
        self.pairs: dict[int, bool] = {}
        self.size_of = {i: len(token) for i, token in self.bytes_of.items()}
        self.tokens_in = ahocorasick.Automaton()
        for i in ids.values():
            if i not in self.added.values() and (i not in self.made_from or self._arises(i)):
                self.tokens_in.add_word(self.bytes_of[i].decode("latin-1"), i)
        self.tokens_in.make_automaton()
        self.pre_tokenizer = Tokenizer.from_str(description).pre_tokenizer
        self.split = common_split_pattern().findall
        self.split_any = regex.compile(SPLIT_PATTERN).findall
        #: The tokens of known words, each as the bytes of 32-bit numbers.
        self.words: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Pieces that lie at one end of a token while it is put together, each with the rank at which it is merged away."""
        found = [(token, NEVER)]
        while token in self.made_from:
            rank, token = self.made_from[token][2], self.made_from[token][side]
            found.append((token, rank))
        return found

    def _arises(self, token: int) -> bool:
        """Whether BPE over the token's own bytes gives the token."""
        left, right, _ = self.made_from[token]
        return self._stays_apart(left, right, but=(left, right))

    def _stays_apart(self, left: int, right: int, but: tuple[int, int] | None = None) -> bool:
        lefts = self._edge(left, 1)
        for r, right_gone in self._edge(right, 0):
            for l, left_gone in lefts:
                rank = self.merge_rank.get((l, r))
                # Of equal merges the leftmost comes first.
                if rank is not None and (l, r) != but and rank < left_gone and rank <= right_gone:
                    return False
        return True

    def can_follow(self, left: int, right: int) -> bool:
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        known = self.pairs[left << 32 | right] = self._stays_apart(left, right)
        return known

    def encode_words(self, words: Iterable[str]) -> Iterable[tuple[str, tuple[int, ...]]]:
        """Encode distinct words, each a string of bytes as Latin-1, in the depth-first order of their trie.

        ``last`` is the path from the root to the present node: the last token of each prefix.
        """
        before, last = "", [-1]
        ending_at, size_of, pairs, can_follow = self.tokens_in.iter, self.size_of, self.pairs.get, self.can_follow
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            done = shared
            for end, token in ending_at(word):
                if end < done:
                    continue
                left = last[end + 1 - size_of[token]]
                follows = left < 0 or pairs(left << 32 | token)
                if follows is None:
                    follows = can_follow(left, token)
                if follows:
                    last.append(token)
                    done += 1
            end, tokens = len(word), []
            while end:
                tokens.append(last[end])
                end -= size_of[last[end]]
            yield word, tuple(reversed(tokens))
            before = word

    def _pieces(self, text: str) -> list[str]:
        """Words of a text that holds no added token."""
        if not _beyond_common_scripts(text):
            return self.split(text)
        if newly_assigned().search(text):  # the library's tables do not know these letters
            return [text[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(text)]
        return self.split_any(text)

    def _words(self, text: str) -> list[str]:
        if self.added_pattern is None or not any(content in text for content in self.added):
            return self._pieces(text)
        found = []
        for part in self.added_pattern.split(text):
            found += [part] if part in self.added else self._pieces(part)
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        texts = [self._words(text) for text in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if not self.words:
            self.words = {content: array("i", [i]).tobytes() for content, i in self.added.items()}
        fresh = {word.encode().decode("latin-1"): word for word in set().union(*texts) - self.words.keys()}
        self.words.update((fresh[word], array("i", tokens).tobytes()) for word, tokens in self.encode_words(fresh))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, text)), np.int32) for text in texts]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD, ids outside the vocabulary nothing."""
        return b"".join(map(self.bytes_of.get, ids, repeat(b""))).decode("utf-8", "replace")


COMMON_SCRIPTS_END = 0x530
_beyond_common_scripts = re.compile(f"[{chr(COMMON_SCRIPTS_END)}-\U0010ffff]").search


@lru_cache(maxsize=1)
def common_split_pattern() -> re.Pattern:
    """``SPLIT_PATTERN`` for texts in Latin, Greek and Cyrillic script, with its classes written out.

    Python's own engine has no such classes but is twice as fast.
    """
    members = lambda kind: "".join(re.escape(c) for c in map(chr, range(COMMON_SCRIPTS_END)) if regex.match(kind, c))
    letters, digits, spaces = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


@lru_cache(maxsize=1)
def newly_assigned() -> re.Pattern:
    """Letters and digits of later Unicode versions than Python's own tables."""
    known = regex.compile(r"[\p{L}\p{N}]")
    found = [c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn" and known.match(c)]
    return re.compile("[" + "".join(map(re.escape, found)) + "]" if found else "(?!)")


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file, by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _token_arrays(bpe: ByteBpe, texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Token ids of the texts, for about ``CHUNK_CHARS`` characters at a time; NULL counts as empty."""
    chunk, chars = [], 0
    for value in texts:
        chunk.append(value.as_py() or "")
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS:
            yield bpe.encode(chunk)
            chunk, chars = [], 0
    yield bpe.encode(chunk)


def _list_array(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of whole texts as array<int>; NULL and empty texts give an empty array.

    ``vocabulary`` is the content of a vocabulary file, so executors need no copy of it.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_list_array(ids) for ids in _token_arrays(loaded(ByteBpe, vocabulary), texts)])

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The texts of arrays of token ids; NULL stays NULL."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        bpe = loaded(ByteBpe, vocabulary)
        return pa.array([None if not a.is_valid else bpe.decode(a.values.to_numpy(zero_copy_only=False).tolist()) for a in arrays], pa.string())

    return texts(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """Struct of the token ids of a text (``ids``) and the text ``decoded`` from them, made in one go."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe, found = loaded(ByteBpe, vocabulary), []
        for ids in _token_arrays(bpe, texts):
            decoded = pa.array([bpe.decode(i.tolist()) for i in ids], pa.string())
            found.append(pa.StructArray.from_arrays([_list_array(ids), decoded], ["ids", "decoded"]))
        return pa.concat_arrays(found)

    return both(text)


def encode_checked(text: Column, vocabulary: str) -> Column:
    """Struct of the token ids of a text (``ids``) and whether they decode to the ``same`` text again.

    The decoded texts are compared where they are made, so only one at a time is held in memory, and
    the ids of all texts grow in one buffer.
    """

    @F.arrow_udf("struct<ids: array<int>, same: boolean>")
    def checked(texts: pa.Array) -> pa.Array:
        bpe, ids, ends, same = loaded(ByteBpe, vocabulary), bytearray(), [0], []
        for found in _token_arrays(bpe, texts):
            for tokens, text in zip(found, texts[len(same) : len(same) + len(found)]):
                same.append(bpe.decode(tokens.tolist()) == (text.as_py() or ""))
                ids += tokens.tobytes()
                ends.append(len(ids) // 4)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "same"])

    return checked(text)
