import hashlib
import random
from collections import defaultdict

import pytest

from tidyspark.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(rows, ids):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(ids):
        own = tuple(t[2:] for t in sorted(turns[conv]))
        for d in range(len(own) + 1):
            members[own[:d]].append(conv)
        ends[own].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    sha = lambda found: hashlib.sha256(",".join(map(str, found)).encode()).hexdigest()
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), *totals[n], sha(ends[n])) for n, m in members.items()}


def found_trie(spark, rows, ids):
    turns = trie.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = [tuple(r) for r in trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("range_bits", [12, 2])
def test_equals_a_trie_built_in_memory(spark, monkeypatch, range_bits):
    """Invented talk: shared openings, one very long conversation, gaps, ties and NULLs."""
    monkeypatch.setattr(trie, "RANGE_BITS", range_bits)
    random.seed(4)
    rows = []
    for conv in range(120):
        turns = [(random.choice("ua"), random.choice(["hi", "ok", "é" * 5])) for _ in range(random.choice([1, 2, 3, 5, 8]))]
        rows += [(conv, 2 * i, *t) for i, t in enumerate(turns)]
    rows += [(500, i, "u", "hi" if i < 90 else str(i)) for i in range(150)] + [(501, i, "u", "hi") for i in range(100)]
    rows += [(600, None, "u", None), (600, None, None, "b"), (600, 1, "u", "x"), (600, 1, "u", "x")]
    ids = sorted({r[0] for r in rows}) + [-5, 700]
    assert found_trie(spark, rows, ids) == plain_trie(rows, ids)


def test_edges(spark):
    assert found_trie(spark, [], []) == set()
    assert found_trie(spark, [(None, 1, "u", "lost")], [3]) == plain_trie([], [3])
