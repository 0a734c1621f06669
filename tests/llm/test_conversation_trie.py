"""The trie of conversation beginnings against a plain walk over all of them."""

import hashlib
import random
import re

import pytest

from pluvio.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def got(frame, named=None):
    return sorted((tuple(r) for r in trie.conversation_trie(frame, named).collect()), key=str)


@pytest.mark.parametrize("band,block", [(16, 50_000), (2, 3)])
def test_all_totals_match_a_plain_walk(spark, monkeypatch, band, block):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "TURN_BLOCK", block)
    monkeypatch.setattr(trie, "NAME_BLOCK", block)
    rng = random.Random(1)
    # Made-up chats: few different turns, so that many beginnings are shared; one is long, many are copies.
    said = [("user", "yes please"), ("bot", "no"), ("user", ""), ("bot", "one  two\nthree")]
    chats = {c: [rng.choice(said[:2] if rng.random() < 0.8 else said) for _ in range(rng.randint(0, 9))] for c in range(-20, 60)}
    chats[70] = chats[3] + [rng.choice(said) for _ in range(60)]
    chats |= {c: chats[70][:40] for c in range(100, 130)}
    rows = [(c, None if i == 0 else i * 2, r or None, t or None) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    names = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    assert got(frame, names) == expected(chats)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    # Made-up turns; the repeated one counts twice.
    rows = [(1, 1, "user", "hi"), (1, 1, "user", "hi"), (2, None, "user", "hi"), (None, 1, "user", "lost")]
    assert got(spark.createDataFrame(rows, SCHEMA)) == expected({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
    assert got(spark.createDataFrame([], SCHEMA)) == []
