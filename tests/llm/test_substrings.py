"""Repeated passages against brute force, and the index against plain search."""

import hashlib
import random
import re

import numpy as np

from echoterms.llm import substrings
from echoterms.llm.fm_index import FMIndex, WaveletTree


def _kept(rows, width):
    words = {i: [w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k : k + width]), i)
    want = {}
    for i, w in words.items():
        gone = {p for k in range(len(w) - width + 1) if first[tuple(w[k : k + width])] < i for p in range(k, k + width)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return want


def test_repeated_passages_match_brute_force(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.without_repeated_passages(odd_docs).collect()}
    want = _kept(odd_rows, 50)
    assert got == want and sum(n > 0 for _, n, _ in want.values()) >= 5
    assert substrings.without_repeated_passages(no_docs).count() == 0


def test_symbol_counts():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 11, 500)
    tree = WaveletTree(text, 11)
    symbols, places = rng.integers(0, 11, 300), rng.integers(0, 501, 300)
    assert tree.count(symbols, places).tolist() == [int((text[:p] == s).sum()) for s, p in zip(symbols, places)]


def test_index_finds_every_window():
    rng = random.Random(3)
    texts = [np.array([rng.randint(1, 2) for _ in range(rng.randint(6, 30))]) for _ in range(40)]
    index = FMIndex(texts, 6)
    owners = np.repeat(np.arange(40), [len(t) + 1 for t in texts])
    least = index.least(owners)
    first = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - 5):
            first.setdefault(tuple(t[k : k + 6]), i)
    for t, found in zip(texts, index.windows(texts)):
        assert least[found].tolist() == [first[tuple(t[k : k + 6])] for k in range(len(t) - 5)]
