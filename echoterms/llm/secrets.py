"""Secrets in text: known key shapes, and random strings that a tokenizer finds hard to compress."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from .frames import map_rows

#: The rank files' own split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Shapes of secrets: kind, pattern, the group that must be long enough, and its least length.
SHAPES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = [kind for kind, *_ in SHAPES] + ["random"]
#: What may be or hold a random string: a run of key characters, and the signs that join words to a key in it.
LEAST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
JOINTS = "=/_-"
#: Random-looking strings that are no secrets: UUIDs, digests of the usual lengths, plain numbers or dates,
#: and letters in the case of words, as the vocabulary splits rare words of some languages much like keys.
KNOWN = re.compile(
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|(sha\d+-|md5-)?([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})"
    r"|sha(256-[A-Za-z0-9+/]{43}=|384-[A-Za-z0-9+/]{64}|512-[A-Za-z0-9+/]{86}==)"
    r"|[0-9+/_=-]+"
    r"|([+/_=-]*([A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z]))+[+/_=-]*"
)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """A byte-pair vocabulary from a file of base64 tokens and ranks, loaded once per process."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def shaped(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the known shapes, leftmost and non-overlapping within a kind."""
    found = []
    for kind, pattern, group, least in SHAPES:
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def random_strings(text: str, vocabulary: tiktoken.Encoding, ratio: float, shapes: Iterable[tuple[int, int, str]] = ()) -> list[tuple[int, int, str]]:
    """Spans of strings with at most ``ratio`` characters per token, without digests and identifiers.

    What ``shapes`` cover is left out. A run of key characters that is no random string as a whole is cut
    at one kind of joint after another, as ordinary words may hide a key that they are joined to.
    """

    def search(start: int, end: int, joints: str) -> Iterator[tuple[int, int, str]]:
        word = text[start:end]
        if len(word) < LEAST or KNOWN.fullmatch(word):
            return
        if len(word) <= ratio * len(vocabulary.encode_ordinary(word)):
            yield start, end, "random"
            return
        joints = "".join(j for j in joints if j in word)
        if joints:
            for part in word.split(joints[0]):
                yield from search(start, start + len(part), joints[1:])
                start += len(part) + 1

    found, taken, first = [], disjoint(shapes), 0
    for m in CANDIDATE.finditer(text):
        while first < len(taken) and taken[first][1] <= m.start():
            first += 1
        if KNOWN.fullmatch(m[0]):
            continue
        at, i = m.start(), first
        while i < len(taken) and taken[i][0] < m.end():
            found += search(at, taken[i][0], JOINTS)
            at = taken[i][1]
            i += 1
        found += search(at, m.end(), JOINTS)
    return found


def disjoint(spans: Iterable[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """What spans cover, as ranges in order that don't overlap."""
    out: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def joined(spans: list[tuple[int, int, str]]) -> str:
    """kind:start:end of spans, by start and then kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def secret_spans(docs: DataFrame, ranks: str, ratio: float = 2.0) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text)``.

    Returns doc_id, the number of spans of each known shape (n_assign, n_access, n_hex), the SHA-256 of
    those spans' list, and the list of all spans with the random strings added that lie outside known
    shapes. Offsets are code points, ends exclusive. Null and empty texts have no span. ``ranks`` is
    the path of the vocabulary on every worker.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        vocabulary = encoding(ranks)
        for doc_id, text in rows:
            base = shaped(text or "")
            added = random_strings(text or "", vocabulary, ratio, base)
            counts = [sum(s[2] == kind for s in base) for kind in KINDS[:3]]
            yield doc_id, *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(base + added)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_rows(docs.select("doc_id", "text"), run, schema)
