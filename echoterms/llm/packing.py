"""Packing of tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

import string
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .frames import map_rows

#: Distinct words whose ids a task keeps; the rest are encoded again when they recur.
WORDS_KEPT = 300_000
#: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from 256 on.
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

#: ASCII characters that are no letter, digit or space.
MARKS = string.punctuation.encode()


def without_marks(word: bytes) -> bytes:
    """A word without the marks at its end, if the vocabulary never joins these with what is before them; else the word."""
    stem = word.rstrip(MARKS)
    if stem[-1:].isalpha() and b"<|" not in stem:  # these open a special token, which ends in marks
        return stem
    return stem if stem and plain(stem) is not None else word


def plain(word: bytes) -> str | None:
    """A word's byte characters if it has only lower-case Latin letters, which no step before the merges would change or split."""
    if word.isalpha():
        return word.decode()
    text = word.decode()
    if text.isalpha() and max(text) < "\u0250" and text == text.lower():
        return word.decode("latin-1").translate(BYTE_CHARACTERS)
    return None


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold: tokens, pieces of examples, and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 256
    loss: int = 2048


class Encoder:
    """Token ids of texts, as little-endian 32-bit bytes.

    The vocabulary ignores letter case, drops white space and never joins across it, nor a letter with
    a mark after it. So texts are encoded word by word, without the marks at their ends, and frequent words only once.
    """

    def __init__(self, path: str, end: int) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([end], "<u4").tobytes()
        self.kept = _Words()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text and the end token."""
        words = [text.lower().split() for text in texts]
        new = {w for w in set().union(*words) if w not in self.kept}
        marked = {w: stem for w in new if w[-1] in MARKS and (stem := without_marks(w)) != w}
        parts = set(marked.values()) | {w[len(stem) :] for w, stem in marked.items()}
        self.kept.others = self._coded(new - marked.keys() | {part for part in parts if part not in self.kept})
        self.kept.others |= {w: self.kept[stem] + self.kept[w[len(stem) :]] for w, stem in marked.items()}
        out = [b"".join(map(self.kept.__getitem__, ws)) + self.end for ws in words]
        if len(self.kept) < WORDS_KEPT:
            self.kept |= self.kept.others
        return out

    def _coded(self, words: set[bytes]) -> dict[bytes, bytes]:
        merge = self.tokenizer.model.tokenize
        letters = {w: plain(w) for w in words}
        rest = [w for w, text in letters.items() if text is None]
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        out = {w: array("I", c.ids).tobytes() for w, c in zip(rest, coded, strict=True)}
        return out | {w: array("I", [t.id for t in merge(text)]).tobytes() for w, text in letters.items() if text is not None}


class _Words(dict):
    """Ids of the words met early, which holds the frequent ones; ``others`` has the rest of the current texts."""

    others: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        return self.others[word]


class Packer:
    """Fills one sequence after another from a pool of pieces.

    The piece with the greatest dot product of its needs and what the sequence has left goes in first,
    so scarce room is used by those that need it. If none fits whole, one is cut to fill the rest.
    """

    def __init__(self, limits: Limits) -> None:
        self.most = np.array([limits.tokens, limits.segments, limits.loss], float)
        self.pieces: list[tuple] = []  # (example, start, length, prompt): tokens from prompt on bear loss

    def add(self, example: object, tokens: int, prompt: int = 0) -> None:
        """Put an example with ``tokens`` tokens, the first ``prompt`` without loss, in the pool."""
        if tokens:
            self.pieces.append((example, 0, tokens, prompt))

    def sequences(self, last: bool = False) -> Iterator[list[tuple]]:
        """Full sequences of (example, start, length) until little is left in the pool, or nothing if ``last``.

        At the end, where the rest can't fill a sequence, it goes into sequences whose lengths are
        powers of two, which need no padding.
        """
        size = int(self.most[0])
        need = np.array([(n, 1, max(0, s + n - max(s, p))) for _, s, n, p in self.pieces], float).reshape(-1, 3)
        left = int(need[:, 0].sum())
        here = np.ones(len(need), bool)
        while left and (last or left >= 8 * size):
            room = self.most.copy()
            room[0] = size if left >= size else 1 << left.bit_length() - 1
            out = []
            while room[0] > 0 and room[1] > 0 and here.any():
                fits = here & (need <= room).all(axis=1)
                i = int(np.argmax(np.where(fits, need @ (room / self.most**2), -1)))
                example, start, length, prompt = self.pieces[i]
                if not fits[i]:
                    i = int(np.argmax(np.where(here, need[:, 0], -1)))
                    example, start, length, prompt = self.pieces[i]
                    length = int(min(length, room[0], max(0, prompt - start) + room[2]))
                    if not length:
                        break
                out.append((example, start, length))
                loss = max(0, start + length - max(start, prompt))
                room -= (length, 1, loss)
                need[i] -= (length, 0, loss)
                left -= length
                here[i] = need[i, 0] > 0
                self.pieces[i] = (example, start + length, int(need[i, 0]), prompt)
            yield out
        self.pieces = [p for p, stays in zip(self.pieces, here, strict=True) if stays]


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1, limits: Limits | None = None, pool: int = 512, prompt: str | None = None) -> DataFrame:
    """Every token of ``docs(doc_id, text)`` in sequences within ``limits``, one row per piece.

    A document is its text's ids and then ``end``; null counts as empty, so each has a token at least.
    Pieces carry their place in the document (start, length, doc_tokens), the CRC-32 of their ids, and
    their place in the packing (sequence_id, offset). Each task packs its own documents, ``pool`` of
    them at a time; what is left over joins the next pool, so only a task's last few sequences are short.
    ``tokenizer`` is the vocabulary's path on every worker; it must ignore case and drop white space.

    ``prompt`` names a column with the number of tokens at each text's start that bear no loss; null counts
    as 0, and so do all without the column. By default a sequence may hold as many pieces as tokens, so
    that documents of a few tokens fill it too.
    """
    held = limits or Limits(segments=Limits.tokens)

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        encoder, packer = Encoder(tokenizer, end), Packer(held)
        number = TaskContext.get().partitionId() << 40
        ids: dict[int, tuple] = {}

        def packed(last: bool) -> Iterable[tuple]:
            nonlocal number
            for sequence in packer.sequences(last):
                offset = 0
                for key, start, length in sequence:
                    doc_id, coded = ids[key]
                    crc = zlib.crc32(memoryview(coded)[4 * start : 4 * (start + length)])
                    yield doc_id, start, length, crc, len(coded) // 4, number, offset
                    offset += length
                number += 1
            stay = {piece[0] for piece in packer.pieces}
            for key in [k for k in ids if k not in stay]:
                del ids[key]

        some: list[tuple] = []
        count = 0

        def pooled() -> None:
            nonlocal count
            for (doc_id, _, free), coded in zip(some, encoder.encode([t or b"" for _, t, _ in some]), strict=True):
                ids[count] = (doc_id, coded)
                packer.add(count, len(coded) // 4, free)
                count += 1
            some.clear()

        for row in rows:
            some.append(row)
            if len(some) >= pool:
                pooled()
                yield from packed(last=False)
        pooled()
        yield from packed(last=True)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    free = F.coalesce(F.col(prompt).cast("int"), F.lit(0)) if prompt else F.lit(0)
    return map_rows(docs.select("doc_id", F.col("text").cast("binary"), free.alias("free")), run, schema)
