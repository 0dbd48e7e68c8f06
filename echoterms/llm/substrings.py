"""Long word sequences that repeat across documents, found by FM-indexes over shards of shared text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .fm_index import FMIndex
from .frames import map_rows, rows_of, written

#: Words of the anchors that deal windows to shards, and words of text that one index holds.
ANCHOR, INDEXED = 8, 1_000_000
PRIME = 0x9E3779B97F4A7C15


def window_keys(words: list[bytes], width: int) -> np.ndarray:
    """For every window of ``width`` words the least hash of its anchors, the same wherever it stands."""
    if len(words) < width:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    span = 1
    while span < ANCHOR:
        hashes = hashes[:-span] * np.uint64(pow(PRIME, span, 1 << 64)) + hashes[span:]
        span *= 2
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    span, goal = 1, width - ANCHOR + 1
    while span < goal:
        step = min(span, goal - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes.view(np.int64)


def _keys_by_document(docs: DataFrame, width: int) -> DataFrame:
    """(key, doc_id), once for each key of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = [], []
        for doc_id, text in rows_of(batches):
            keys.append(np.unique(window_keys((text or b"").split(), width)))
            ids.append(np.full(len(keys[-1]), doc_id))
            if len(keys) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "doc_id"])
                keys, ids = [], []
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "doc_id"])

    known = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary"))
    return known.mapInArrow(run, "key long, doc_id long")


def shared_segments(docs: DataFrame, width: int) -> DataFrame:
    """(key, mark, doc_id, start, segment): runs of windows whose common key occurs in several documents.

    Equal windows have equal keys, so every repeated window lies in a segment, and all its copies lie in
    segments of the same key.
    """
    keys = written(_keys_by_document(docs, width), "window-keys")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    wanted = keys.join(shared.select("key"), "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text, keys in rows:
            words = (text or b"").split()
            own = window_keys(words, width)
            if not len(own):
                continue
            starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            ends = np.r_[starts[1:], len(own)]
            hit = np.isin(own[starts], keys)
            for start, end in zip(starts[hit].tolist(), ends[hit].tolist()):
                segment = b" ".join(words[start : end + width - 1])
                mark = xxh64_intdigest(segment)
                yield int(own[start]), mark - (mark >> 63 << 64), doc_id, start, segment

    texts = docs.select("doc_id", F.col("text").cast("binary")).join(wanted, "doc_id")
    return map_rows(texts.select("doc_id", "text", "keys"), run, "key long, mark long, doc_id long, start int, segment binary", 1024)


def earliest_documents(segments: DataFrame, width: int) -> DataFrame:
    """(key, mark, earliest): for every window of a segment the smallest doc_id of a document that has it.

    Equal segments are indexed once. Each task indexes the segments of some keys, about a million words at
    a time, and streams them through the index.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        held, size = [], 0
        for row in rows:
            if size >= INDEXED and row[0] != held[-1][0]:
                yield from searched(held)
                held, size = [], 0
            held.append(row)
            size += row[2].count(b" ") + 1
        if held:
            yield from searched(held)

    def searched(rows: list[tuple]) -> Iterable[tuple]:
        numbers: dict[bytes, int] = {}
        texts = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in row[2].split()]) for row in rows]
        index = FMIndex(texts, width)
        owners = np.repeat(np.array([row[3] for row in rows]), [len(t) + 1 for t in texts])
        least = index.least(owners)
        for (key, mark, *_), found in zip(rows, index.windows(texts), strict=True):
            yield key, mark, least[found].tolist()

    distinct = segments.groupBy("key", "mark", "segment").agg(F.min("doc_id").alias("doc_id"))
    dealt = distinct.repartition("key").sortWithinPartitions("key")
    return map_rows(dealt.select("key", "mark", "segment", "doc_id"), run, "key long, mark long, earliest array<long>", 1024)


def repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, passages): word ranges (first, end) of ``docs(doc_id, text)`` that an earlier document has.

    A range is a union of windows of ``width`` words that also start in a document with a smaller doc_id.
    """
    segments = written(shared_segments(docs, width), "segments")
    found = segments.select("key", "mark", "doc_id", "start").join(earliest_documents(segments, width), ["key", "mark"])
    later = found.where(F.array_min("earliest") < F.col("doc_id"))

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, start, earliest in rows:
            hit = np.r_[False, np.array(earliest) < doc_id, False]
            edges = np.flatnonzero(hit[1:] != hit[:-1])
            yield doc_id, [(start + int(a), start + int(b) + width - 1) for a, b in edges.reshape(-1, 2)]

    ranges = map_rows(later.select("doc_id", "start", "earliest"), run, "doc_id long, passages array<struct<first:int,end:int>>")
    return ranges.groupBy("doc_id").agg(F.flatten(F.collect_list("passages")).alias("passages"))


def without_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """What stays of every row of ``docs(doc_id, text)`` once repeated passages are gone.

    Returns doc_id, n_words, n_removed, the SHA-256 of the kept words joined by blanks, and that text.
    Words are runs without ASCII white space; null and empty texts have none. Rows without doc_id keep all.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text, passages in rows:
            words = (text or b"").split()
            kept = words
            if passages:
                stays = np.ones(len(words), bool)
                for p in passages:
                    stays[p["first"] : p["end"]] = False
                kept = [words[i] for i in np.flatnonzero(stays)]
            out = b" ".join(kept)
            yield doc_id, len(words), len(words) - len(kept), hashlib.sha256(out).hexdigest(), out.decode()

    rows = docs.select("doc_id", F.col("text").cast("binary")).join(repeated_passages(docs, width), "doc_id", "left")
    return map_rows(rows, run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string", 512)
