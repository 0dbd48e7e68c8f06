"""Near-duplicate documents by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .frames import components, map_rows, written

SEED = 42
BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
#: Members of one index key up to which all are compared at once; larger keys are searched link by link.
SMALL_KEY = 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if over half of its shingle hashes have it.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer words than a
    shingle has one shingle of all its words; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[min(shingle, len(words)) - 1 :]
    hashes = np.array([xxh64_intdigest(joined[s : e - 1], SEED) for s, e in zip(starts, last)], np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every row of ``docs(doc_id, text)``."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            value = fingerprint(text, shingle)
            yield doc_id, value - (value >> 63 << 64)

    return map_rows(docs.select("doc_id", F.col("text").cast("binary")), run, "doc_id long, fingerprint long")


def wildcard_variants(distinct: DataFrame, distance: int) -> DataFrame:
    """One row per segment and wildcard bit of each fingerprint: (key, fingerprint, doc_id).

    ``distance`` differing bits spread over (distance + 1) // 2 segments leave one with at most one,
    so two linked fingerprints agree in some segment once one bit of it is left out.
    """
    segments = (distance + 1) // 2 or 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) & ~(1 << bit) for i in range(segments) for bit in range(cuts[i], cuts[i + 1])]
    signed = [m - (m >> 63 << 64) for m in masks]
    kept = F.col("fingerprint").bitwiseAND(F.col("mask"))
    table = F.posexplode(F.array(*(F.lit(m) for m in signed))).alias("bit", "mask")
    return distinct.select("fingerprint", "doc_id", table).select(F.xxhash64("bit", kept).alias("key"), "fingerprint", "doc_id")


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Whether fingerprints differ in at most ``distance`` bits."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance


def _search(values: np.ndarray, ids: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect every component of one key's members, without comparing all pairs.

    What a member reaches leaves the unreached rest, so a tight group costs about one pass.
    """
    found, rest = [], np.arange(len(values))
    while len(rest) > 1:
        front, rest = list(rest[:1]), rest[1:]
        while front and len(rest):
            i = front.pop()
            hit = near(values[i], values[rest], distance)
            new = rest[hit]
            if len(new):
                found.append(np.stack([np.full(len(new), ids[i]), ids[new]]))
                front.extend(new)
                rest = rest[~hit]
    return found


def links_of_keys(keys: np.ndarray, values: np.ndarray, ids: np.ndarray, distance: int) -> np.ndarray:
    """Links (2 x n ids) among rows sorted by key that share a key and lie within ``distance`` bits."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = [np.empty((2, 0), np.int64)]
    for start, size in zip(starts[sizes > SMALL_KEY], sizes[sizes > SMALL_KEY], strict=True):
        found += _search(values[start : start + size], ids[start : start + size], distance)
    small = np.repeat((sizes > 1) & (sizes <= SMALL_KEY), sizes)
    keys, values, ids = keys[small], values[small], ids[small]
    for gap in range(1, SMALL_KEY):
        hit = (keys[gap:] == keys[:-gap]) & near(values[gap:], values[:-gap], distance)
        found.append(np.stack([ids[:-gap][hit], ids[gap:][hit]]))
    return np.concatenate(found, axis=1)


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints within ``distance`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3

        def linked(upto: int) -> pa.RecordBatch:
            a, b = np.sort(links_of_keys(*(c[:upto] for c in held), distance), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last key may go on
            if whole:
                yield linked(whole)
                held = [c[whole:] for c in held]
        if len(held[0]):
            yield linked(len(held[0]))

    variants = wildcard_variants(distinct, distance).repartition("key").sortWithinPartitions("key")
    return variants.select("key", "fingerprint", "doc_id").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs(doc_id, text)``.

    Fingerprints link at ``distance`` or fewer differing bits; component_id is the smallest doc_id
    that links reach. Only distinct fingerprints are indexed, so any number of copies costs one entry.
    Null and empty texts have fingerprint zero and link like any other. A row without doc_id is kept
    and takes the component of its fingerprint, null if no row with an id has it.
    """
    marked = written(fingerprints(docs, shingle), "simhash")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    distinct = written(distinct, "simhash-distinct")
    found = components(fingerprint_links(distinct.where("doc_id is not null"), distance), "simhash")
    named = distinct.join(found, distinct["doc_id"] == found["node"], "left")
    named = named.select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with the fingerprint as 16 lower-case hexadecimal digits."""
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(docs).select("doc_id", hexed.alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: that with the smallest doc_id.

    Rows without doc_id stay, as nothing tells which of them a decision is about. Rows that repeat both
    doc_id and text stay once. A doc_id with several texts goes if all of them have a copy that stays.
    """
    found = near_duplicates(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.max("component_id").alias("component_id"))
    return docs.join(found.where("doc_id <> component_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
