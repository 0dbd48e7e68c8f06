"""Repeated and nearly repeated lines across documents, by MinHash and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .frames import components, map_rows, written

SHINGLE = 8
SIMILARITY = 0.8


class Banding(NamedTuple):
    """MinHash values per band, their number of bands, and the random numbers that they are made with."""

    rows: int
    bands: int
    multipliers: np.ndarray
    offsets: np.ndarray


def banding(rows: int, bands: int, seed: int) -> Banding:
    """Lines of similarity s share a band with probability 1 - (1 - s ** rows) ** bands."""
    random = np.random.default_rng(seed)
    numbers = [random.integers(0, 1 << 32, rows * bands, np.uint32) for _ in range(2)]
    return Banding(rows, bands, numbers[0] | np.uint32(1), numbers[1])


#: Of lines of similarity 0.8, the first banding misses under 2 in 10,000. Where it crowds lines together
#: that have little in common, the second tells them apart and misses under 1 in 100,000.
FIRST, FINER = banding(3, 12, 7), banding(6, 40, 11)
#: Lines before it in a band's order that a line is compared with first.
NEIGHBOURS = 4
#: Counters that tell rare shingles from common ones; shingles may share one.
COUNTERS = 1 << 20
#: Lines that a task remembers, to leave out their copies; it then starts afresh.
MARKS_HELD = 500_000
#: Characters of lines that are compared in one go.
COMPARED_AT_ONCE = 1_000_000
PRIME = 0x100000001B3


def shingles(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the character shingles of lines, one after another, and each line's first place.

    A line shorter than a shingle has one, padded with zeros; no line is empty.
    """
    pad = "\0" * (SHINGLE - 1)
    chars = np.frombuffer((pad.join(lines) + pad).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    for step in (1, 2, 4):
        chars = chars[:-step] + np.uint64(pow(PRIME, step, 1 << 64)) * chars[step:]
    lengths = np.array([len(line) for line in lines])
    counts = np.maximum(lengths - SHINGLE + 1, 1)
    begins = np.cumsum(lengths + SHINGLE - 1) - lengths - SHINGLE + 1
    starts = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(begins - starts, counts)
    mixed = chars[places] * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29), starts


def bands(lines: list[str], by: Banding = FIRST) -> np.ndarray:
    """One 64-bit key per line and band; equal keys make lines candidates."""
    hashes, starts = shingles(lines)
    upper = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(lines), by.bands), np.uint64)
    for band in range(by.bands):
        key = np.full(len(lines), band + 1, np.uint64)
        for i in range(band * by.rows, (band + 1) * by.rows):
            key = (key ^ np.minimum.reduceat(upper * by.multipliers[i] + by.offsets[i], starts)) * np.uint64(0xFF51AFD7ED558CCD)
            key ^= key >> np.uint64(32)
        out[:, band] = key
    return out.view(np.int64)


def similarities(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """The Jaccard similarity of the shingle sets of each pair of lines, for up to 256 pairs at once."""
    sets = []
    for lines in (left, right):
        hashes, starts = shingles(lines)
        pair = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(np.r_[starts, len(hashes)]))
        hashes = hashes >> np.uint64(8) | pair << np.uint64(56)
        hashes.sort()
        sets.append(hashes[np.r_[True, hashes[1:] != hashes[:-1]]])
    both = np.concatenate(sets)
    both.sort()
    every = np.bincount(both >> np.uint64(56), minlength=len(left))
    shared = np.bincount(both[1:][both[1:] == both[:-1]] >> np.uint64(56), minlength=len(left))
    return shared / (every - shared)


def numbered_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, mark) of every non-blank line of ``docs(doc_id, text)``; mark is its hash."""
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return rows.where(F.col("line").rlike(r"\S")).withColumn("mark", F.xxhash64("line"))


def _band_keys(lines: DataFrame, by: Banding = FIRST) -> DataFrame:
    """(mark, key) of ``lines(mark, line)`` and their bands; of a line's copies, most are left out where they stand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                new = {mark: i for i, mark in enumerate(part["mark"].to_pylist()) if mark not in met}
                if not new:
                    continue
                keys = bands(part["line"].take(pa.array(new.values())).to_pylist(), by)
                marks = np.repeat(np.fromiter(new, np.int64, len(new)), by.bands)
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(keys.ravel())], ["mark", "key"])
                met.update(new)
            if len(met) > MARKS_HELD:
                met.clear()

    return lines.select("mark", "line").mapInArrow(run, "mark long, key long")


def _candidates(keys: DataFrame) -> DataFrame:
    """Candidate links (a, b) of marks that share a band's key: each with the key's first and its ``NEIGHBOURS``."""
    return _met(keys).where("a <> b")


def _met(keys: DataFrame) -> DataFrame:
    """The candidate links, and a link to itself for each mark that has a key with more than ``NEIGHBOURS`` + 2.

    Up to ``NEIGHBOURS`` + 2 lines with a key are all linked, and the links grow with the rows however many
    share one. Lines of larger keys may miss each other here; ``_crowded_links`` finds what they lack. Similar lines
    share several bands, and each band sorts its members by a mix of its own, so they meet in different
    company. Repeated rows count once.
    """
    whole = NEIGHBOURS + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, marks, firsts = (np.empty(0, np.int64) for _ in range(3))  # the last rows before a batch
        for batch in batches:
            if not batch.num_rows:
                continue
            held = len(keys)
            keys, marks = (np.concatenate([old, c.to_numpy()]) for old, c in zip((keys, marks), batch.columns, strict=True))
            once = np.r_[True, (keys[1:] != keys[:-1]) | (marks[1:] != marks[:-1])]
            keys, marks = keys[once], marks[once]
            new = np.r_[True, keys[1:] != keys[:-1]]
            firsts = np.r_[firsts, marks[held:]]
            start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
            firsts = firsts[start]
            links = [np.stack([firsts[held:], marks[held:]])]
            for gap in range(1, NEIGHBOURS + 1):
                at = np.arange(max(held, gap), len(keys))
                at = at[keys[at] == keys[at - gap]]
                links.append(np.stack([marks[at - gap], marks[at]]))
            a, b = np.sort(np.concatenate(links, axis=1), axis=0)
            over = np.flatnonzero(keys[whole:] == keys[:-whole])
            crowd = marks[np.unique(over[:, None] + np.arange(whole + 1))]
            a, b = np.r_[a[a != b], crowd], np.r_[b[a != b], crowd]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            keys, marks, firsts = (c[-whole:] for c in (keys, marks, firsts))

    dealt = keys.repartition("key").sortWithinPartitions("key", F.xxhash64("key", "mark"))
    return dealt.select("key", "mark").mapInArrow(run, "a long, b long").distinct()


def _texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(mark, line) of the lines that links reach."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct()
    texts = numbered_lines(docs).join(ends, "mark", "left_semi").groupBy("mark").agg(F.min("line").alias("line"))
    return written(texts, "line-texts")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often shingles occur in ``texts(line)``, by the upper bits of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                hashes, _ = shingles(batch.slice(at, 512)["line"].to_pylist())
                counts += np.bincount(_counter(hashes), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    found = texts.select("line").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def rarest(lines: Sequence[str], counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each line the rarest shingles, one of which every similar line has among its own.

    Returns for each shingle its line's number, the line's number of different shingles, the shingle's
    place among them from the rarest on, and its hash.
    """
    hashes, starts = shingles(lines)
    line = np.repeat(np.arange(len(lines)), np.diff(np.r_[starts, len(hashes)]))
    order = np.lexsort((hashes, counts[_counter(hashes)], line))
    line, hashes = line[order], hashes[order]
    once = np.r_[True, (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])]
    line, hashes = line[once], hashes[once]
    sizes = np.bincount(line)
    place = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = sizes[line]
    first = place <= size - np.ceil(SIMILARITY * size - 1e-6)
    return line[first], size[first], place[first], hashes[first].view(np.int64)


def _missed(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Every further link (a, b) that lines of ``texts(mark, line)`` in different components may have.

    Of two similar lines, the rarest shingle that both have is among the rarest of each, and enough
    shingles follow it in both. Lines that ``found(node, component)`` joins already aren't paired, so a
    large group of similar lines costs no more than its rows.
    """
    counts = _shingle_counts(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                line, *columns = rarest(part["line"].to_pylist(), counts)
                marks, groups = (part[name].take(pa.array(line)) for name in ("mark", "component"))
                yield pa.RecordBatch.from_arrays([marks, groups, *map(pa.array, columns)], ["mark", "component", "size", "place", "shingle"])

    lines = _grouped(texts, found).select("mark", "component", "line")
    rare = written(lines.mapInArrow(run, "mark long, component long, size long, place long, shingle long"), "line-shingles")
    shared = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare = rare.join(shared.select("shingle", "low"), "shingle")
    left, right = rare.alias("l"), rare.where("component <> low").alias("r")
    after = F.least(F.col("l.size") - F.col("l.place"), F.col("r.size") - F.col("r.place"))
    enough = after >= SIMILARITY / (1 + SIMILARITY) * (F.col("l.size") + F.col("r.size")) - 1e-6
    apart = F.col("l.component") != F.col("r.component")
    pairs = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & apart & enough)
    return pairs.select(F.least("l.mark", "r.mark").alias("a"), F.greatest("l.mark", "r.mark").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links whose lines have the least similarity asked for."""
    left = texts.select(F.col("mark").alias("a"), F.col("line").alias("line_a"))
    right = texts.select(F.col("mark").alias("b"), F.col("line").alias("line_b"))

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        held, size = [], 0
        for row in rows:
            held.append(row)
            size += len(row[2]) + len(row[3])
            if len(held) == 256 or size >= COMPARED_AT_ONCE:
                yield from similar(held)
                held, size = [], 0
        if held:
            yield from similar(held)

    def similar(rows: list[tuple]) -> Iterable[tuple]:
        a, b, line_a, line_b = zip(*rows, strict=True)
        close = similarities(line_a, line_b) >= SIMILARITY
        return compress(zip(a, b, strict=True), close)

    return map_rows(pairs.join(left, "a").join(right, "b").select("a", "b", "line_a", "line_b"), run, "a long, b long")


def _grouped(marks: DataFrame, found: DataFrame) -> DataFrame:
    """``marks(mark, ...)`` with their ``component`` in ``found(node, component)``; a line without links is its own."""
    return marks.join(found, F.col("mark") == F.col("node"), "left").withColumn("component", F.coalesce("component", "mark")).drop("node")


def _apart(links: DataFrame, found: DataFrame) -> DataFrame:
    """The links (a, b) between different components, with these as (from, to)."""
    ends = links
    for end, group in (("a", "from"), ("b", "to")):
        ends = _grouped(ends.withColumnRenamed(end, "mark"), found).withColumnRenamed("mark", end).withColumnRenamed("component", group)
    return ends.where(F.col("from") != F.col("to"))


def _joined(found: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``found(node, component)`` after further links; only components that these touch are looked at again."""
    groups = _apart(links, found).select(F.col("from").alias("a"), F.col("to").alias("b"))
    merged = components(groups, name).select(F.col("node").alias("old"), F.col("component").alias("new"))
    kept = found.join(merged, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
    alone = merged.join(found, F.col("old") == F.col("node"), "left_anti").select(F.col("old").alias("node"), F.col("new").alias("component"))
    return written(kept.unionByName(alone), f"{name}-joined")


def _crowded_links(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with all links of ``texts(mark, line)``, the lines of crowded keys, that it lacks.

    Most of these lines only share a few common shingles, so a finer banding puts them into small keys, each
    compared in full. What still crowds is alike, and meets by its rarest shingles.
    """
    met = written(_met(_band_keys(texts, FINER)), "line-pairs")
    found = _joined(found, _verified(_apart(met.where("a <> b"), found).select("a", "b"), texts), "finer-lines")
    alike = texts.join(met.where("a = b").select(F.col("a").alias("mark")), "mark", "left_semi")
    return _joined(found, _verified(_missed(alike, found), texts), "more-lines")


def _order(doc_id: Column, line_no: Column) -> Column:
    return F.struct(doc_id.isNull().alias("late"), doc_id.alias("doc_id"), line_no.alias("line_no"))


def line_classes(docs: DataFrame) -> DataFrame:
    """Every non-blank line of ``docs(doc_id, text)`` with the line that stays for it.

    Returns doc_id, line_no (from 0), keep_doc_id, keep_line_no and kept. Lines link if their sets of
    eight-character shingles have a Jaccard similarity of 0.8 or more; of all lines that links reach, the
    first by doc_id and line_no stays. Equal lines count once in the search, whatever their number. Null
    and blank texts have no line.
    """
    lines = written(numbered_lines(docs).select("doc_id", "line_no", "mark"), "lines")
    met = written(_met(_band_keys(numbered_lines(docs))), "line-pairs")
    texts = _texts(met, docs)
    found = components(_verified(met.where("a <> b"), texts), "lines")
    crowd = texts.join(met.where("a = b").select(F.col("a").alias("mark")), "mark", "left_semi")
    found = _crowded_links(written(crowd, "crowded-lines"), found)
    firsts = lines.groupBy("mark").agg(F.min(_order(F.col("doc_id"), F.col("line_no"))).alias("first"))
    classed = firsts.join(found, F.col("mark") == F.col("node"), "left")
    classed = classed.select("mark", "first", F.coalesce("component", "mark").alias("component"))
    keepers = classed.groupBy("component").agg(F.min("first").alias("keep"))
    kept = classed.join(keepers, "component").select("mark", "keep")
    out = lines.join(kept, "mark")
    same = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("line_no") == F.col("keep.line_no"))
    return out.select("doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"), same.alias("kept"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers; null stays null."""

    def rest(text: str | None, numbers: np.ndarray | None) -> str | None:
        if text is None:
            return None
        left_out = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in left_out)

    return pd.Series([rest(*row) for row in zip(texts, gone, strict=True)], dtype=object)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the lines that stay; a document that loses its last non-blank line goes.

    Documents without any line to begin with stay as they are, and so do rows without doc_id.
    """
    gone = line_classes(docs.select("doc_id", "text")).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    rows = docs.join(gone, "doc_id", "left")
    changed = F.when(F.col("gone").isNotNull(), F.col("text"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(changed, F.col("gone")))
    rows = rows.withColumn("text", text).where(F.col("gone").isNull() | F.col("text").rlike(r"\S"))
    return rows.select(*docs.columns)
