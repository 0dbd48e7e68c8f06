"""What each quality filter removes, alone and after others, in every order in which they could run."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_rows, written

#: The filters by letter; a document fails A with few words, B with repeated ones, C with many capitals,
#: D with special characters, E as a copy of an earlier document. Bit i of a mask is the i-th letter.
FILTERS = "ABCDE"
#: Bytes of A-Z, of the special characters, and those that continue a character in UTF-8.
CAPITALS, SPECIAL, FOLLOWING = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))
#: Counts per cell: documents, good ones, toxic ones.
Counts = tuple[int, int, int]


def own_failures(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as bits."""
    words = text.split()
    characters = len(text) if text.isascii() else len(text.translate(None, FOLLOWING))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 3 * characters,
        len(text.translate(None, SPECIAL)) < len(text),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def _judged(docs: DataFrame, part: str) -> DataFrame:
    """(doc_id, part, digest, mask) of every document, from one reading of the texts."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for text in batch["text"]:
                data = text.as_py()
                masks.append(own_failures(data))
                digests.append(hashlib.sha256(data).digest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(digests, pa.binary()), pa.array(masks, pa.int32())], ["doc_id", "part", "digest", "mask"]
            )

    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, part string, digest binary, mask int")


def mask_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, mask, n, good, toxic): how many documents fail exactly the filters of each mask.

    Copies are counted, not listed: rows are added up by text and labels first, so a text that a third of
    all documents share ends as a few rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"), F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic")
    )
    rows = _judged(docs, part).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = ["digest", "part", "mask", "good", "toxic"]
    same_id = rows.groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "n")).alias("first")
    same_text = written(same_id.groupBy(*alike).agg(F.sum("n").alias("n"), first), "failed-filters")
    earliest = same_text.groupBy("digest").agg(F.min(F.struct("first.late", "first.doc_id")).alias("earliest"))
    found = same_text.join(earliest, "digest")
    leads = F.struct("first.late", "first.doc_id").eqNullSafe(F.col("earliest"))
    found = found.withColumn("originals", F.when(leads, F.col("first.n")).otherwise(0))
    copy = 1 << FILTERS.index("E")
    cases = F.array(F.struct("mask", F.col("originals").alias("n")), F.struct(F.col("mask").bitwiseOR(F.lit(copy)).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))
    split = found.select("part", "good", "toxic", F.inline(cases)).where("n > 0")
    return split.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def survivors(cells: Mapping[int, Counts], filters: int) -> list[Counts]:
    """What is left under every set of filters, by the set's bits.

    The sets are visited in Gray-code order, so one filter turns on or off at a time. Each cell counts its
    filters that are on; only cells whose count leaves or reaches zero change what is left.
    """
    active = dict.fromkeys(cells, 0)
    left = [sum(c[i] for c in cells.values()) for i in range(3)]
    states: list[Counts] = [tuple(left)] * (1 << filters)
    on = 0
    for step in range(1, 1 << filters):
        toggled = step & -step
        on ^= toggled
        change = 1 if on & toggled else -1
        for mask, counts in cells.items():
            if mask & toggled:
                before, active[mask] = active[mask], active[mask] + change
                if not before or not active[mask]:
                    left = [a - change * b for a, b in zip(left, counts, strict=True)]
        states[on] = tuple(left)
    return states


def steps(states: list[Counts], names: str) -> Iterator[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for every order."""
    every = len(states) - 1
    rows, removed_in_all = [], Counter()
    for order in permutations(names):
        on = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            before, after = states[on], states[on | bit]
            on |= bit
            removed, good, toxic = (a - b for a, b in zip(before, after, strict=True))
            removed_in_all[name] += removed
            redundant = states[0][0] - states[bit][0] - removed
            unique = states[every ^ bit][0] - states[every][0]
            rows.append((name, ("".join(order), step, after[0], removed, redundant, unique, good, toxic)))
    for name, row in rows:
        yield *row, removed_in_all[name]


def filter_audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part of ``docs(doc_id, text, <part>)``, order of the five filters and step in it.

    kept, removed (by this step's filter), redundant (fail it, but went earlier), unique_fails (fail only
    it), good_lost and toxic_lost (removed here with ``labels(doc_id, quality, toxic)`` 1), and shapley,
    the removed of this filter over all orders. Null texts count as empty, a null part as ''. A copy has
    the text of a row with a smaller doc_id; rows without one come last, and rows with equal ids aren't
    copies of each other. Documents without labels are neither good nor toxic. No document gives no row.
    """
    cells = mask_cells(docs, labels, part)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).select("part", "cells")

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for name, found in rows:
            counts = {c["mask"]: (c["n"], c["good"], c["toxic"]) for c in found}
            for row in steps(survivors(counts, len(FILTERS)), FILTERS):
                yield name, *row

    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return map_rows(parts, run, f"part string, filter_order string, step int, {counts}")
