"""Vectors as short codes: one codebook per part, exact nearest entries by an integer Walsh-Hadamard transform."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import written

#: Vectors that are compared with a codebook at a time.
ROWS_AT_ONCE = 512


def sequency_matrix(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows ordered by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((matrix[:, 1:] != matrix[:, :-1]).sum(axis=1))]


def transformed(rows: np.ndarray) -> np.ndarray:
    """Rows padded with zeros to a power of two and transformed; one line per coefficient, lowest sequency first.

    Squared distances between transformed rows are those of the rows times that power of two.
    """
    size = padded(rows.shape[1])
    full = np.zeros((len(rows), size), np.int64)
    full[:, : rows.shape[1]] = rows
    return sequency_matrix(size) @ full.T


def padded(width: int) -> int:
    """The least power of two that is not below ``width``."""
    return 1 << max(0, width - 1).bit_length()


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each row the nearest entry's number and squared distance; ties go to the lower number.

    Squared differences add up coefficient by coefficient, the lowest sequency first. After three quarters
    of them, the entry that leads gives each row a bound; entries already beyond it drop out, and so does
    every other one as soon as its sum passes the bound. All sums are integers, so no rounding can change
    a choice.
    """
    scale, n = padded(rows.shape[1]), len(entries)
    lines, codes = transformed(rows), transformed(entries)
    widest = int(np.abs(lines).max(initial=0)) + int(np.abs(codes).max(initial=0))
    narrow = np.int32 if widest**2 * scale < 1 << 31 else np.int64
    lines, codes = lines.astype(narrow), codes.astype(narrow)
    early = scale - scale // 4
    sums = np.zeros((len(rows), n), narrow)
    gaps = np.empty_like(sums)
    for line, code in zip(lines[:early], codes[:early], strict=True):
        np.subtract(line[:, None], code, out=gaps)
        np.multiply(gaps, gaps, out=gaps)
        np.add(sums, gaps, out=sums)
    leader = sums.argmin(axis=1)
    bound = sums[np.arange(len(rows)), leader] + ((lines[early:] - codes[early:, leader]) ** 2).sum(axis=0)
    row, entry = np.nonzero(sums <= bound[:, None])
    total = sums[row, entry]
    for line, code in zip(lines[early:], codes[early:], strict=True):
        total += (line[row] - code[entry]) ** 2
        near = total <= bound[row]
        row, entry, total = row[near], entry[near], total[near]
    order = np.lexsort((entry, total, row))
    first = order[np.r_[True, np.diff(row[order]) != 0]] if len(order) else order
    return entry[first], total[first].astype(np.int64) // scale


def quantised(vectors: DataFrame, parts: int, scale: int) -> tuple[DataFrame, int]:
    """``vectors(vec_id, embedding, label)`` with the integers floor(scale * x) as ``whole``, and the width of a part.

    Rows without a vector, or with a null, infinite or NaN component, are left out. Shorter vectors, and
    those whose length isn't a multiple of ``parts``, are filled up with zeros. Components so large that
    squared distances would pass 64 bits count as the largest that don't (about 65,000 for parts of 16).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (x < F.lit(float("inf"))) & (x > F.lit(float("-inf"))))
    kept = vectors.select("vec_id", "embedding", "label").where(F.col("embedding").isNotNull() & finite)
    longest = kept.agg(F.max(F.size("embedding")).alias("n")).first()["n"] or 1
    width = -(-longest // parts)
    limit = float(isqrt((1 << 62) // (4 * padded(width) * width)))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width * parts) - F.size("embedding"))
    return kept.select("vec_id", "label", F.concat(whole, zeros).alias("whole")), width


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors as (row, part, component)."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(start, ROWS_AT_ONCE)
        yield part, part["whole"].flatten().to_numpy().reshape(part.num_rows, -1, width)


def first_codebooks(whole: DataFrame, parts: int, width: int, entries: int) -> np.ndarray:
    """The vectors with the smallest ids as codebooks (part, entry, component); rows without id come last."""
    rows = whole.orderBy(F.col("vec_id").isNull(), "vec_id", "whole").limit(entries).select("whole").collect()
    table = np.array([r["whole"] for r in rows], np.int64).reshape(len(rows), parts, width)
    return table.transpose(1, 0, 2)


def improved(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused entries stay.

    Every task adds up its own vectors, so at most one row per entry and task is shuffled.
    """
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for _, rows in _blocks(batch, width):
                for part, entries in enumerate(books):
                    chosen, _ = nearest(rows[:, part], entries)
                    order = np.argsort(chosen, kind="stable")
                    met, starts, n = np.unique(chosen[order], return_index=True, return_counts=True)
                    sums[part, met] += np.add.reduceat(rows[order, part], starts)
                    counts[part, met] += n
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    components = [f"c{i}" for i in range(width)]
    names = ["part", "entry", "n", *components]
    found = whole.select("whole").mapInArrow(run, ", ".join(f"{name} long" for name in names))
    summed = found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ("n", *components))).toArrow()
    part, entry, n, *sums = (summed[name].to_numpy() for name in names)
    books = books.copy()
    books[part, entry] = np.stack(sums, axis=1) // n[:, None]
    return books


def trained(whole: DataFrame, parts: int, width: int, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` of assigning every vector and averaging."""
    books = first_codebooks(whole, parts, width, entries)
    for _ in range(rounds if books.size else 0):
        books = improved(whole, books)
    return books


def encoded(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): the entry numbers in hexadecimal, part by part, and the squared distance."""
    digits = max(2, len(f"{max(books.shape[1], 1) - 1:x}"))
    names = np.array([f"{i:0{digits}x}" for i in range(books.shape[1])], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in _blocks(batch, books.shape[2]):
                found = [nearest(rows[:, i], entries) for i, entries in enumerate(books)]
                code = sum((names[chosen] for chosen, _ in found[1:]), names[found[0][0]])
                columns = [part["vec_id"], part["label"], pa.array(code, pa.string()), pa.array(sum(d for _, d in found))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    types = dict(whole.dtypes)
    return whole.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, separated by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """The code of every usable row of ``vectors(vec_id, embedding, label)``.

    Returns vec_id, code, error, label_error (the error of all rows with that label, null being one) and
    codebooks_sha256. See ``quantised`` for rows that are left out and odd vectors; repeated rows each
    count. With fewer vectors than ``entries``, codebooks are that small. No vector gives no row.
    """
    whole, width = quantised(vectors, parts, scale)
    whole = written(whole, "whole-vectors")
    books = trained(whole, parts, width, entries, rounds)
    if not books.size:
        books = np.zeros((parts, 1, width), np.int64)
    coded = written(encoded(whole, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    rows = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
