"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import map_rows, written

#: Two primes under 2**31: products of two residues fit a signed 64-bit integer.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003_391, 777_767_777)
#: Characters of a chunk. Its bytes times a residue must sum to less than 2**63.
CHUNK = 65_536


def _powers(n: int) -> list[np.ndarray]:
    """BASES[i] ** (0..n-1) modulo MODULI[i], made by doubling."""
    out = []
    for base, modulus in zip(BASES, MODULI, strict=True):
        row = np.ones(1, np.int64)
        while len(row) < n:
            row = np.concatenate([row, row * pow(base, len(row), modulus) % modulus])
        out.append(row[:n])
    return out


POWERS = _powers(4 * CHUNK + 1)


def chunk_hash(chunk: bytes) -> tuple[int, int, int, int]:
    """Both polynomial hashes of a chunk, and both shifts: the bases to the power of its length."""
    data = np.frombuffer(chunk, np.uint8)[::-1].astype(np.int64) + 1
    hashes = [int(data @ p[: len(data)]) % m for p, m in zip(POWERS, MODULI, strict=True)]
    return (*hashes, *(int(p[len(data)]) for p in POWERS))


def combine(left: tuple[int, int, int, int], right: tuple[int, int, int, int]) -> tuple[int, int, int, int]:
    """The hash of two texts joined, from their hashes: the left one is shifted by the right one's length."""
    hashes = [(left[i] * right[i + 2] + right[i]) % m for i, m in enumerate(MODULI)]
    return (*hashes, *(left[i + 2] * right[i + 2] % m for i, m in enumerate(MODULI)))


def _chunks(text: Column) -> Column:
    """A text cut into numbered chunks in one pass, which needs a possessive pattern; an empty text has one empty chunk."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}+"), F.lit(0))
    return F.posexplode(F.when(F.length(text) > CHUNK, cut).otherwise(F.array(text))).alias("part", "chunk")


def _combined(parts: Column) -> Column:
    """The chunks' hashes, in order, combined by the rule of ``combine``."""

    def step(held: Column, x: Column) -> Column:
        return F.struct(*((held[f"h{i}"] * x[f"s{i}"] + x[f"h{i}"]).__mod__(F.lit(m)).alias(f"h{i}") for i, m in enumerate(MODULI)))

    zero = F.struct(F.lit(0).cast("long").alias("h0"), F.lit(0).cast("long").alias("h1"))
    return F.aggregate(F.array_sort(parts), zero, step)


def normalised(text: Column) -> Column:
    """A text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, text_sha256, n_bytes, h0, h1) of every row of ``docs(doc_id, text)``.

    Chunks are hashed as rows of their own and combined by arithmetic, so no step holds a huge
    document's hash state in one pass over it.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for row_id, doc_id, n_chars, sha, part, chunk in rows:
            h0, h1, s0, s1 = chunk_hash(chunk)
            yield row_id, doc_id, n_chars, sha, len(chunk), (part, h0, h1, s0, s1)

    text = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), normalised(F.col("text")).alias("text"))
    row = text.select("row_id", "doc_id", "n_chars", F.sha2("text", 256).alias("text_sha256"), _chunks(F.col("text")))
    schema = "row_id long, doc_id long, n_chars long, text_sha256 string, n_bytes long, piece struct<part:int,h0:long,h1:long,s0:long,s1:long>"
    hashed = map_rows(row.withColumn("chunk", F.col("chunk").cast("binary")), run, schema)
    parts = hashed.groupBy("row_id", "doc_id", "n_chars", "text_sha256").agg(F.sum("n_bytes").alias("n_bytes"), F.collect_list("piece").alias("parts"))
    return parts.withColumn("h", _combined(F.col("parts"))).select("doc_id", "n_chars", "text_sha256", "n_bytes", "h.h0", "h.h1")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs(doc_id, text)``.

    Texts are equal if identical without ASCII white space; null counts as empty. Of equal texts the
    one with the most characters, then the smallest doc_id, stays. Rows whose fingerprints are equal
    are compared chunk by chunk: the least and the greatest chunk at each place must be the same,
    which needs no pairs. Where they are not, the fingerprint is split by the texts' SHA-256. A row
    without doc_id takes part and never stays while its group has one with an id.
    """
    mark = ["n_bytes", "h0", "h1"]
    marked = written(fingerprints(docs), "exact")
    shared = marked.groupBy(*mark).agg(F.count("*").alias("rows")).where("rows > 1")
    suspects = marked.where("doc_id is not null").join(shared, mark, "left_semi").select("doc_id", *mark)
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text")).join(suspects, "doc_id")
    places = texts.select(*mark, _chunks(F.col("text"))).groupBy(*mark, "part")
    unequal = places.agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low <> high")
    unequal = unequal.select(*mark, F.lit(True).alias("unequal")).distinct()
    classed = marked.join(unequal, mark, "left").withColumn("variant", F.when(F.col("unequal"), F.col("text_sha256")).otherwise(""))
    group = [*mark, "variant"]
    best = F.max(F.struct(F.col("doc_id").isNotNull(), "n_chars", (-F.col("doc_id")).alias("low"))).alias("best")
    kept = classed.groupBy(*group).agg(best, F.count("*").alias("group_size"))
    kept = kept.select(*group, (-F.col("best.low")).alias("keep_id"), "group_size")
    out = classed.join(kept, group)
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
