"""Small helpers shared by the text operators: typed row maps, stored steps, folds, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from echoterms.session import written

#: Rows turned into Python objects at a time; bounds a task's memory whatever the Arrow batch holds.
ROWS_AT_ONCE = 256


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few hundred at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def map_rows(df: DataFrame, run: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, size: int = 4096) -> DataFrame:
    """Apply ``run`` to each partition's rows as tuples; it yields the tuples of ``schema``."""
    parsed = _parse_datatype_string(schema)
    assert isinstance(parsed, StructType)
    arrow = to_arrow_schema(parsed)
    return df.mapInArrow(lambda batches: batches_of(run(rows_of(batches)), arrow, size), parsed)


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of the edges (a, b), as rows (node, component).

    Distributed union-find by alternating stars: each round links every node's larger
    neighbours to its smallest neighbour, then every node and its smaller neighbours to
    the smallest of them. It ends when a round changes nothing; each node then points
    straight at the smallest node of its component. Every round is stored, so a lost
    executor costs one round. Self-links and repeated edges are harmless; no edges give
    no rows.
    """
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).alias("e")
    now = written(edges.where("a <> b").select(pair).select("e.*").distinct(), f"{name}-edges")
    seen = _state(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        now = written(small.where("a <> b").distinct(), f"{name}-round")
        after = _state(now)
        if after == seen:
            break
        seen = after
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("mark")).first()
    return int(row["n"]), int(row["mark"] or 0)


def fold(doc_id: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
