"""Readers for raw post captures: Parquet tables, JSON-lines folders, archives and text dumps."""

from __future__ import annotations

import bz2
import codecs
import io
import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import RAW_POST, RAW_POST_JSON

#: Compressed bytes up to which a bzip2 file of an archive is read in one piece.
WHOLE_FILE = 1 << 20


def table_path(folder: str, name: str) -> str:
    """Path of one input table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet input table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_posts(spark: SparkSession, path: str) -> DataFrame:
    """Raw posts from Parquet with the declared nested schema; no inference.

    The declared schema lets the scan prune nested fields the query does not use.
    """
    return spark.read.schema(RAW_POST).parquet(path)


def read_posts_json(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Raw posts from JSON lines. Broken lines give all-null rows (PERMISSIVE mode)."""
    reader = spark.read if infer else spark.read.schema(RAW_POST_JSON)
    return reader.option("mode", "PERMISSIVE").json(path)


def _bzip2_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of compressed files ``(path, content)``, split where Spark's text reader splits them."""

    def lines(path: str, content: bytes) -> Iterator[tuple[str, bytes]]:
        with bz2.open(io.BytesIO(content)) as file:
            for i, line in enumerate(file):
                for part in (line if i else line.removeprefix(codecs.BOM_UTF8)).splitlines():
                    yield path, part

    for batch in batches:
        files = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        for rows in batched((row for file in files for row in lines(*file)), 1024):
            paths, found = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(found, pa.binary())], ["path", "line"])


def read_archive(spark: SparkSession, root: str, suffix: str = ".json.bz2") -> DataFrame:
    """Post lines of a nested tree of compressed JSON-lines files, read in place.

    Nested folders are walked recursively and only files ending in ``suffix`` are read;
    the extension tells how they are compressed. Each row keeps ``source_path``, the file's path
    relative to ``root``, and ``line``, the raw text. bzip2 files of up to ``WHOLE_FILE`` bytes are
    unpacked in one piece, since the text reader takes milliseconds to open each; larger ones are
    split across tasks.
    """
    tree = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
    path, size = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size")
    if suffix.endswith(".bz2"):
        files = tree.format("binaryFile").load(root)
        # Spark reckons with an open file as with megabytes, so by itself it would start a task for every few dozen.
        tasks = max(4 * spark.sparkContext.defaultParallelism, files.rdd.getNumPartitions() // 32)
        lines = files.where(size <= WHOLE_FILE).select(path, "content").coalesce(tasks).mapInArrow(_bzip2_lines, "path string, line binary")
        lines = lines.select("path", F.col("line").cast("string").alias("line"))
        if not files.where(size > WHOLE_FILE).select(path).isEmpty():
            lines = lines.unionByName(tree.text(root).where(size > WHOLE_FILE).select(path, F.col("value").alias("line")))
    else:
        lines = tree.text(root).select(path, F.col("value").alias("line"))
    base = root.split(":", 1)[-1] if root.startswith("file:") else root
    prefix = "^.*?\\Q" + base.rstrip("/") + "\\E/"
    return lines.select("line", F.regexp_replace("path", prefix, "").alias("source_path"))


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """A dump as text lines, one row per line, with its source file."""
    return spark.read.text(path).withColumn("file_path", F.col("_metadata.file_path"))
