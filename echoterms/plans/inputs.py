"""Input loading shared by the queries: every query takes the folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.clean import clean_posts
from ..session import work_folder
from ..sources import tables as tb
from ..sources.posts import read_raw_posts, read_table, table_path

DUMP = "tweet_dump"
BATCH = "tweet_batch"


def raw_posts(spark: SparkSession, folder: str, name: str = DUMP) -> DataFrame:
    return read_raw_posts(spark, table_path(folder, name))


def clean(spark: SparkSession, folder: str, name: str = DUMP, extra: list[str] | None = None) -> DataFrame:
    return clean_posts(raw_posts(spark, folder, name), extra)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as the table ``name`` in a fresh result folder, and read back from it."""
    root = work_folder(df.sparkSession, name)
    tb.commit(df.sparkSession, df, root, name)
    return tb.read_current(df.sparkSession, root, name, df.schema)
