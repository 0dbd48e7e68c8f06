"""Authors' buckets and periods, and the display name of each author.

Every author bucket in which the author posted is kept, even when no term scores
there, because such a bucket can be the author's first and so anchor its 90- and
365-day periods. The latest row of a group is chosen by one ``max`` over a struct
(timestamp, has-id flag, id, name), which is order- and partition-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import base_bucket, fixed_day_bucket


def _latest() -> Column:
    return F.max(
        F.struct(
            F.col("creation_timestamp").alias("ts"),
            F.col("tid").isNotNull().alias("has_tid"),
            F.col("tid").alias("tid"),
            F.col("user_name").alias("name"),
        )
    )


def user_buckets(clean: DataFrame) -> DataFrame:
    """One row per (uid, bucket_start) with a clean post: posts, latest time, its id and name."""
    return (
        clean.withColumn("bucket_start", base_bucket("creation_date"))
        .groupBy("uid", "bucket_start")
        .agg(F.count(F.lit(1)).alias("posts"), _latest().alias("latest"))
        .select(
            "uid",
            "bucket_start",
            "posts",
            F.col("latest.ts").alias("last_timestamp"),
            F.col("latest.tid").alias("last_tid"),
            F.col("latest.name").alias("user_name"),
        )
    )


def user_first_bucket(buckets: DataFrame) -> DataFrame:
    """Per author: the earliest bucket, the number of buckets and of clean rows."""
    return buckets.groupBy("uid").agg(
        F.min("bucket_start").alias("first_bucket"),
        F.count(F.lit(1)).alias("buckets"),
        F.sum("posts").alias("posts"),
    )


def resolve_user_name(clean: DataFrame) -> DataFrame:
    """One display name per author: the name on its latest clean row."""
    return clean.groupBy("uid").agg(_latest().alias("latest"), F.count_distinct("user_name").alias("names")).select(
        "uid", F.col("latest.name").alias("user_name"), F.col("latest.ts").alias("last_timestamp"), "names"
    )


def names_from_buckets(buckets: DataFrame) -> DataFrame:
    """Display names from ``user_buckets``: the name of the latest bucket's latest row."""
    latest = F.max(
        F.struct(
            F.col("last_timestamp").alias("ts"),
            F.col("last_tid").isNotNull().alias("has_tid"),
            F.col("last_tid").alias("tid"),
            F.col("user_name").alias("name"),
        )
    )
    return buckets.groupBy("uid").agg(latest.alias("l")).select("uid", F.col("l.name").alias("user_name"))


def first_post_anchor_buckets(clean: DataFrame, days: int = 30) -> DataFrame:
    """30-day buckets counted from each author's own first post date."""
    dates = clean.select("uid", "creation_date").distinct()
    first = dates.groupBy("uid").agg(F.min("creation_date").alias("first_date"))
    return dates.join(first, "uid").select(
        "uid", "creation_date", "first_date", fixed_day_bucket("creation_date", F.col("first_date"), days).alias("bucket_start")
    )
