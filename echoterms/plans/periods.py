"""Queries on buckets, periods and author names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import base_bucket
from ..operators import periods as pr
from . import duck
from .inputs import clean


def assign_base_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct post date with its 30-day bucket from the global anchor."""
    dates = clean(spark, folder).select("creation_date").distinct()
    return dates.select("creation_date", base_bucket("creation_date").alias("bucket_start"))


ASSIGN_BASE_BUCKET_SQL = f"""
SELECT creation_date, {duck.base_bucket('creation_date')} AS bucket_start
FROM (SELECT DISTINCT creation_date FROM ({duck.clean()}))
"""


def user_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author and 30-day bucket with a clean post, with the latest post."""
    return pr.user_buckets(clean(spark, folder))


_LATEST_ORDER = "creation_timestamp DESC, tid IS NOT NULL DESC, tid DESC, user_name DESC"

USER_BUCKETS_SQL = f"""
WITH c AS (SELECT *, {duck.base_bucket('creation_date')} AS bucket_start FROM ({duck.clean()})),
r AS (SELECT *, row_number() OVER (PARTITION BY uid, bucket_start ORDER BY {_LATEST_ORDER}) AS rn,
             count(*) OVER (PARTITION BY uid, bucket_start) AS posts FROM c)
SELECT uid, bucket_start, CAST(posts AS BIGINT) AS posts, creation_timestamp AS last_timestamp, tid AS last_tid, user_name
FROM r WHERE rn = 1
"""


def user_first_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's earliest 30-day bucket, number of buckets and of clean rows."""
    return pr.user_first_bucket(pr.user_buckets(clean(spark, folder)))


USER_FIRST_BUCKET_SQL = f"""
SELECT uid, min(bucket_start) AS first_bucket, CAST(count(DISTINCT bucket_start) AS BIGINT) AS buckets,
       CAST(count(*) AS BIGINT) AS posts
FROM (SELECT uid, {duck.base_bucket('creation_date')} AS bucket_start FROM ({duck.clean()}))
GROUP BY uid
"""


def first_post_anchor_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """30-day buckets counted from each author's own first post date."""
    return pr.first_post_anchor_buckets(clean(spark, folder))


FIRST_POST_ANCHOR_BUCKETS_SQL = f"""
WITH d AS (SELECT DISTINCT uid, creation_date FROM ({duck.clean()})),
f AS (SELECT uid, min(creation_date) AS first_date FROM d GROUP BY uid)
SELECT d.uid, d.creation_date, f.first_date,
       CAST(d.creation_date - CAST((((d.creation_date - f.first_date) % 30) + 30) % 30 AS INTEGER) AS DATE) AS bucket_start
FROM d JOIN f USING (uid)
"""


def resolve_user_name(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per author: the name on its latest clean post."""
    return pr.resolve_user_name(clean(spark, folder))


RESOLVE_USER_NAME_SQL = f"""
WITH c AS ({duck.clean()}),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_LATEST_ORDER}) AS rn,
             count(DISTINCT user_name) OVER (PARTITION BY uid) AS names FROM c)
SELECT uid, user_name, creation_timestamp AS last_timestamp, CAST(names AS BIGINT) AS names FROM r WHERE rn = 1
"""
