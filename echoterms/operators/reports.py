"""Reports over stored results, answered for every author (or request) at once.

Form values are never spliced into query text: batch reports join the requests as
data, and the single-author report binds its values as SQL parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import month_label

TOP_PHRASES = 5
SERIES_MIN_ENTRIES = 2


def pooled_phrases(stored: DataFrame) -> DataFrame:
    """Every ``rt_entity_list`` entry of every named row: ``user_name, uid, pos, phrase, total``."""
    return stored.where(F.col("user_name").isNotNull()).select(
        "user_name", "uid", F.posexplode(F.coalesce("rt_entity_list", F.array())).alias("pos", "e")
    ).select("user_name", "uid", "pos", F.col("e.entity").alias("phrase"), F.col("e.count").alias("total"))


def top_phrases_by_name(stored: DataFrame, n: int = TOP_PHRASES, order: str = "total") -> DataFrame:
    """Per name, the first n entries pooled over all rows with that name.

    ``order='total'`` ranks by total (highest first, then uid, then list position);
    ``order='stored'`` keeps the stored list order, row by row in uid order. Equal phrases
    of different rows stay separate entries.
    """
    keys = [F.asc("uid"), F.asc("pos")]
    w = Window.partitionBy("user_name").orderBy(*([F.desc("total")] if order == "total" else []), *keys)
    ranked = pooled_phrases(stored).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("user_name", F.col("rank").cast("int").alias("rank"), "uid", "phrase", "total")


def bucket_leaders(month_rows: DataFrame, min_entries: int = SERIES_MIN_ENTRIES) -> DataFrame:
    """The leading retweet phrase of every 30-day row whose list has at least ``min_entries``."""
    lead = F.get(F.col("rt_entity_list"), 0)
    return month_rows.where(F.size("rt_entity_list") >= min_entries).select(
        "uid",
        "user_name",
        "creation_date",
        month_label("creation_date").alias("month_label"),
        lead["entity"].alias("phrase"),
        lead["count"].alias("total"),
    )


def period_leaders(
    month_rows: DataFrame, since: dt.date, min_entries: int = SERIES_MIN_ENTRIES, newest_first: bool = True
) -> DataFrame:
    """Per name: leading phrases of buckets starting strictly after ``since``, newest first.

    ``newest_first=False`` lists the buckets oldest first instead.
    """
    rows = bucket_leaders(month_rows.where(F.col("creation_date") > F.lit(since)), min_entries)
    by_date = F.desc("creation_date") if newest_first else F.asc("creation_date")
    w = Window.partitionBy("user_name").orderBy(by_date, F.asc("uid"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "user_name", "rank", "uid", "creation_date", "month_label", "phrase", "total"
    )


def rows_for_names(stored: DataFrame, names: DataFrame) -> DataFrame:
    """Stored rows whose name is exactly one of ``names.user_name``."""
    wanted = names.select("user_name").where(F.col("user_name").isNotNull()).distinct()
    return stored.join(wanted, "user_name", "left_semi")


def id_counts(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows per id, null ids forming one group."""
    return df.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("count_id"))


def first_ids(counts: DataFrame, n: int = 10) -> DataFrame:
    """The n rows with the smallest id, null first, ranked 1 to n.

    The limit runs as a distributed top-n; only n rows reach the ranking step.
    """
    head = counts.orderBy(F.asc_nulls_first("id")).limit(n)
    w = Window.orderBy(F.asc_nulls_first("id"))
    return head.select(F.row_number().over(w).cast("int").alias("rank"), "id", "count_id")


def report_for_author(spark: SparkSession, month_view: str, user_name: str, since: dt.date) -> DataFrame:
    """One author's leading phrase per bucket, newest first, with form values bound as parameters."""
    return spark.sql(
        f"""
        SELECT date_format(creation_date, 'yyyy-MM') AS month_label,
               get(rt_entity_list, 0).entity AS phrase, get(rt_entity_list, 0).count AS total
        FROM {month_view}
        WHERE user_name = :name AND creation_date > :since AND size(rt_entity_list) >= :min_entries
        ORDER BY creation_date DESC, uid
        """,
        args={"name": user_name, "since": since, "min_entries": SERIES_MIN_ENTRIES},
    )
