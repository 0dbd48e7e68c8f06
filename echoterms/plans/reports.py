"""Report queries: top phrases, period leaders, name lookups, id counts and request serving."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import valid_iso_date
from ..operators import reports as rp
from ..operators import results
from .inputs import raw_posts, table
from .stats import bucket_phrase_stats, checkpointed_buckets

LEADERS_SINCE = dt.date(2018, 1, 1)
RETWEET_PHRASES = replace(results.FULL, grains=("30",), metrics=("rt",), kinds=("entity",))


def month_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 30-day result rows of labelled posts with the retweet phrases alone, which is all that reports read."""
    buckets = checkpointed_buckets(spark, folder)
    return results.result_tables(buckets, bucket_phrase_stats(spark, folder), RETWEET_PHRASES).drop("grain")


def report_top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored name: the five phrases with the highest retweet totals."""
    return rp.top_phrases_by_name(table(spark, folder, "stored_top_lists"))


REPORT_TOP_PHRASES_SQL = """
SELECT user_name, CAST(rank AS INTEGER) AS rank, uid, phrase, total FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY total DESC, uid, pos) AS rank FROM (
    SELECT user_name, uid, generate_subscripts(l, 1) AS pos, unnest(l).entity AS phrase, unnest(l).count AS total
    FROM (SELECT user_name, uid, coalesce(rt_entity_list, []) AS l FROM stored_top_lists WHERE user_name IS NOT NULL)))
WHERE rank <= 5
"""


def report_period_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """For every author name: the leading retweet phrase of each bucket after 2018-01-01."""
    return rp.period_leaders(month_table(spark, folder), LEADERS_SINCE)


def _month_rows_sql() -> str:
    """30-day rows with their phrase lists; keyword lists are not needed by the reports."""
    from .rankings import period_top_table_sql

    return f"SELECT * FROM ({period_top_table_sql(words=False)}) WHERE grain = 30"


REPORT_PERIOD_LEADERS_SQL = f"""
SELECT user_name, CAST(row_number() OVER (PARTITION BY user_name ORDER BY creation_date DESC, uid) AS INTEGER) AS rank,
       uid, creation_date, strftime(creation_date, '%Y-%m') AS month_label,
       rt_entity_list[1].entity AS phrase, rt_entity_list[1].count AS total
FROM ({_month_rows_sql()})
WHERE creation_date > DATE '2018-01-01' AND len(rt_entity_list) >= 2
"""


def user_top_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stored all-time phrase lists of every name typed into a report request."""
    stored = table(spark, folder, "stored_top_lists").select("user_name", "uid", "rt_entity_list")
    return rp.rows_for_names(stored, table(spark, folder, "report_requests"))


USER_TOP_VIEW_SQL = """
SELECT user_name, uid, rt_entity_list FROM stored_top_lists
WHERE user_name IN (SELECT user_name FROM report_requests WHERE user_name IS NOT NULL)
"""


def count_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per post id in the raw dump; null ids form one group."""
    return rp.id_counts(raw_posts(spark, folder))


COUNT_BY_ID_SQL = "SELECT id, CAST(count(*) AS BIGINT) AS count_id FROM tweet_dump GROUP BY id"


def sample_id_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten id counts with the smallest ids, null first."""
    return rp.first_ids(count_by_id(spark, folder))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten ids that occur more than once, smallest first, null first."""
    return rp.first_ids(count_by_id(spark, folder).where(F.col("count_id") > 1))


def id_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sample rows followed by the repeated-id rows, duplicates kept."""
    sample = sample_id_counts(spark, folder).select(F.lit("sample").alias("section"), "*")
    dups = duplicate_ids(spark, folder).select(F.lit("duplicates").alias("section"), "*")
    return sample.unionByName(dups)


def _first_ids_sql(where: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST) AS INTEGER) AS rank, id, count_id
FROM ({COUNT_BY_ID_SQL}) {where} ORDER BY id NULLS FIRST LIMIT 10
"""


SAMPLE_ID_COUNTS_SQL = _first_ids_sql("")
DUPLICATE_IDS_SQL = _first_ids_sql("WHERE count_id > 1")
ID_COUNT_REPORT_SQL = f"""
SELECT 'sample' AS section, * FROM ({SAMPLE_ID_COUNTS_SQL})
UNION ALL SELECT 'duplicates', * FROM ({DUPLICATE_IDS_SQL})
"""


def serve_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every report request: top five phrases, and the leading phrase per bucket after a date."""
    requests = table(spark, folder, "report_requests").dropDuplicates(["request_id"])
    named = requests.where(F.col("user_name").isNotNull() & (F.col("user_name") != ""))
    top = (
        named.select("request_id", "user_name")
        .join(rp.top_phrases_by_name(table(spark, folder, "stored_top_lists")), "user_name")
        .select(
            "request_id", F.lit("top").alias("section"), "rank",
            F.lit(None).cast("string").alias("month_label"), "phrase", "total",
        )
    )
    asked = named.select("request_id", "user_name", valid_iso_date("since_date").alias("since")).where(
        F.col("since").isNotNull()
    )
    leaders = rp.bucket_leaders(month_table(spark, folder))
    matched = asked.join(leaders, "user_name").where(F.col("creation_date") > F.col("since"))
    w = Window.partitionBy("request_id").orderBy(F.desc("creation_date"), F.asc("uid"))
    series = matched.select(
        "request_id", F.lit("series").alias("section"), F.row_number().over(w).cast("int").alias("rank"),
        "month_label", "phrase", "total",
    )
    return top.unionByName(series)


def _serve_sql() -> str:
    return f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM report_requests
             WHERE user_name IS NOT NULL AND user_name <> ''),
top AS ({REPORT_TOP_PHRASES_SQL}),
m AS ({_month_rows_sql()}),
asked AS (SELECT request_id, user_name, try_strptime(since_date, '%Y-%m-%d')::DATE AS since FROM req
          WHERE regexp_full_match(since_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}'))
SELECT r.request_id, 'top' AS section, t.rank, CAST(NULL AS VARCHAR) AS month_label, t.phrase, t.total
FROM req r JOIN top t USING (user_name)
UNION ALL
SELECT a.request_id, 'series',
       CAST(row_number() OVER (PARTITION BY a.request_id ORDER BY m.creation_date DESC, m.uid) AS INTEGER),
       strftime(m.creation_date, '%Y-%m'), m.rt_entity_list[1].entity, m.rt_entity_list[1].count
FROM asked a JOIN m USING (user_name)
WHERE a.since IS NOT NULL AND m.creation_date > a.since AND len(m.rt_entity_list) >= 2
"""


SERVE_REPORT_REQUESTS_SQL = _serve_sql()
