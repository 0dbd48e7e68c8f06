"""Ranked terms per author: the flagship query and the per-period and all-time rankings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import post_tokens
from ..operators import results
from ..operators.ranking import top_k
from ..schemas import LIST_NAMES
from . import duck
from .inputs import clean

FLAGSHIP_K = 20
PERIODS_ONLY = replace(results.FULL, grains=("30", "90", "365"))
ALL_TIME_ONLY = replace(results.FULL, grains=(results.ALL,))


def token_rt_stats(posts: DataFrame) -> DataFrame:
    """Per author and token: retweets earned and uses, over posts with retweets > 0."""
    return (
        posts.where(F.col("retweet_count") > 0)
        .select("uid", "retweet_count", F.explode(post_tokens("tweet")).alias("term"))
        .groupBy("uid", "term")
        .agg(F.sum("retweet_count").alias("total"), F.count(F.lit(1)).alias("occurrences"))
    )


def top_words_by_rt_mean(spark: SparkSession, folder: str, k: int = FLAGSHIP_K) -> DataFrame:
    """For each author, the k tokens that earn the most retweets per use, over all time."""
    ranked = top_k(token_rt_stats(clean(spark, folder)), ["uid"], k)
    return ranked.select(
        "uid", F.col("rank").cast("int").alias("rank"), "term", "total", "occurrences", F.col("score").cast("bigint")
    )


TOP_WORDS_BY_RT_MEAN_SQL = f"""
WITH c AS ({duck.clean()}),
tok AS (SELECT uid, retweet_count AS w, unnest({duck.tokens(duck.strip_urls('tweet'))}) AS term
        FROM c WHERE retweet_count > 0),
agg AS (SELECT uid, term, CAST(sum(w) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS occurrences
        FROM tok GROUP BY uid, term),
r AS (SELECT *, total // occurrences AS score,
             row_number() OVER (PARTITION BY uid ORDER BY total // occurrences DESC, total DESC, term) AS rank
      FROM agg)
SELECT uid, CAST(rank AS INTEGER) AS rank, term, total, occurrences, score FROM r WHERE rank <= 20
"""


def _labelled(spark: SparkSession, folder: str):
    """Author buckets (checkpointed once) and 30-day term statistics of labelled posts."""
    from .stats import bucket_term_stats, checkpointed_buckets

    return checkpointed_buckets(spark, folder), bucket_term_stats(spark, folder)


def hashtag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Every author's hashtags, ranked by retweets per use."""
    posts = clean(spark, folder, extra=["entities"]).where("retweet_count > 0")
    uses = posts.select("uid", "retweet_count", F.explode("entities.hashtags.text").alias("hashtag")).where("hashtag <> ''")
    stats = uses.groupBy("uid", "hashtag").agg(F.sum("retweet_count").alias("total"), F.count("*").alias("occurrences"))
    order = Window.partitionBy("uid").orderBy(F.desc("score"), F.desc("total"), "hashtag")
    ranked = stats.withColumn("score", F.expr("total div occurrences")).withColumn("rank", F.row_number().over(order))
    return ranked.select("uid", "rank", "hashtag", "total", "occurrences", "score")


HASHTAG_ENGAGEMENT_SQL = f"""
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY total // occurrences DESC, total DESC, hashtag) AS INTEGER) AS rank,
       hashtag, total, occurrences, total // occurrences AS score
FROM (SELECT uid, hashtag, CAST(sum(retweet_count) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS occurrences
      FROM (SELECT uid, retweet_count, unnest(entities.hashtags).text AS hashtag FROM ({duck.clean()}) WHERE retweet_count > 0)
      WHERE hashtag <> '' GROUP BY uid, hashtag)
"""


def top_terms_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 terms by mean engagement in all four rankings, per author period at 30, 90 and 365 days."""
    buckets, stats = _labelled(spark, folder)
    ranked = results.long_ranked(buckets, stats, PERIODS_ONLY)
    return ranked.select(
        F.col("grain").cast("int").alias("grain"), "uid", "period_start", "metric", "kind",
        F.col("rank").cast("int").alias("rank"), "term", "total", "occurrences", F.col("score").cast("bigint"),
    )


def top_terms_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 terms by mean engagement in all four rankings, per author over all time."""
    buckets, stats = _labelled(spark, folder)
    ranked = results.long_ranked(buckets, stats, ALL_TIME_ONLY)
    return ranked.select(
        "uid", "metric", "kind", F.col("rank").cast("int").alias("rank"), "term", "total", "occurrences",
        F.col("score").cast("bigint"),
    )


def period_top_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author and period with the eight ranked lists, for the 30-, 90- and 365-day tables."""
    buckets, stats = _labelled(spark, folder)
    table = results.result_tables(buckets, stats, PERIODS_ONLY)
    return table.withColumn("grain", F.col("grain").cast("int"))


def all_time_top_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author with the eight ranked all-time lists."""
    buckets, stats = _labelled(spark, folder)
    table = results.result_tables(buckets, stats, ALL_TIME_ONLY)
    return table.drop("grain", "creation_date")


_RANK_ORDER = "total // occurrences DESC, total DESC, term"


def _grain_stats_sql(words: bool) -> str:
    from .stats import bucket_term_stats_sql, rollup_sql

    return f"""
SELECT 30 AS grain, uid, bucket_start AS period_start, metric, kind, term, total, occurrences
FROM ({bucket_term_stats_sql(words)})
UNION ALL SELECT 90, * FROM ({rollup_sql(90, words)})
UNION ALL SELECT 365, * FROM ({rollup_sql(365, words)})
"""


def top_terms_by_period_sql(words: bool = True) -> str:
    return f"""
SELECT CAST(grain AS INTEGER) AS grain, uid, period_start, metric, kind, CAST(rank AS INTEGER) AS rank, term,
       total, occurrences, total // occurrences AS score
FROM (SELECT *, row_number() OVER (PARTITION BY grain, uid, period_start, metric, kind ORDER BY {_RANK_ORDER}) AS rank
      FROM ({_grain_stats_sql(words)}))
WHERE rank <= 20
"""


TOP_TERMS_BY_PERIOD_SQL = top_terms_by_period_sql()


def _all_time_ranked_sql() -> str:
    from .stats import ROLLUP_ALL_TIME_SQL

    return f"""
SELECT uid, metric, kind, CAST(rank AS INTEGER) AS rank, term, total, occurrences, total // occurrences AS score
FROM (SELECT *, row_number() OVER (PARTITION BY uid, metric, kind ORDER BY {_RANK_ORDER}) AS rank
      FROM ({ROLLUP_ALL_TIME_SQL}))
WHERE rank <= 20
"""


TOP_TERMS_ALL_TIME_SQL = _all_time_ranked_sql()


def _list_sql(measure: str, metric: str, kind: str, field: str) -> str:
    col = "total" if measure == "total" else "occurrences"
    return (
        f"coalesce(list({{'{field}': term, 'count': {col}}} ORDER BY rank) "
        f"FILTER (WHERE metric = '{metric}' AND kind = '{kind}'), [])"
    )


def _lists_sql() -> str:
    from ..schemas import LIST_COLUMNS

    parts = []
    for column, metric, kind, measure in LIST_COLUMNS:
        field = "word" if kind == "word" else "entity"
        parts.append(f"{_list_sql(measure, metric, kind, field)} AS {column}")
    return ", ".join(parts)


def _names_sql() -> str:
    return f"""
SELECT uid, user_name FROM (
  SELECT uid, user_name, row_number() OVER (PARTITION BY uid ORDER BY creation_timestamp DESC,
         tid IS NOT NULL DESC, tid DESC, user_name DESC) AS rn FROM ({duck.clean()})) WHERE rn = 1
"""


def _period_rows_sql() -> str:
    from .stats import FIRST_BUCKET_SQL

    b = duck.base_bucket("creation_date")
    return f"""
SELECT DISTINCT g.grain, c.uid,
       CAST(c.b - CAST((((c.b - f.f) % g.grain) + g.grain) % g.grain AS INTEGER) AS DATE) AS period_start
FROM (SELECT uid, {b} AS b FROM ({duck.clean()})) c JOIN ({FIRST_BUCKET_SQL}) f USING (uid),
     (SELECT 30 AS grain UNION ALL SELECT 90 UNION ALL SELECT 365) g
"""


_COALESCED_LISTS = ", ".join(f"coalesce(l.{c}, []) AS {c}" for c in LIST_NAMES)

def period_top_table_sql(words: bool = True) -> str:
    return f"""
WITH r AS ({top_terms_by_period_sql(words)}),
l AS (SELECT grain, uid, period_start, {_lists_sql()} FROM r GROUP BY grain, uid, period_start),
p AS ({_period_rows_sql()})
SELECT CAST(p.grain AS INTEGER) AS grain, p.uid, n.user_name, p.period_start AS creation_date,
       {_COALESCED_LISTS}
FROM p JOIN ({_names_sql()}) n USING (uid) LEFT JOIN l USING (grain, uid, period_start)
"""


PERIOD_TOP_TABLE_SQL = period_top_table_sql()

ALL_TIME_TOP_TABLE_SQL = f"""
WITH r AS ({TOP_TERMS_ALL_TIME_SQL}),
l AS (SELECT uid, {_lists_sql()} FROM r GROUP BY uid)
SELECT n.uid, n.user_name,
       {_COALESCED_LISTS}
FROM ({_names_sql()}) n LEFT JOIN l USING (uid)
"""


def top_phrases_by_rt_mean(spark: SparkSession, folder: str, k: int = FLAGSHIP_K) -> DataFrame:
    """For each author, the k noun phrases of its own posts that earn the most retweets per use.

    The phrase form of the flagship query: phrases come from the job's own tagging of
    the raw text (closed-class lexicon and shape rules), ranked by the floored mean.
    """
    from ..operators import analysis as an
    from ..operators import stats as st
    from ..operators.tagger import closed_class_model
    from .inputs import table

    posts = clean(spark, folder).withColumn(an.DOC, an.text_key("tweet"))
    terms = an.doc_terms(an.distinct_texts(posts), closed_class_model(spark), table(spark, folder, "stop_words"), kinds=("entity",))
    stats = st.weighted_terms(posts, terms, an.DOC, ["uid"], ["rt"], ["entity"])
    ranked = top_k(stats, ["uid"], k)
    return ranked.select(
        "uid", F.col("rank").cast("int").alias("rank"), "term", "total", "occurrences", F.col("score").cast("bigint")
    )
