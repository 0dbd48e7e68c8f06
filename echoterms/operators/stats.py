"""Additive term statistics: per-post credit, 30-day buckets, merges and roll-ups.

A post counts for a metric only when that metric's count is above 0; each occurrence
of a term in a counting post adds the count to ``total`` and 1 to ``occurrences``.
Posts are first pre-aggregated per (text, author, bucket), so reposts and repeated
captures of the same text are weighed once, and only then joined with the text's
term counts. The statistics are additive and never truncated, so any split of the
input can be merged exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import base_bucket

METRICS = {"rt": "retweet_count", "fav": "favorite_count"}
STAT_KEY = ["uid", "bucket_start", "metric", "kind", "term"]


def with_bucket(posts: DataFrame) -> DataFrame:
    return posts.withColumn("bucket_start", base_bucket("creation_date"))


def metric_sums(posts: DataFrame, group_cols: list[str], metrics: list[str] | None = None) -> DataFrame:
    """Per group, in one row: each metric's summed counts and number of counting posts.

    The map-side partial aggregate collapses repeated texts before the shuffle.
    """
    aggs = []
    for m in metrics or METRICS:
        c = F.col(METRICS[m])
        aggs.append(F.sum(F.when(c > 0, c)).alias(f"{m}_total"))
        aggs.append(F.count(F.when(c > 0, F.lit(1))).alias(f"{m}_posts"))
    return posts.groupBy(*group_cols).agg(*aggs)


def metric_rows(sums: DataFrame, group_cols: list[str], metrics: list[str] | None = None) -> DataFrame:
    """``metric_sums`` with one row per metric that has counting posts."""
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"{m}_total").alias("w_total"), F.col(f"{m}_posts").alias("w_posts"))
            for m in metrics or METRICS
        ]
    )
    return (
        sums.select(*group_cols, F.explode(entries).alias("e"))
        .select(*group_cols, "e.metric", "e.w_total", "e.w_posts")
        .where(F.col("w_posts") > 0)
    )


def metric_weights(posts: DataFrame, group_cols: list[str], metrics: list[str] | None = None) -> DataFrame:
    """Per group and metric: summed counts and number of counting posts, one row per metric > 0."""
    return metric_rows(metric_sums(posts, group_cols, metrics), group_cols, metrics)


def weighted_terms(
    posts: DataFrame,
    doc_terms: DataFrame,
    doc: str,
    group_cols: list[str],
    metrics: list[str] | None = None,
    kinds: list[str] | None = None,
) -> DataFrame:
    """Term statistics per ``group_cols`` from posts and per-document term counts.

    ``posts`` holds ``doc``, the group columns and both counts; ``doc_terms`` holds
    ``doc, kind, term, n``. Returns ``group_cols, metric, kind, term, total, occurrences``.
    """
    weights = metric_weights(posts, [doc, *[c for c in group_cols if c != doc]], metrics)
    terms = doc_terms if kinds is None else doc_terms.where(F.col("kind").isin(kinds))
    joined = weights.join(terms, doc)
    return joined.groupBy(*group_cols, "metric", "kind", "term").agg(
        F.sum(F.col("n") * F.col("w_total")).alias("total"),
        F.sum(F.col("n") * F.col("w_posts")).alias("occurrences"),
    )


def token_sums(posts: DataFrame, tokens_col, group_cols: list[str], term: str = "term") -> DataFrame:
    """``metric_sums`` of terms produced in place by an array expression over each post.

    Used where terms come straight from the text (tokens, n-grams); no join is needed. Both metrics are
    summed in one row per term, so each term is shuffled once.
    """
    counting = posts.where(F.greatest(*METRICS.values()) > 0)
    # The outer form keeps the optimizer from computing the terms a second time to drop posts without any.
    terms = counting.select(*group_cols, *METRICS.values(), F.explode_outer(tokens_col).alias(term)).where(F.col(term).isNotNull())
    return metric_sums(terms, [*group_cols, term])


def term_rows(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Term statistics ``keys, metric, total, occurrences`` from sums per key, the last of which is the term."""
    return metric_rows(sums, keys).select(
        *keys[:-1], "metric", keys[-1], F.col("w_total").alias("total"), F.col("w_posts").alias("occurrences")
    )


def token_weighted(posts: DataFrame, tokens_col, group_cols: list[str], term: str = "term") -> DataFrame:
    """Statistics of terms in each post's array: ``group_cols, metric, <term>, total, occurrences``."""
    return term_rows(token_sums(posts, tokens_col, group_cols, term), [*group_cols, term])


def merge_sums(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Add two sets of ``metric_sums`` key by key; a missing side adds 0.

    A key is one row for both metrics, which halves what an aggregation has to hold.
    """
    return a.unionByName(b).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in a.columns if c not in keys])


def rollup_all_time(stats: DataFrame) -> DataFrame:
    return stats.groupBy("uid", "metric", "kind", "term").agg(
        F.sum("total").alias("total"), F.sum("occurrences").alias("occurrences")
    )
