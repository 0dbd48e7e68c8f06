"""From 30-day term statistics to ranked result tables at every grain.

All grains come out of one join and one aggregation: each 30-day row is mapped to its
30-, 90- and 365-day period and to 'all', then summed per grain. Ranking then keeps the
top k per (grain, author, period, metric, kind), and the long ranked rows are pivoted
into the eight-list tables. Periods come from ``user_buckets``, so a period in which an
author posted but nothing scored still gets a row, with empty lists.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import fixed_day_bucket
from ..schemas import LIST_NAMES
from .periods import names_from_buckets
from .ranking import fill_empty_lists, pivot_lists, top_k

ALL = "all"
#: One period of an author. The author comes first: rows are sorted by these columns, and few authors are alike.
PERIOD_KEY = ["uid", "period_start", "grain"]
# Stand-in period key of the all-time rows, so that joins on the period stay equi-joins.
ALL_TIME_KEY = dt.date(1, 1, 1)
TABLE_NAMES = {"30": "user_top_month_list", "90": "user_top_quarter_list", "365": "user_top_year_list", ALL: "user_top_list"}


@dataclass(frozen=True)
class RankingConfig:
    """What a batch ranks and how many terms it keeps."""

    k: int = 20
    metrics: tuple[str, ...] = ("rt", "fav")
    kinds: tuple[str, ...] = ("word", "entity")
    grains: tuple[str, ...] = ("30", "90", "365", ALL)


FULL = RankingConfig()
LEAN = RankingConfig(k=8, metrics=("rt",), kinds=("entity",))


def bucket_periods(user_buckets: DataFrame, grains: tuple[str, ...]) -> DataFrame:
    """Every author bucket with the (grain, period_start) pairs it belongs to.

    Grains are '30' (the bucket itself), other day counts (periods from the author's
    first bucket) and 'all'.
    """
    first = user_buckets.groupBy("uid").agg(F.min("bucket_start").alias("first_bucket"))
    entries = []
    for g in grains:
        if g == "30":
            start = F.col("bucket_start")
        elif g == ALL:
            start = F.lit(ALL_TIME_KEY.isoformat()).cast("date")
        else:
            start = fixed_day_bucket("bucket_start", F.col("first_bucket"), int(g))
        entries.append(F.struct(F.lit(g).alias("grain"), start.alias("period_start")))
    return (
        user_buckets.select("uid", "bucket_start")
        .join(first, "uid")
        .select("uid", "bucket_start", F.explode(F.array(*entries)).alias("p"))
        .select("uid", "bucket_start", "p.grain", "p.period_start")
    )


def grain_stats(stats: DataFrame, periods: DataFrame) -> DataFrame:
    """Statistics per (grain, uid, period_start, metric, kind, term) for every grain at once.

    ``stats`` may have several rows per key, which add up; what they take out again leaves no row. Rows are
    dealt by author and term before they are multiplied by the grains, so each is shuffled once, not per grain.
    """
    per_bucket = periods.groupBy("uid", "bucket_start").agg(F.collect_list(F.struct("grain", "period_start")).alias("p"))
    dealt = stats.join(per_bucket, ["uid", "bucket_start"]).repartition("uid", "metric", "kind", "term")
    return (
        dealt.select("uid", "metric", "kind", "term", "total", "occurrences", F.inline("p"))
        .groupBy("grain", "uid", "period_start", "metric", "kind", "term")
        .agg(F.sum("total").alias("total"), F.sum("occurrences").alias("occurrences"))
        .where("occurrences > 0")
    )


def ranked_terms(stats: DataFrame, periods: DataFrame, config: RankingConfig) -> DataFrame:
    """Top k terms of every grain, author, period, metric and kind.

    Metric and kind only divide the terms where there are several, so that a single ranking is already dealt by
    period when its lists are collected.
    """
    filtered = stats.where(F.col("metric").isin(list(config.metrics)) & F.col("kind").isin(list(config.kinds)))
    divided = [name for name, values in (("metric", config.metrics), ("kind", config.kinds)) if len(values) > 1]
    return top_k(grain_stats(filtered, periods), [*PERIOD_KEY, *divided], config.k)


def result_tables(user_buckets: DataFrame, stats: DataFrame, config: RankingConfig = FULL) -> DataFrame:
    """The union of the four eight-list tables: ``grain, uid, user_name, creation_date, lists``.

    ``creation_date`` is the period start, null for the all-time rows.
    """
    periods = bucket_periods(user_buckets, config.grains)
    ranked = ranked_terms(stats, periods, config)
    rows = periods.select(*PERIOD_KEY).distinct()
    names = names_from_buckets(user_buckets)
    lists = pivot_lists(ranked, PERIOD_KEY, config.metrics, config.kinds)
    table = fill_empty_lists(rows.join(lists, PERIOD_KEY, "left")).join(names, "uid")
    creation = F.when(F.col("grain") != ALL, F.col("period_start")).alias("creation_date")
    return table.select("grain", "uid", "user_name", creation, *LIST_NAMES)


def long_ranked(user_buckets: DataFrame, stats: DataFrame, config: RankingConfig) -> DataFrame:
    """Ranked long rows of every grain: ``grain, uid, period_start, metric, kind, rank, term, ...``."""
    periods = bucket_periods(user_buckets, config.grains)
    return ranked_terms(stats, periods, config)
