"""Top-k ranking of term statistics and the typed eight-list result rows.

Ranking uses the floored mean, ``total div occurrences``; ties go to the larger total,
then to the smaller term in binary order, so results never depend on input order.
The ``row_number() <= k`` filter is planned as a window group limit, which keeps only
k rows per group on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LIST_COLUMNS, LIST_NAMES, list_type_for

METRICS, KINDS = ("rt", "fav"), ("word", "entity")


def score(total: str = "total", occurrences: str = "occurrences"):
    return F.expr(f"{total} div {occurrences}")


def top_k(stats: DataFrame, group_cols: list[str], k: int, term: str = "term") -> DataFrame:
    """The k best terms of every group, with ``rank`` from 1 and ``score``."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc("score"), F.desc("total"), F.asc(term))
    return (
        stats.withColumn("score", score())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )


def _entry_maker(field: str, measure: str):
    return lambda e: F.struct(e["term"].alias(field), e[measure].alias("count"))


def _empty(column: str):
    return F.array().cast(list_type_for(column))


def pivot_lists(ranked: DataFrame, key_cols: list[str], metrics: Iterable[str] = METRICS, kinds: Iterable[str] = KINDS) -> DataFrame:
    """One row per key with the eight ranked lists, from ranked long rows.

    ``ranked`` holds ``key_cols, metric, kind, rank, term, total, occurrences`` already
    cut to k, so every collected list is bounded by k. Each ranking is collected once for its two
    lists. Lists of other ``metrics`` and ``kinds`` are null; callers fill them after joining with
    the periods that must appear.
    """
    entry = F.struct("rank", "term", "total", "occurrences")
    rankings = [(metric, kind) for metric in metrics for kind in kinds]
    hits = {r: F.when((F.col("metric") == r[0]) & (F.col("kind") == r[1]), entry) for r in rankings}
    aggs = [F.array_sort(F.collect_list(hit)).alias("_".join(r)) for r, hit in hits.items()]
    lists = []
    for column, metric, kind, measure in LIST_COLUMNS:
        ranking = F.transform(f"{metric}_{kind}", _entry_maker(kind, measure)) if (metric, kind) in hits else F.lit(None)
        lists.append(ranking.cast(list_type_for(column)).alias(column))
    return ranked.groupBy(*key_cols).agg(*aggs).select(*key_cols, *lists)


def fill_empty_lists(df: DataFrame) -> DataFrame:
    """Replace null lists by empty arrays."""
    return df.select(
        *[F.coalesce(F.col(c), _empty(c)).alias(c) if c in LIST_NAMES else F.col(c) for c in df.columns]
    )


def list_table(periods: DataFrame, ranked: DataFrame, key_cols: list[str]) -> DataFrame:
    """The eight-list rows of every period in ``periods``, empty lists where nothing scored."""
    lists = pivot_lists(ranked, key_cols)
    return fill_empty_lists(periods.join(lists, key_cols, "left"))
