"""Operations on the eight-list all-time rows: merging stored lists with new ones.

Lists are turned into long rows ``(uid, list, term, count)``, added per term with a
grouped sum, and collected back per author in count order. A list is never cut here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LIST_NAMES, list_type_for


def _field(column: str) -> str:
    return "word" if "_word_" in column else "entity"


def long_entries(rows: DataFrame) -> DataFrame:
    """Every entry of every list: ``uid, list, term, count``; null lists count as empty."""
    lists = [
        F.struct(F.lit(c).alias("list"), F.transform(c, _entry_reader(_field(c))).alias("entries")) for c in LIST_NAMES
    ]
    one = rows.select("uid", F.explode(F.array(*lists)).alias("l")).select("uid", "l.list", F.explode("l.entries").alias("e"))
    return one.select("uid", "list", "e.term", "e.count")


def _entry_reader(field: str):
    return lambda e: F.struct(e[field].alias("term"), e["count"].alias("count"))


def _sorter(field: str):
    return lambda e: F.struct(e["term"].alias(field), e["count"].alias("count"))


def collect_lists(entries: DataFrame) -> DataFrame:
    """Per uid, the eight lists sorted by count descending, then term ascending."""
    aggs = []
    for c in LIST_NAMES:
        hit = F.col("list") == c
        aggs.append(F.collect_list(F.when(hit, F.struct(F.negative("count").alias("k"), "term", "count"))).alias(c))
    grouped = entries.groupBy("uid").agg(*aggs)
    return grouped.select(
        "uid",
        *[F.transform(F.array_sort(F.col(c)), _sorter(_field(c))).cast(list_type_for(c)).alias(c) for c in LIST_NAMES],
    )


def merge_top_lists(stored: DataFrame, new: DataFrame, on: str = "uid") -> DataFrame:
    """Merge stored all-time rows with new ones, adding counts of equal terms.

    ``on='uid'`` (the default) matches authors by id with a full outer join: a uid's
    stored rows are pooled, the name is the new side's when present, else the greatest
    stored name, and there is one row per uid on either side. ``on='user_name'`` matches
    by display name and keeps only names present on both sides, as an inner join does;
    namesakes are pooled and the row takes the greatest new uid. Empty lists are empty
    arrays.
    """
    if on == "user_name":
        return _merge_by_name(stored, new)
    entries = long_entries(stored).unionByName(long_entries(new))
    summed = entries.groupBy("uid", "list", "term").agg(F.sum("count").alias("count"))
    lists = collect_lists(summed)
    stored_names = stored.groupBy("uid").agg(F.max("user_name").alias("stored_name"))
    new_names = new.select("uid", F.col("user_name").alias("new_name"))
    uids = stored.select("uid").unionByName(new.select("uid")).distinct()
    named = uids.join(stored_names, "uid", "left").join(new_names, "uid", "left")
    out = named.join(lists, "uid", "left")
    return out.select(
        "uid",
        F.coalesce("new_name", "stored_name").alias("user_name"),
        *[F.coalesce(F.col(c), F.array().cast(list_type_for(c))).alias(c) for c in LIST_NAMES],
    )


def _merge_by_name(stored: DataFrame, new: DataFrame) -> DataFrame:
    names = stored.select("user_name").join(new.select("user_name"), "user_name", "left_semi").distinct()
    ids = new.join(names, "user_name", "left_semi").groupBy("user_name").agg(F.max("uid").alias("uid"))
    stored_rows = stored.drop("uid").join(ids, "user_name")
    new_rows = new.drop("uid").join(ids, "user_name")
    entries = long_entries(stored_rows).unionByName(long_entries(new_rows))
    summed = entries.groupBy("uid", "list", "term").agg(F.sum("count").alias("count"))
    out = ids.join(collect_lists(summed), "uid", "left")
    return out.select(
        "uid",
        "user_name",
        *[F.coalesce(F.col(c), F.array().cast(list_type_for(c))).alias(c) for c in LIST_NAMES],
    )
