"""Jobs: incremental folding equals one run, writes skip or upsert, list merges, streaming."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from echoterms.operators import lists as ls
from echoterms.schemas import ALL_TIME_TABLE, LIST_NAMES


def fresh():
    return tempfile.mkdtemp(prefix="echoterms-test-")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_top_lists_small_case(spark):
    empty = []
    # Made-up stored and new rows for the test.
    stored = spark.createDataFrame(
        [(1, "old", [("a", 10), ("b", 5)], *[empty] * 7), (1, "older", [("z", 1)], *[None] * 7)], ALL_TIME_TABLE
    )
    new = spark.createDataFrame([(1, "new", [("b", 7), ("c", 1)], *[empty] * 7), (3, "n3", *[empty] * 8)], ALL_TIME_TABLE)
    got = {r["uid"]: r for r in ls.merge_top_lists(stored, new).collect()}
    assert [(e[0], e[1]) for e in got[1]["rt_word_list"]] == [("b", 12), ("a", 10), ("c", 1), ("z", 1)]
    assert got[1]["user_name"] == "new" and got[3]["user_name"] == "n3"
    assert all(got[u][c] is not None for u in got for c in LIST_NAMES)


def test_merge_top_lists_by_name_is_an_inner_match(spark):
    empty = []
    # Made-up rows for the test: author 1 is stored and new under one name, author 3 is new only.
    stored = spark.createDataFrame([(1, "ann", [("a", 10)], *[empty] * 7)], ALL_TIME_TABLE)
    new = spark.createDataFrame(
        [(1, "ann", [("a", 1), ("b", 2)], *[empty] * 7), (3, "bob", [("c", 1)], *[empty] * 7)], ALL_TIME_TABLE
    )
    got = ls.merge_top_lists(stored, new, on="user_name").collect()
    assert [(r["uid"], r["user_name"]) for r in got] == [(1, "ann")]
    assert [(e[0], e[1]) for e in got[0]["rt_word_list"]] == [("a", 11), ("b", 2)]
