"""A hand-derived case for buckets, roll-ups, ranking and reports, with phrases given."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from echoterms.functions.time import base_bucket
from echoterms.operators import periods as pr
from echoterms.operators import reports as rp
from echoterms.operators import results as rs
from echoterms.operators import stats as st

# Made-up posts for the test: (tid, uid, name, date, retweets, favourites, phrases).
POSTS = [
    (1, 1, "Ann", "2017-10-01", 10, 0, ["a dog", "a dog", "the park"]),
    (2, 1, "Ann", "2017-10-18", 25, 4, ["a dog"]),
    (3, 1, "Ann", "2017-10-18", 16, 0, ["rain"]),
    (4, 1, "Ann", "2017-10-19", 7, 9, ["the park"]),
    (5, 1, "Ann", "2017-12-20", 0, 5, ["snow"]),
    (6, 1, "Ann", "2018-10-01", 20, 1, ["rain"]),
    (7, 1, "Anne", "2018-10-20", 2, 2, ["snow"]),
    (8, 2, "Anne", "2017-10-19", 0, 0, ["tea"]),
    (9, 2, "Anne", "2017-12-20", 8, 0, ["tea"]),
]


@pytest.fixture(scope="module")
def tables(spark):
    posts = spark.createDataFrame(
        [(t, u, n, dt.date.fromisoformat(d), rt, fav) for t, u, n, d, rt, fav, _ in POSTS],
        "tid bigint, uid bigint, user_name string, creation_date date, retweet_count bigint, favorite_count bigint",
    ).withColumn("creation_timestamp", F.to_timestamp(F.col("creation_date")))
    terms = spark.createDataFrame(
        [(t, "entity", p) for t, *_, phrases in POSTS for p in phrases], "tid bigint, kind string, term string"
    ).groupBy("tid", "kind", "term").agg(F.count(F.lit(1)).alias("n"))
    stats = st.weighted_terms(posts.withColumn("bucket_start", base_bucket("creation_date")), terms, "tid", ["uid", "bucket_start"])
    buckets = pr.user_buckets(posts)
    return {
        (r["grain"], r["uid"], r["creation_date"]): r
        for r in rs.result_tables(buckets, stats, rs.FULL).collect()
    }


def listed(row, column):
    return [(e[0], e[1]) for e in row[column]]


def d(s):
    return dt.date.fromisoformat(s)


EXPECTED_RT = {
    ("30", 1, d("2017-09-19")): [("rain", 16), ("a dog", 45), ("the park", 10)],
    ("30", 1, d("2017-10-19")): [("the park", 7)],
    ("30", 1, d("2017-12-18")): [],
    ("30", 1, d("2018-09-14")): [("rain", 20)],
    ("30", 1, d("2018-10-14")): [("snow", 2)],
    ("30", 2, d("2017-10-19")): [],
    ("30", 2, d("2017-12-18")): [("tea", 8)],
    ("90", 1, d("2017-09-19")): [("rain", 16), ("a dog", 45), ("the park", 17)],
    ("90", 1, d("2017-12-18")): [],
    ("90", 1, d("2018-09-14")): [("rain", 20), ("snow", 2)],
    ("90", 2, d("2017-10-19")): [("tea", 8)],
    ("365", 1, d("2017-09-19")): [("rain", 36), ("a dog", 45), ("the park", 17)],
    ("365", 1, d("2018-09-19")): [("snow", 2)],
    ("365", 2, d("2017-10-19")): [("tea", 8)],
    ("all", 1, None): [("rain", 36), ("a dog", 45), ("the park", 17), ("snow", 2)],
    ("all", 2, None): [("tea", 8)],
}


def test_every_period_has_a_row_and_no_other(tables):
    assert set(tables) == set(EXPECTED_RT)


@pytest.mark.parametrize("key", sorted(EXPECTED_RT, key=str))
def test_rt_phrase_lists(tables, key):
    assert listed(tables[key], "rt_entity_list") == EXPECTED_RT[key]


def test_occurrences_follow_the_same_order(tables):
    row = tables[("365", 1, d("2017-09-19"))]
    assert listed(row, "rt_entity_occur_list") == [("rain", 2), ("a dog", 3), ("the park", 2)]


def test_favourites_gated_independently(tables):
    assert listed(tables[("all", 1, None)], "fav_entity_list") == [
        ("the park", 9), ("a dog", 4), ("snow", 7), ("rain", 1)
    ]
    assert listed(tables[("all", 2, None)], "fav_entity_list") == []


def test_names_resolve_to_the_latest_post(tables):
    assert {r["user_name"] for r in tables.values()} == {"Anne"}


def test_empty_lists_are_arrays_not_nulls(tables):
    row = tables[("30", 1, d("2017-12-18"))]
    assert row["rt_entity_list"] == [] and row["rt_word_list"] == []
    assert listed(row, "fav_entity_list") == [("snow", 5)]
    assert all(r[c] is not None for r in tables.values() for c in rs.LIST_NAMES)


def test_reports_for_the_name(spark, tables):
    rows = [
        (r["uid"], r["user_name"], r["rt_entity_list"]) for k, r in tables.items() if k[0] == "all"
    ]
    stored = spark.createDataFrame(rows, "uid bigint, user_name string, rt_entity_list array<struct<entity:string,count:bigint>>")
    top = rp.top_phrases_by_name(stored).orderBy("rank").collect()
    assert [(r["phrase"], r["total"]) for r in top] == [
        ("a dog", 45), ("rain", 36), ("the park", 17), ("tea", 8), ("snow", 2)
    ]
    months = spark.createDataFrame(
        [(r["uid"], r["user_name"], r["creation_date"], r["rt_entity_list"]) for k, r in tables.items() if k[0] == "30"],
        "uid bigint, user_name string, creation_date date, rt_entity_list array<struct<entity:string,count:bigint>>",
    )
    series = rp.period_leaders(months, dt.date(2016, 1, 1)).collect()
    assert [(r["month_label"], r["phrase"], r["total"]) for r in series] == [("2017-09", "rain", 16)]
    assert rp.period_leaders(months, dt.date(2017, 9, 19)).count() == 0
    both = rp.period_leaders(months, dt.date(2016, 1, 1), min_entries=1, newest_first=False).collect()
    assert [r["creation_date"] for r in both if r["uid"] == 1][0] == d("2017-09-19")
    stored_order = rp.top_phrases_by_name(stored, order="stored").orderBy("rank").collect()
    assert [(r["uid"], r["phrase"]) for r in stored_order] == [
        (1, "rain"), (1, "a dog"), (1, "the park"), (1, "snow"), (2, "tea")
    ]


def test_single_author_report_binds_form_values(spark, tables):
    rows = [(r["uid"], r["user_name"], r["creation_date"], r["rt_entity_list"]) for k, r in tables.items() if k[0] == "30"]
    # Made-up form value with a quote, to show it is bound, not spliced into the text.
    rows.append((3, "O'Brien", d("2018-01-01"), [("x", 1), ("y", 1)]))
    months = spark.createDataFrame(
        rows, "uid bigint, user_name string, creation_date date, rt_entity_list array<struct<entity:string,count:bigint>>"
    )
    months.createOrReplaceTempView("month_rows_for_test")
    got = rp.report_for_author(spark, "month_rows_for_test", "Anne", dt.date(2016, 1, 1)).collect()
    assert [(r["month_label"], r["phrase"], r["total"]) for r in got] == [("2017-09", "rain", 16)]
    quoted = rp.report_for_author(spark, "month_rows_for_test", "O'Brien", dt.date(2017, 1, 1)).collect()
    assert [(r["phrase"], r["total"]) for r in quoted] == [("x", 1)]
