"""Token statistics read the posts once and shuffle each term once for both metrics."""

import re
from datetime import date

from echoterms.functions.text import post_tokens
from echoterms.operators.results import grain_stats
from echoterms.operators.stats import merge_sums, token_sums, token_weighted
from echoterms.plans.text import ngram_terms


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ngrams_of_both_lengths_come_from_one_scan(spark, small_dir):
    assert _plan(ngram_terms(spark, small_dir)).count("FileScan") == 1


def test_terms_are_shuffled_once_for_both_metrics(spark):
    # Made up for the test: the second post has favourites alone, and the third neither.
    posts = spark.createDataFrame([(1, "a b a", 5, 2), (1, "a", 0, 3), (1, "c", 0, None)], "uid long, tweet string, retweet_count long, favorite_count long")
    stats = token_weighted(posts, post_tokens("tweet"), ["uid"])
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(stats))
    assert len(keys) == 1 and "metric" not in keys[0]
    assert {tuple(r) for r in stats.collect()} == {
        (1, "rt", "a", 10, 2), (1, "rt", "b", 5, 1), (1, "fav", "a", 7, 3), (1, "fav", "b", 2, 1),
    }


def test_statistics_taken_out_again_leave_no_row_at_any_grain(spark):
    # Made up for the test: term "a" is counted in two batches, and "b" is taken out again.
    day = date(2017, 10, 1)
    rows = [(1, day, "rt", "entity", *r) for r in (("a", 3, 1), ("a", 5, 2), ("b", 4, 1), ("b", -4, -1))]
    stats = spark.createDataFrame(rows, "uid long, bucket_start date, metric string, kind string, term string, total long, occurrences long")
    periods = spark.createDataFrame([(1, day, g, day) for g in ("30", "all")], "uid long, bucket_start date, grain string, period_start date")
    found = grain_stats(stats, periods).select("grain", "term", "total", "occurrences").collect()
    assert sorted(map(tuple, found)) == [("30", "a", 8, 3), ("all", "a", 8, 3)]


def test_merged_sums_have_one_row_for_both_metrics(spark):
    # Made up for the test.
    schema = "uid long, tweet string, retweet_count long, favorite_count long"
    a, b = (token_sums(spark.createDataFrame(rows, schema), post_tokens("tweet"), ["uid"]) for rows in ([(1, "a b", 5, 0)], [(1, "a", 1, 2)]))
    merged = merge_sums(a, b, ["uid", "term"])
    assert sorted(map(tuple, merged.collect())) == [(1, "a", 6, 2, 2, 1), (1, "b", 5, 1, None, 0)]
