import datetime as dt

from echoterms.operators import results as rs
from echoterms.operators.ranking import pivot_lists


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_single_ranking_is_collected_where_it_was_ranked(spark):
    day = dt.date(2017, 1, 1)
    periods = spark.createDataFrame([(1, day, "30", day)], "uid long, bucket_start date, grain string, period_start date")
    stats = spark.createDataFrame(
        [(1, day, "rt", "entity", "a b", 6, 2), (1, day, "rt", "entity", "c d", 5, 1), (1, day, "fav", "word", "e", 4, 1)],
        "uid long, bucket_start date, metric string, kind string, term string, total long, occurrences long",
    )
    ranked = rs.ranked_terms(stats, periods, rs.LEAN)
    lists = pivot_lists(ranked, rs.PERIOD_KEY, rs.LEAN.metrics, rs.LEAN.kinds)
    assert shuffles(lists) == shuffles(ranked)
    row = lists.first()
    assert row.rt_entity_list == [("c d", 5), ("a b", 6)] and row.rt_entity_occur_list == [("c d", 1), ("a b", 2)]
    assert row.fav_word_list is None
    full = pivot_lists(rs.ranked_terms(stats, periods, rs.FULL), rs.PERIOD_KEY).first()
    assert full.fav_word_list == [("e", 4)] and full.rt_entity_list == row.rt_entity_list and full.rt_word_list == []
