"""Forecasts beat a constant, and the tagger's accuracy covers every held-out label."""

import math
import os

from pyspark.sql import functions as F

from echoterms.plans import evaluation
from echoterms.plans.inputs import clean, raw_posts
from echoterms.schemas import RAW_POST


def test_forecasts_beat_the_best_constant(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = evaluation.forecast_retweets(spark, folder).collect()
    known = {r[0] for r in raw_posts(spark, folder).select("id").distinct().collect()}
    expected = clean(spark, folder, "tweet_batch").where("tid is not null").select("tid").collect()
    assert sorted(r.tid for r in rows) == sorted(r.tid for r in expected if r.tid not in known) and len(rows) >= 5000
    assert all(r.forecast >= 0 and math.isfinite(r.forecast) for r in rows)
    usual = clean(spark, folder).agg(F.avg(F.log1p("retweet_count"))).first()[0]
    error = sum((math.log1p(r.forecast) - math.log1p(r.retweet_count)) ** 2 for r in rows)
    constant = sum((usual - math.log1p(r.retweet_count)) ** 2 for r in rows)
    assert error <= 0.99 * constant


def test_forecasts_without_history(spark, small_dir, tmp_path):
    raw_posts(spark, small_dir, "tweet_batch").write.parquet(f"{tmp_path}/tweet_batch.parquet")
    spark.createDataFrame([], RAW_POST).write.parquet(f"{tmp_path}/tweet_dump.parquet")
    assert {r.forecast for r in evaluation.forecast_retweets(spark, str(tmp_path)).collect()} == {0.0}


def test_tagger_accuracy_counts_every_held_out_label(spark, mid_dir):
    rows = evaluation.tagger_accuracy(spark, mid_dir).collect()
    words = spark.read.parquet(f"{mid_dir}/tagged_tokens.parquet").where("tag is not null and token rlike '[\\\\p{L}\\\\p{N}_]'")
    sizes = {(r["tag"], r["held"]): r["count"] for r in words.groupBy("tag", (F.col("tid") % 10 == 0).alias("held")).count().collect()}
    assert {r.tag: (r.training_labels, r.held_out_labels) for r in rows} == {tag: (sizes.get((tag, False), 0), n) for (tag, held), n in sizes.items() if held}
    assert sum(r.correct for r in rows) >= 0.9 * sum(r.held_out_labels for r in rows) and all(r.accuracy == r.correct / r.held_out_labels for r in rows)
