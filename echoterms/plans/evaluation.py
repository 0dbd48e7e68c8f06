"""Does it work? Forecasts, a backtest of the ranking's advice, and the tagger's accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_wordlike, post_tokens
from ..operators import forecast as fc
from ..operators import tagger as tg
from ..operators import terms as tm
from ..session import work_folder
from . import duck
from .inputs import BATCH, DUMP, clean, raw_posts, table
from .rankings import TOP_WORDS_BY_RT_MEAN_SQL, top_words_by_rt_mean
from .text import held_out, trained_tagger


def forecast_retweets(spark: SparkSession, folder: str) -> DataFrame:
    """How many retweets each new post of the later capture will earn, learned from the dump.

    The model is saved and read back. Its only inputs are what is known when posting, so authors can
    compare drafts. Without any clean post to learn from, every forecast is 0.
    """
    path = work_folder(spark, "retweet_model")
    learned = fc.train(clean(spark, folder, DUMP, fc.NEEDS), path)
    old = raw_posts(spark, folder, DUMP).select(F.col("id").alias("tid")).where("tid is not null")
    new = clean(spark, folder, BATCH, fc.NEEDS).where("tid is not null").join(old, "tid", "left_anti")
    rows = fc.forecast(spark, new, path) if learned else new.withColumn("forecast", F.lit(0.0))
    return rows.select("tid", "uid", "retweet_count", "forecast")


def backtest_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: retweets of later posts that use the words recommended before, and of those that don't.

    The advice is each author's top words in the dump. The test posts are those of the later capture that
    the author wrote after the last clean one in the dump.
    """
    advice = top_words_by_rt_mean(spark, folder).groupBy("uid").agg(F.collect_set("term").alias("advice"))
    last = clean(spark, folder).groupBy("uid").agg(F.max("creation_timestamp").alias("last"))
    posts = clean(spark, folder, BATCH).select("uid", "creation_timestamp", "retweet_count", "tweet")
    tests = posts.join(advice.join(last, "uid"), "uid").where("creation_timestamp > last")
    used = tests.select("uid", "retweet_count", F.arrays_overlap(post_tokens("tweet"), "advice").alias("used"))
    sides = {"with": F.col("used"), "without": ~F.col("used")}
    sums = [
        column
        for side, chosen in sides.items()
        for column in (
            F.count_if(chosen).alias(f"posts_{side}"),
            F.coalesce(F.sum(F.when(chosen, F.col("retweet_count"))), F.lit(0)).alias(f"retweets_{side}"),
            F.avg(F.when(chosen, F.col("retweet_count"))).alias(f"mean_{side}"),
        )
    ]
    return used.groupBy("uid").agg(*sums)


BACKTEST_TOP_WORDS_SQL = f"""
WITH advice AS (SELECT uid, list(term) AS words FROM ({TOP_WORDS_BY_RT_MEAN_SQL}) GROUP BY uid),
last AS (SELECT uid, max(creation_timestamp) AS last FROM ({duck.clean()}) GROUP BY uid),
used AS (SELECT uid, retweet_count AS n, list_has_any({duck.tokens(duck.strip_urls('tweet'))}, words) AS used
         FROM ({duck.clean('tweet_batch')}) JOIN advice USING (uid) JOIN last USING (uid) WHERE creation_timestamp > last)
SELECT uid,
       count(*) FILTER (used) AS posts_with, CAST(coalesce(sum(n) FILTER (used), 0) AS BIGINT) AS retweets_with,
       avg(n) FILTER (used) AS mean_with,
       count(*) FILTER (NOT used) AS posts_without, CAST(coalesce(sum(n) FILTER (NOT used), 0) AS BIGINT) AS retweets_without,
       avg(n) FILTER (NOT used) AS mean_without
FROM used GROUP BY uid
"""


def tagger_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: how many held-out labels the learned tagger gets right, and how many it learned from.

    Punctuation is left out; a token without a label is context but isn't counted.
    """
    words = tm.label_tokens(table(spark, folder, "tagged_tokens")).where(is_wordlike("token"))
    tests = tg.labelled_with_previous(words.where(held_out())).withColumn("initial", F.col("prev").isNull())
    found = tg.tag(tests.withColumnRenamed("tag", "label"), trained_tagger(spark, folder)).where("label is not null")
    counted = found.groupBy("label").agg(F.count("*").alias("held_out_labels"), F.count_if(F.col("tag") == F.col("label")).alias("correct"))
    learned = words.where(~held_out()).groupBy(F.col("tag").alias("label")).agg(F.count("*").alias("training_labels"))
    rows = counted.join(learned, "label", "left").fillna(0, ["training_labels"])
    return rows.select(F.col("label").alias("tag"), "training_labels", "held_out_labels", "correct", (F.col("correct") / F.col("held_out_labels")).alias("accuracy"))
