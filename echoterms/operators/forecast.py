"""Forecasts of a post's retweets from what is known when it is written.

The target is ln(1 + retweets), as counts have a heavy tail. What an author usually earns enters as a
profile, a mean drawn towards everyone's; each training post is left out of its own author's mean, so the
model doesn't learn to trust a profile that has seen the answer.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Posts by everyone that an author's own posts are weighed against.
PRIOR_POSTS = 5.0
#: Raw columns that clean posts must carry along.
NEEDS = ["user", "entities", "place"]


def _known_features() -> dict[str, Column]:
    """Audience, text, time, place, hashtags and media of a post."""
    count = lambda column: F.coalesce(F.size(column), F.lit(0)).cast("double")
    hour = F.hour("creation_timestamp") * 2 * 3.141592653589793 / 24
    return {
        "followers": F.log1p(F.greatest(F.coalesce("user.followers_count", F.lit(0)), F.lit(0)).cast("double")),
        "friends": F.log1p(F.greatest(F.coalesce("user.friends_count", F.lit(0)), F.lit(0)).cast("double")),
        "length": F.log1p(F.length("tweet").cast("double")),
        "repost": F.col("tweet").startswith("RT @").cast("double"),
        "link": F.col("tweet").rlike("(?i)https?:").cast("double"),
        "question": F.col("tweet").contains("?").cast("double"),
        "hashtags": count("entities.hashtags"),
        "media": count("entities.media"),
        "located": F.col("place").isNotNull().cast("double"),
        "weekend": F.dayofweek("creation_timestamp").isin(1, 7).cast("double"),
        "hour_sin": F.sin(hour),
        "hour_cos": F.cos(hour),
    }


def _target() -> Column:
    return F.log1p(F.greatest("retweet_count", F.lit(0)).cast("double"))


def _with_profile(posts: DataFrame, profiles: DataFrame, own: Column) -> DataFrame:
    """Posts with their features and their author's usual target; ``own`` is what to leave out of it (null: nothing)."""
    overall = profiles.agg(F.sum("total") / F.sum("posts")).first()[0]
    rows = posts.join(profiles, "uid", "left")
    total = F.coalesce("total", F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
    n = F.coalesce("posts", F.lit(0)) - F.when(own.isNotNull(), 1).otherwise(0)
    return rows.withColumns(_known_features()).withColumn("usual", (total + PRIOR_POSTS * overall) / (n + PRIOR_POSTS))


def train(posts: DataFrame, path: str) -> bool:
    """Learn from clean posts with the ``NEEDS`` columns and save model and author profiles under ``path``.

    Returns False, and saves only empty profiles, when there is no post to learn from.
    """
    spark = posts.sparkSession
    profiles = posts.groupBy("uid").agg(F.sum(_target()).alias("total"), F.count("*").alias("posts"))
    profiles.write.parquet(os.path.join(path, "profiles"))
    profiles = spark.read.schema(profiles.schema).parquet(os.path.join(path, "profiles"))
    if profiles.isEmpty():
        return False
    rows = _with_profile(posts, profiles, _target()).withColumn("label", _target())
    names = [*_known_features(), "usual"]
    steps = [VectorAssembler(inputCols=names, outputCol="features"), LinearRegression(regParam=0.01)]
    Pipeline(stages=steps).fit(rows.select("label", *names)).write().save(os.path.join(path, "model"))
    return True


def forecast(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """``posts`` with the ``forecast`` of the model saved under ``path``: finite and never below 0.

    Authors that the model has never seen count as usual ones.
    """
    profiles = spark.read.parquet(os.path.join(path, "profiles"))
    rows = _with_profile(posts, profiles, F.lit(None).cast("double"))
    scored = PipelineModel.load(os.path.join(path, "model")).transform(rows)
    bounded = F.greatest(F.lit(0.0), F.least(F.col("prediction"), F.lit(30.0)))
    return scored.select(*posts.columns, F.expm1(bounded).alias("forecast"))
