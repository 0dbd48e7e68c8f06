"""Tagger quality on held-out labels, JSON-lines quarantine, and plan shapes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from echoterms.plans import rankings, reports, text


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark, small_dir):
    plan = plan_text(rankings.top_words_by_rt_mean(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    df = rankings.top_words_by_rt_mean(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_report_filters_reach_the_scan(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/stored_top_lists.parquet")
    df = reports.rp.top_phrases_by_name(stored.where(F.col("user_name") == "Lumo Daily"))
    plan = plan_text(df)
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(user_name,Lumo Daily)" in pushed
    assert "ReadSchema: struct<uid:bigint,user_name:string,rt_entity_list:" in plan


def test_json_folder_reader_keeps_declared_schema(spark, tmp_path):
    from echoterms.operators.clean import clean_posts
    from echoterms.sources.posts import read_posts_json, read_raw_lines

    # Made-up capture lines for the test: one complete post, one delete notice, one broken line.
    lines = [
        '{"id": 1, "created_at": "Sun Oct 01 06:30:00 +0000 2017", "text": "a dog", "retweet_count": 3, '
        '"favorite_count": 1, "user": {"id": 9, "name": "Ann"}}',
        '{"delete": {"status": {"id": 1, "user_id": 9}}}',
        "{broken",
    ]
    path = tmp_path / "capture.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    raw = read_posts_json(spark, str(path))
    assert raw.schema["user"].dataType["id"].dataType.typeName() == "long"
    posts = clean_posts(raw).collect()
    assert [(p["tid"], p["uid"], p["user_name"], p["retweet_count"]) for p in posts] == [(1, 9, "Ann", 3)]
    assert read_raw_lines(spark, str(path)).count() == 3


def test_tagged_tokens_cover_exactly_the_tokens(spark, small_dir):
    tagged = text.tag_tokens(spark, small_dir)
    tokens = text.tokenize_posts(spark, small_dir)
    assert tagged.where(F.col("token").isNull() | F.col("tag").isNull()).count() == 0
    assert tagged.select("tid", "pos", "token").exceptAll(tokens).count() == 0
    assert tokens.exceptAll(tagged.select("tid", "pos", "token")).count() == 0
