"""Column expressions: links, tokens, sentences, folding, time parsing and buckets."""

import datetime as dt

from pyspark.sql import functions as F

from echoterms.functions import text as tx
from echoterms.functions import time as tm


def one(spark, value, expr, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_strip_urls_keeps_http_and_spaces(spark):
    assert one(spark, "a HTTPS://t.co/x b http://c.d", tx.strip_urls("x")) == "a  b http://c.d"


def test_strip_urls_idempotent(spark):
    once = one(spark, "x https://a.b/c https:// https:y", tx.strip_urls("x"))
    assert one(spark, once, tx.strip_urls("x")) == once


def test_tokens_unicode_aware(spark):
    got = one(spark, "Café don't #big_data @bob 42 😀 日本", tx.tokens("x"))
    assert got == ["Café", "don", "t", "big_data", "bob", "42", "日本"]


def test_tokens_of_null_and_link_only(spark):
    assert one(spark, None, tx.post_tokens("x")) == []
    assert one(spark, "https://t.co/abc", tx.post_tokens("x")) == []


def test_sentence_count(spark):
    assert one(spark, "Hi there. Mr. Smith left! ok? yes", tx.sentence_count("x")) == 5
    assert one(spark, None, tx.sentence_count("x")) == 0
    assert one(spark, "  ...  ", tx.sentence_count("x")) == 0


def test_ascii_fold(spark):
    cases = {
        "Café": "Cafe",
        "Straße": "Strasse",
        "日本": "日本",
        "😀": "",
        " ": " ",
        "Ćö Øst Łódź Þór": "Co Ost Lodz Thor",
        "がぎ": "がぎ",
        "é": "e",
    }
    for raw, folded in cases.items():
        assert one(spark, raw, tx.ascii_fold("x")) == folded, raw
    assert one(spark, None, tx.ascii_fold("x")) is None


def test_ascii_fold_idempotent(spark):
    raw = "Ærø naïve 😀 Ünïcödé ﬁ ½ 東京"
    once = one(spark, raw, tx.ascii_fold("x"))
    assert one(spark, once, tx.ascii_fold("x")) == once


def test_ngrams(spark):
    got = one(spark, "a b c d", tx.ngrams(tx.tokens("x"), 3))
    assert got == ["a b c", "b c d"]
    assert one(spark, "a", tx.ngrams(tx.tokens("x"), 2)) == []


def test_parse_post_time_forms(spark):
    ts = tm.parse_post_time("x")
    assert one(spark, "Sun Oct 01 23:30:00 -0500 2017", ts) == dt.datetime(2017, 10, 2, 4, 30)
    assert one(spark, "2013-06-21T15:27:35+02:00", ts) == dt.datetime(2013, 6, 21, 13, 27, 35)
    assert one(spark, "2017-10-01T06:30:00Z", ts) == dt.datetime(2017, 10, 1, 6, 30)
    for bad in ["garbage", "", "N/A", "Thu Feb 30 10:00:00 +0000 2017", "2017-13-45T99:00:00Z", "2017-10-01 06:30:00"]:
        assert one(spark, bad, ts) is None, bad


def test_utc_date_and_hour_ignore_session_zone(spark):
    ts = tm.parse_post_time("x")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert one(spark, "Sun Oct 01 23:30:00 -0500 2017", tm.utc_date(ts)) == dt.date(2017, 10, 2)
        assert one(spark, "Sun Oct 01 23:30:00 -0500 2017", tm.utc_hour(ts)) == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_buckets(spark):
    cases = [
        ("2018-01-29", "2010-09-24", "2018-01-15"),
        ("2017-10-18", "2006-03-21", "2017-09-19"),
        ("2017-10-19", "2006-03-21", "2017-10-19"),
        ("2006-03-20", "2006-03-21", "2006-02-19"),
        ("1970-01-01", "2006-03-21", "1969-12-30"),
    ]
    for date, anchor, bucket in cases:
        got = one(
            spark, date, tm.fixed_day_bucket(F.to_date("x"), dt.date.fromisoformat(anchor), 30)
        )
        assert got == dt.date.fromisoformat(bucket), (date, anchor)


def test_valid_iso_date(spark):
    assert one(spark, "2017-02-28", tm.valid_iso_date("x")) == dt.date(2017, 2, 28)
    for bad in ["2017-02-30", "10/01/2017", "", "2017-2-3"]:
        assert one(spark, bad, tm.valid_iso_date("x")) is None


def test_links_end_at_unicode_white_space(spark):
    """The texts are made up; the third character of the second gap is an ideographic space."""
    df = spark.createDataFrame([("a https://t.co/x\u3000\u65e5\u672c b",)], "t string")
    assert df.select(tx.strip_urls("t")).first()[0] == "a \u3000\u65e5\u672c b"
