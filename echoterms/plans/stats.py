"""Term statistics queries over labelled posts: per post, per bucket, merged and rolled up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.time import base_bucket
from ..operators import periods as pr
from ..operators import results as rs
from ..operators import stats as st
from ..operators import terms as tm
from ..session import checkpoint_root
from . import duck
from .inputs import BATCH, clean, table
from .text import EXTRACT_NOUN_PHRASES_SQL


def labelled_doc_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled post id: each keyword and noun phrase with its number of occurrences."""
    tagged = tm.label_tokens(table(spark, folder, "tagged_tokens"))
    kw = tm.keywords(tagged, table(spark, folder, "stop_words"))
    ph = tm.noun_phrases(tagged)
    return tm.term_counts(kw, ph, "tid")


def clean_with_bucket(spark: SparkSession, folder: str, name: str = "tweet_dump") -> DataFrame:
    return clean(spark, folder, name).withColumn("bucket_start", base_bucket("creation_date"))


def post_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per post id, each term's engagement total and occurrences in the four rankings."""
    posts = clean(spark, folder).where(F.col("tid").isNotNull())
    return st.weighted_terms(posts, labelled_doc_terms(spark, folder), "tid", ["tid"])


def bucket_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Additive term statistics per author and 30-day bucket, from labelled posts."""
    posts = clean_with_bucket(spark, folder).where(F.col("tid").isNotNull())
    return st.weighted_terms(posts, labelled_doc_terms(spark, folder), "tid", ["uid", "bucket_start"])


def bucket_phrase_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The noun phrases of ``bucket_term_stats`` by retweets alone; no stemmer runs."""
    phrases = tm.noun_phrases(tm.label_tokens(table(spark, folder, "tagged_tokens")))
    posts = clean_with_bucket(spark, folder).where(F.col("tid").isNotNull())
    return st.weighted_terms(posts, tm.term_counts(None, phrases), "tid", ["uid", "bucket_start"], ["rt"], ["entity"])


def checkpointed_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """``user_buckets`` of the clean posts, checkpointed to the shared folder.

    Periods, first buckets and display names all read it; without the checkpoint each
    of them would scan and clean the raw posts again.
    """
    checkpoint_root(spark)
    return pr.user_buckets(clean(spark, folder)).checkpoint(eager=True)


def _rollup(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    periods = rs.bucket_periods(checkpointed_buckets(spark, folder), (grain,))
    return rs.grain_stats(bucket_term_stats(spark, folder), periods).drop("grain")


def rollup_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Term statistics per author and 90-day period from the author's first bucket."""
    return _rollup(spark, folder, "90")


def rollup_365d(spark: SparkSession, folder: str) -> DataFrame:
    """Term statistics per author and 365-day period, moving whole buckets."""
    return _rollup(spark, folder, "365")


def rollup_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Term statistics per author over all time."""
    return st.rollup_all_time(bucket_term_stats(spark, folder))


TOKEN_KEY = ["uid", "bucket_start", "term"]


def token_bucket_sums(posts: DataFrame) -> DataFrame:
    """Token statistics per author and bucket with both metrics in one row, terms straight from the text."""
    return st.token_sums(
        posts.select("uid", "bucket_start", "tweet", "retweet_count", "favorite_count"),
        tx.post_tokens("tweet"),
        ["uid", "bucket_start"],
    )


def token_bucket_stats(posts: DataFrame) -> DataFrame:
    """Token statistics per author, bucket and metric."""
    return st.term_rows(token_bucket_sums(posts), TOKEN_KEY)


def merge_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Token statistics of the dump and of the later batch, added key by key."""
    a = token_bucket_sums(clean_with_bucket(spark, folder))
    b = token_bucket_sums(clean_with_bucket(spark, folder, BATCH))
    return st.term_rows(st.merge_sums(a, b, TOKEN_KEY), TOKEN_KEY)


# Reference SQL. Keyword stems come from a ``token_stems(token, stem)`` view supplied
# by the caller, since stemming is not an SQL function.
_WORDLIKE = "regexp_matches(token, '[\\p{L}\\p{N}_]')"

def doc_terms_sql(words: bool = True) -> str:
    """Per labelled post: keyword and phrase counts; keywords need the ``token_stems`` view."""
    phrases = f"SELECT tid, 'entity' AS kind, phrase AS term, count(*) AS n FROM ({EXTRACT_NOUN_PHRASES_SQL}) GROUP BY tid, phrase"
    if not words:
        return phrases
    return f"""
SELECT tid, 'word' AS kind, term, count(*) AS n FROM (
  SELECT t.tid, {duck.fold('s.stem')} AS term
  FROM tagged_tokens t JOIN token_stems s USING (token)
  WHERE {_WORDLIKE} AND t.tag IS NOT NULL AND t.tag <> 'NN' AND s.stem NOT IN (SELECT word FROM stop_words))
WHERE length(term) > 0 GROUP BY tid, term
UNION ALL
{phrases}
"""


_WEIGHTS_SQL = """
SELECT tid, uid, bucket_start, 'rt' AS metric, retweet_count AS w FROM p WHERE retweet_count > 0
UNION ALL SELECT tid, uid, bucket_start, 'fav', favorite_count FROM p WHERE favorite_count > 0
"""

_POSTS_SQL = f"SELECT *, {duck.base_bucket('creation_date')} AS bucket_start FROM ({duck.clean()}) WHERE tid IS NOT NULL"


def _stats_sql(group: str, words: bool) -> str:
    return f"""
WITH p AS ({_POSTS_SQL}), w AS ({_WEIGHTS_SQL}), d AS ({doc_terms_sql(words)})
SELECT {group}, metric, kind, term, CAST(sum(n * w) AS BIGINT) AS total, CAST(sum(n) AS BIGINT) AS occurrences
FROM w JOIN d USING (tid) GROUP BY {group}, metric, kind, term
"""


def bucket_term_stats_sql(words: bool = True) -> str:
    return _stats_sql("uid, bucket_start", words)


POST_TERM_STATS_SQL = _stats_sql("tid", True)
BUCKET_TERM_STATS_SQL = bucket_term_stats_sql()

FIRST_BUCKET_SQL = f"""
SELECT uid, min({duck.base_bucket('creation_date')}) AS f FROM ({duck.clean()}) GROUP BY uid
"""


def rollup_sql(days: int, words: bool = True) -> str:
    start = f"CAST(b.bucket_start - CAST((((b.bucket_start - f.f) % {days}) + {days}) % {days} AS INTEGER) AS DATE)"
    return f"""
SELECT b.uid, {start} AS period_start, metric, kind, term,
       CAST(sum(total) AS BIGINT) AS total, CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM ({bucket_term_stats_sql(words)}) b JOIN ({FIRST_BUCKET_SQL}) f USING (uid)
GROUP BY b.uid, period_start, metric, kind, term
"""


ROLLUP_90D_SQL = rollup_sql(90)
ROLLUP_365D_SQL = rollup_sql(365)

ROLLUP_ALL_TIME_SQL = f"""
SELECT uid, metric, kind, term, CAST(sum(total) AS BIGINT) AS total, CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM ({BUCKET_TERM_STATS_SQL}) GROUP BY uid, metric, kind, term
"""


def token_stats_sql(table_name: str) -> str:
    return f"""
SELECT uid, bucket_start, metric, term, w FROM (
  SELECT uid, {duck.base_bucket('creation_date')} AS bucket_start, 'rt' AS metric, retweet_count AS w,
         unnest({duck.tokens(duck.strip_urls('tweet'))}) AS term
  FROM ({duck.clean(table_name)}) WHERE retweet_count > 0
  UNION ALL
  SELECT uid, {duck.base_bucket('creation_date')}, 'fav', favorite_count, unnest({duck.tokens(duck.strip_urls('tweet'))})
  FROM ({duck.clean(table_name)}) WHERE favorite_count > 0)
"""


MERGE_TERM_STATS_SQL = f"""
SELECT uid, bucket_start, metric, term, CAST(sum(w) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS occurrences
FROM ({token_stats_sql('tweet_dump')} UNION ALL {token_stats_sql('tweet_batch')})
GROUP BY uid, bucket_start, metric, term
"""
