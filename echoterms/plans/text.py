"""Queries on post text: links, tokens, sentences, maps, n-grams, stems, keywords and phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import analysis as an
from ..operators import tagger as tg
from ..operators import terms as tm
from ..operators.stats import token_weighted
from ..operators.stemming import stem_vocabulary as stem_table
from . import duck
from .inputs import clean, raw_posts, table


def _texts_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One text per distinct post id; rows sharing an id share their text."""
    raw = raw_posts(spark, folder)
    return raw.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("tid")).agg(F.max("text").alias("text"))


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's text with https links removed."""
    texts = _texts_by_id(spark, folder).where(F.col("text").isNotNull())
    return texts.select("tid", tx.strip_urls("text").alias("stripped"))


_TEXTS_SQL = "SELECT id AS tid, max(text) AS text FROM tweet_dump WHERE id IS NOT NULL GROUP BY id"

STRIP_URLS_SQL = f"""
SELECT tid, {duck.strip_urls('text')} AS stripped FROM ({_TEXTS_SQL}) WHERE text IS NOT NULL
"""


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of each post's link-free text, one row per position."""
    stripped = strip_urls(spark, folder)
    return stripped.select("tid", F.posexplode(tx.tokens("stripped")).alias("pos", "token")).select(
        "tid", F.col("pos").cast("int").alias("pos"), "token"
    )


TOKENIZE_POSTS_SQL = f"""
SELECT tid, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT tid, {duck.tokens('stripped')} AS toks FROM ({STRIP_URLS_SQL}))
"""


def sentence_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences in each post's link-free text; null text counts as empty."""
    return _texts_by_id(spark, folder).select("tid", tx.sentence_count(tx.strip_urls("text")).alias("sentence_count"))


SENTENCE_COUNT_SQL = f"""
SELECT tid, {duck.sentence_count(duck.strip_urls('text'))} AS sentence_count FROM ({_TEXTS_SQL})
"""


def token_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's tokens as a map from token to its frequency in the post.

    Each post is counted within its own row, so a task never holds the tokens of many posts.
    """
    return strip_urls(spark, folder).select("tid", tx.frequencies(tx.tokens("stripped")).alias("tokens"))


TOKEN_MAP_SQL = f"""
SELECT s.tid, coalesce(m.tokens, MAP {{}}::MAP(VARCHAR, BIGINT)) AS tokens
FROM ({STRIP_URLS_SQL}) s LEFT JOIN (
  SELECT tid, map_from_entries(list({{'k': token, 'v': n}})) AS tokens
  FROM (SELECT tid, token, CAST(count(*) AS BIGINT) AS n FROM ({TOKENIZE_POSTS_SQL}) GROUP BY tid, token)
  GROUP BY tid) m USING (tid)
"""


def ngram_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Bigram and trigram statistics per author over all time.

    Both lengths are counted in one pass; tokens hold no space, so an n-gram's spaces tell its length.
    """
    posts = clean(spark, folder).select("uid", "retweet_count", "favorite_count", tx.post_tokens("tweet").alias("tokens"))
    grams = F.concat(*[tx.ngrams(F.col("tokens"), n) for n in (2, 3)])
    stats = token_weighted(posts, grams, ["uid"], term="ngram")
    n = (F.length("ngram") - F.length(F.replace("ngram", F.lit(" "), F.lit(""))) + 1).cast("int").alias("n")
    return stats.select("uid", "metric", n, "ngram", "total", "occurrences")


NGRAM_TERMS_SQL = f"""
WITH c AS (SELECT uid, retweet_count, favorite_count, {duck.tokens(duck.strip_urls('tweet'))} AS t FROM ({duck.clean()})),
g AS (SELECT uid, retweet_count, favorite_count, n,
             list_transform(range(1, len(t) - n + 2), lambda i: array_to_string(t[i:i + n - 1], ' ')) AS grams
      FROM c, (SELECT 2 AS n UNION ALL SELECT 3) ns WHERE len(t) >= n),
m AS (SELECT uid, 'rt' AS metric, retweet_count AS w, n, grams FROM g WHERE retweet_count > 0
      UNION ALL SELECT uid, 'fav', favorite_count, n, grams FROM g WHERE favorite_count > 0)
SELECT uid, metric, CAST(n AS INTEGER) AS n, ngram, CAST(sum(w) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT uid, metric, w, n, unnest(grams) AS ngram FROM m)
GROUP BY uid, metric, n, ngram
"""


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """One English stem per distinct token of the corpus."""
    return stem_table(tokenize_posts(spark, folder))


def extract_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Stemmed, folded keywords of labelled posts: not plain singular nouns, not stop words."""
    tagged = tm.label_tokens(table(spark, folder, "tagged_tokens"))
    kw = tm.keywords(tagged, table(spark, folder, "stop_words"))
    return kw.select("tid", F.col("pos").alias("seq"), "keyword")


def extract_noun_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy non-overlapping noun phrases of labelled posts."""
    return tm.noun_phrases(tm.label_tokens(table(spark, folder, "tagged_tokens")))


def noun_phrases_punctuated(spark: SparkSession, folder: str) -> DataFrame:
    """Noun phrases that stop at punctuation."""
    return tm.noun_phrases(tm.label_tokens(table(spark, folder, "tagged_tokens")), keep_punctuation=True)


def _phrase_sql(keep_punctuation: bool) -> str:
    where = "" if keep_punctuation else "WHERE regexp_matches(token, '[\\p{L}\\p{N}_]')"
    tag = "CASE WHEN regexp_matches(token, '[\\p{L}\\p{N}_]') THEN coalesce(tag, '-') ELSE '-' END"
    pattern = tm.NOUN_PHRASE_PATTERN.replace("\\x01", "\x01")
    return f"""
WITH e AS (SELECT tid, string_agg(token || chr(1) || {tag} || ' ', '' ORDER BY seq) AS enc
           FROM tagged_tokens {where} GROUP BY tid),
m AS (SELECT tid, regexp_extract_all(enc, '{pattern}') AS found FROM e)
SELECT tid, CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS pos,
       {duck.fold("rtrim(regexp_replace(unnest(found), chr(1) || '[^ ]* ', ' ', 'g'))")} AS phrase
FROM m
"""


EXTRACT_NOUN_PHRASES_SQL = _phrase_sql(False)
NOUN_PHRASES_PUNCTUATED_SQL = _phrase_sql(True)


def media_hashtag_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per post: whether media is attached and how many hashtags it carries."""
    raw = raw_posts(spark, folder).where(F.col("id").isNotNull() & F.col("delete").isNull())
    media = F.coalesce(F.size("entities.media") > 0, F.lit(False))
    tags = F.size(F.coalesce("entities.hashtags", F.array()))
    return raw.groupBy(F.col("id").alias("tid")).agg(
        F.max(media).alias("media_attached"), F.max(tags).cast("int").alias("hashtag_count")
    )


MEDIA_HASHTAG_FLAGS_SQL = """
SELECT id AS tid, max(coalesce(len(entities.media) > 0, false)) AS media_attached,
       CAST(max(coalesce(len(entities.hashtags), 0)) AS INTEGER) AS hashtag_count
FROM tweet_dump WHERE id IS NOT NULL AND "delete" IS NULL GROUP BY id
"""


def place_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each located post's place as a map of city and country, nulls left out."""
    raw = raw_posts(spark, folder).where(
        F.col("id").isNotNull() & F.col("delete").isNull() & F.col("place").isNotNull()
    )
    per_id = raw.groupBy(F.col("id").alias("tid")).agg(F.max(F.struct("place.name", "place.country")).alias("p"))
    m = F.create_map(F.lit("city"), F.col("p.name"), F.lit("country"), F.col("p.country"))
    return per_id.select("tid", F.map_filter(m, lambda k, v: v.isNotNull()).alias("place"))


PLACE_MAP_SQL = """
SELECT tid, map_from_entries(list_filter([{'k': 'city', 'v': p.name}, {'k': 'country', 'v': p.country}],
                                         lambda e: e.v IS NOT NULL)) AS place
FROM (SELECT id AS tid, max({'name': place.name, 'country': place.country}) AS p
      FROM tweet_dump WHERE id IS NOT NULL AND "delete" IS NULL AND place IS NOT NULL GROUP BY id)
"""


HELD_OUT_MODULUS = 10


def held_out(tid_col: str = "tid"):
    """Labelled posts kept out of training to measure tagging quality: tid mod 10 = 0."""
    return F.pmod(F.col(tid_col), F.lit(HELD_OUT_MODULUS)) == 0


def trained_tagger(spark: SparkSession, folder: str) -> tg.TaggerModel:
    """A tagger learned from the labelled posts outside the held-out set and the lexicon."""
    labels = tm.label_tokens(table(spark, folder, "tagged_tokens")).where(~held_out())
    return tg.train_model(tg.labelled_with_previous(labels), table(spark, folder, "pos_lexicon"))


def post_texts(spark: SparkSession, folder: str) -> DataFrame:
    """One text per distinct post id, null texts left out."""
    return _texts_by_id(spark, folder).where(F.col("text").isNotNull())


def tag_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every post, tagged by a tagger learned from labelled posts and the lexicon."""
    tagged = an.tagged_tokens(post_texts(spark, folder), trained_tagger(spark, folder), doc="tid")
    return tagged.select("tid", "pos", "token", "tag")


def analyze_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per post: sentence count, stemmed keywords and noun phrases of its raw text.

    The tagger comes from the lexicon alone, since raw text carries no labels; closed-class
    words that the lexicon table lacks have their built-in tag.
    """
    texts = _texts_by_id(spark, folder)
    built_in = [(word, tag, 0) for word, tag in tg.closed_class_lexicon().items()]
    lexicon = table(spark, folder, "pos_lexicon").select("token", "tag", "freq")
    lexicon = lexicon.unionByName(spark.createDataFrame(built_in, "token string, tag string, freq bigint"))
    empty_labels = spark.createDataFrame([], "tid bigint, pos int, token string, tag string, prev string")
    model = tg.train_model(empty_labels, lexicon)
    return an.analyse(texts, model, table(spark, folder, "stop_words"), doc="tid")
