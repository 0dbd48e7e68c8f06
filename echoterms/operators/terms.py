"""Terms of a post: stemmed keywords and noun phrases from tagged tokens.

Input rows are tagged tokens ``(doc, pos, token, tag)``, where ``doc`` identifies a
text (a post id, or a hash of the text when posts are analysed by content). Keywords
are pure joins: drop plain singular nouns, join the stem table, anti-join the stop
words. Noun phrases need token order, so each text's tokens are collected once into
an encoded ``token\\x01TAG `` string and a single regular expression finds the greedy,
non-overlapping phrases. A text's tokens are bounded by its length, so that group is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WORDLIKE_PATTERN, ascii_fold, is_wordlike
from .stemming import stem_vocabulary

SEP = "\x01"
_ITEM = "[^ \\x01]+\\x01"
# Optional determiner, any adjectives, then one or more nouns; each run as long as possible.
NOUN_PHRASE_PATTERN = f"(?:{_ITEM}DT )?(?:{_ITEM}JJ[^ ]* )*(?:{_ITEM}NN[^ ]* )+"
NO_TAG = "-"


def keywords(tagged: DataFrame, stop_words: DataFrame, stems: DataFrame | None = None, doc: str = "tid") -> DataFrame:
    """Stemmed, folded keywords: every word-like token not tagged exactly 'NN' whose stem is no stop word.

    The stop-word test comes after stemming. Returns ``doc, pos, keyword`` with ``pos``
    the token's position.
    """
    words = tagged.where(is_wordlike("token") & F.col("tag").isNotNull() & (F.col("tag") != "NN"))
    if stems is None:
        stems = stem_vocabulary(words)
    stops = stop_words.select(F.col("word").alias("stem"))
    return (
        words.join(stems, "token")
        .join(stops, "stem", "left_anti")
        .select(doc, "pos", ascii_fold("stem").alias("keyword"))
        .where(F.length("keyword") > 0)
    )


def tagged_arrays(tagged: DataFrame, doc: str = "tid") -> DataFrame:
    """Each document's tagged tokens as one array in token order: ``doc, items``.

    A document's tokens are bounded by its text length, so the collected group is small.
    """
    item = F.struct(F.col("pos"), F.col("token"), F.col("tag"))
    return tagged.groupBy(doc).agg(F.array_sort(F.collect_list(item)).alias("items"))


def _encode(items, keep_punctuation: bool):
    def encode_one(e):
        wordlike = e["token"].rlike(WORDLIKE_PATTERN)
        coded = lambda tag: F.concat(e["token"], F.lit(SEP), tag, F.lit(" "))
        other = coded(F.lit(NO_TAG)) if keep_punctuation else F.lit("")
        return F.when(wordlike, coded(F.coalesce(e["tag"], F.lit(NO_TAG)))).otherwise(other)

    return F.array_join(F.transform(items, encode_one), "")


def _unfolded_phrases(keep_punctuation: bool) -> Column:
    found = F.regexp_extract_all(_encode(F.col("items"), keep_punctuation), F.lit(NOUN_PHRASE_PATTERN), 0)
    return F.transform(found, lambda m: F.rtrim(F.regexp_replace(m, "\\x01[^ ]* ", " ")))


def phrase_lists(per_doc: DataFrame, doc: str = "tid") -> DataFrame:
    """The noun phrases of ``doc, items`` in text order, without leaving the row: ``doc, phrases``."""
    return per_doc.select(doc, F.transform(_unfolded_phrases(False), ascii_fold).alias("phrases"))


def phrases_from_arrays(per_doc: DataFrame, doc: str = "tid", keep_punctuation: bool = False) -> DataFrame:
    """Greedy non-overlapping noun phrases from ``doc, items``: ``doc, pos, phrase``."""
    # The outer form keeps the optimizer from matching every text a second time to drop those without phrases.
    rows = per_doc.select(doc, F.posexplode_outer(_unfolded_phrases(keep_punctuation)).alias("pos", "phrase")).where(F.col("phrase").isNotNull())
    return rows.select(doc, F.col("pos").cast("int").alias("pos"), ascii_fold("phrase").alias("phrase"))


def keyword_candidates(per_doc: DataFrame, doc: str = "tid") -> DataFrame:
    """Word-like tokens with a tag other than exactly 'NN': ``doc, pos, token``."""
    keep = F.filter(
        "items", lambda e: e["token"].rlike(WORDLIKE_PATTERN) & e["tag"].isNotNull() & (e["tag"] != "NN")
    )
    return per_doc.select(doc, F.explode(keep).alias("e")).select(doc, "e.pos", "e.token")


def keywords_of(candidates: DataFrame, stop_words: DataFrame, stems: DataFrame, doc: str = "tid") -> DataFrame:
    """Stem, drop stop-word stems, fold: ``doc, pos, keyword``."""
    stops = stop_words.select(F.col("word").alias("stem"))
    return (
        candidates.join(stems, "token")
        .join(stops, "stem", "left_anti")
        .select(doc, "pos", ascii_fold("stem").alias("keyword"))
        .where(F.length("keyword") > 0)
    )


def noun_phrases(tagged: DataFrame, doc: str = "tid", keep_punctuation: bool = False) -> DataFrame:
    """Greedy non-overlapping noun phrases per document: ``doc, pos, phrase``.

    With ``keep_punctuation`` punctuation tokens stay in the sequence and match nothing,
    so no phrase crosses a sentence or clause boundary.
    """
    return phrases_from_arrays(tagged_arrays(tagged, doc), doc, keep_punctuation)


def label_tokens(tagged_tokens: DataFrame) -> DataFrame:
    """The labelled token table in the ``(tid, pos, token, tag)`` shape used here."""
    return tagged_tokens.select("tid", F.col("seq").alias("pos"), "token", "tag")


def term_counts(keyword_rows: DataFrame | None, phrase_rows: DataFrame | None, doc: str = "tid") -> DataFrame:
    """Per document and term: how often it occurs, with kind 'word' or 'entity'."""
    parts = []
    if keyword_rows is not None:
        parts.append(keyword_rows.select(doc, F.lit("word").alias("kind"), F.col("keyword").alias("term")))
    if phrase_rows is not None:
        parts.append(phrase_rows.select(doc, F.lit("entity").alias("kind"), F.col("phrase").alias("term")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(doc, "kind", "term").agg(F.count(F.lit(1)).alias("n"))
