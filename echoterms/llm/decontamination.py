"""Benchmark passages in documents, by a prefix-filtered join on each window's rarest word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Matched many times faster than with ranges, which are tried one by one for every character.
WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if chr(c) not in LOWER + "0123456789") + "]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Every ``length`` consecutive words of ``items(item_id, text)``; a shorter item is one window.

    Equal windows of several items become one row: (window, items).
    """
    held = items.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - length + 1))
    cut = held.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def rare_prefixes(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """(word, place, window, items): each window with its rarest word in ``docs(w)`` and where that stands.

    A window lies in a document only with all its words, so one of them is all the prefix that exact
    containment needs, and the rarest gives the fewest candidates.
    """
    known = written(windows.select(F.explode("window").alias("word")).distinct(), "benchmark-words")  # stored, its size is known
    counts = docs.select(F.explode("w").alias("word")).join(known, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("r")
    chosen = placed.groupBy("window").agg(rarest, F.first("items").alias("items"))
    return chosen.where("r.n > 0").select("r.word", "r.place", "window", "items")


def occurrences(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, size, items) of every item window in ``docs(doc_id, w)``, starts from 0.

    A candidate must leave room for the whole window before and after its rare word, and its words must
    then be the window's. Words alone are shuffled for large benchmarks; small ones are broadcast by size.
    """
    windows = written(item_windows(items, length), "benchmark-windows")
    prefixes = written(rare_prefixes(windows, docs), "benchmark-prefixes")
    found = docs.select("doc_id", F.size("w").alias("n"), F.posexplode("w").alias("at", "word")).join(prefixes, "word")
    start = F.col("at") - F.col("place")
    found = found.select("doc_id", "n", start.alias("start"), "window", "items").where("start >= 0 and start + size(window) <= n")
    by_doc = found.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_list(F.struct("start", "window", "items")).alias("candidates"))
    checked = F.filter("candidates", lambda c: F.slice(F.col("w"), c["start"] + 1, F.size(c["window"])) == c["window"])
    return docs.join(by_doc, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select("doc_id", F.size("w").alias("n_words"), F.coalesce(checked, F.array()).alias("hits"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of each row of ``docs(doc_id, text)`` stands in ``items(item_id, text)``.

    Returns doc_id, n_words, n_hit (words inside any window that occurs), n_items (items with such a
    window), items_sha256 (of their sorted ids, comma-joined) and contaminated. Null or empty texts have
    no words; an item without words is never found.
    """
    worded = docs.select("doc_id", words(F.col("text")).alias("w"))
    found = occurrences(worded, items.where("item_id is not null"), length)
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + F.size(h["window"]) - 1)))
    names = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.transform(h["items"], lambda i: i.cast("string"))))))
    counted = found.select("doc_id", F.col("n_words").cast("long"), F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), names.alias("names"))
    digest = F.sha2(F.array_join("names", ","), 256)
    return counted.select("doc_id", "n_words", "n_hit", F.size("names").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a window of an item occurs; rows without doc_id stay."""
    found = contamination(docs.select("doc_id", "text"), items).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")
