"""Toxic text by a linear model on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import fold, map_rows, rows_of
from .grams import gram_numbers

SIZE = 5
BITS = 18


class Grams:
    """Distinct hashed character n-grams of texts; keeps one scratch table for all of them."""

    def __init__(self) -> None:
        self.last = np.zeros(1 << BITS, np.int32)

    def of(self, text: str | None) -> np.ndarray:
        """Feature numbers of a text in lower case, with a blank at each end; each once."""
        found = gram_numbers(f" {(text or '').lower()} ", (SIZE,), BITS)
        place = np.arange(len(found), dtype=np.int32)
        self.last[found] = place
        return found[self.last[found] == place]


@dataclass(frozen=True)
class Model:
    """Weights of the scaled features, the features' squared ratios for the length norm, and the bias."""

    weight: np.ndarray
    square: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        """The probability of label 1."""
        norm = float(self.square[features].sum()) ** 0.5 or 1.0
        z = float(self.weight[features].sum()) / norm + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def log_count_ratios(labelled: DataFrame, sizes: dict[int, int], smooth: float = 20.0) -> np.ndarray:
    """log of how much likelier a feature is in label-1 texts, from all rows of ``labelled(text, label)``.

    ``sizes`` are the labels' numbers of rows. Smoothing follows the labels' shares, so an unseen feature
    has ratio zero. The driver gets one row per feature, at most 2**18.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = Grams(), np.zeros((2, 1 << BITS), np.int64)
        for text, label in rows_of(batches):
            counts[label][grams.of(text)] += 1
        met = np.flatnonzero(counts.any(axis=0))
        for part in np.array_split(met, len(met) // 65_536 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0][part]), pa.array(counts[1][part])], ["feature", "no", "yes"])

    counted = labelled.select("text", "label").mapInArrow(run, "feature long, no long, yes long")
    table = counted.groupBy("feature").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes")).toArrow()
    share = np.array([sizes.get(0, 0) + 1, sizes.get(1, 0) + 1], float)
    ratios = np.zeros(1 << BITS)
    at, no, yes = (table[c].to_numpy() for c in ("feature", "no", "yes"))
    part = share / share.sum()
    ratios[at] = np.log((yes + smooth * part[1]) / share[1]) - np.log((no + smooth * part[0]) / share[0])
    return ratios


def fit(texts: DataFrame, known: DataFrame, rows_per_label: int = 800, rounds: int = 200, decay: float = 1e-4) -> Model:
    """Train on ``texts(doc_id, text)`` with ``known(doc_id, label)``, one row per doc_id.

    The log-count ratios come from every labelled row; for them the texts are shuffled once, at any size.
    The weights are fitted by logistic regression on at most ``rows_per_label`` documents of each label,
    those with the smallest hashes of doc_id, picked where they stand; the bias is then moved to the
    labels' real shares. Without any row of one label the score is that share everywhere, and without any
    row at all it is a quarter, so unknown texts pass.
    """
    known = known.where("label in (0, 1)")
    ids = texts.select("doc_id").join(known, "doc_id")
    sizes = {r["label"]: r["n"] for r in ids.groupBy("label").agg(F.count("*").alias("n")).collect()}
    prior = float(np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))) if sizes else float(np.log(1 / 3))
    if len(sizes) < 2:
        return Model(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32), prior)
    ratios = log_count_ratios(texts.join(known.hint("merge"), "doc_id"), sizes)
    ranked = ids.distinct().withColumn("h", F.xxhash64("doc_id"))
    chosen = [ranked.where(F.col("label") == x).orderBy("h", "doc_id").limit(rows_per_label).select("doc_id", "label") for x in (0, 1)]

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        grams = Grams()
        for text, label in rows:
            yield label, grams.of(text).astype("<i4").tobytes()

    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = map_rows(sample.select("text", "label"), run, "label int, features binary", 64).collect()
    labels = np.array([r["label"] for r in rows], float)
    features = [np.frombuffer(r["features"], "<i4") for r in rows]
    lengths = np.array([len(f) for f in features])
    row, feature = np.repeat(np.arange(len(rows)), lengths), np.concatenate(features)
    value = ratios[feature]
    norms = np.sqrt(np.bincount(row, value**2, len(rows)))
    value /= np.where(norms > 0, norms, 1)[row]
    weight, bias = _logistic(row, feature, value, labels, rounds, decay)
    balance = np.log(labels.sum() / max(1, (1 - labels).sum()))
    return Model((weight * ratios).astype(np.float32), (ratios**2).astype(np.float32), bias - balance + prior)


def _logistic(row: np.ndarray, feature: np.ndarray, value: np.ndarray, labels: np.ndarray, rounds: int, decay: float) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse unit rows by accelerated gradient steps."""
    n, ahead = len(labels), np.zeros((1 << BITS) + 1)
    now = ahead.copy()
    for step in range(rounds):
        z = np.bincount(row, value * ahead[feature], n) + ahead[-1]
        gap = 1 / (1 + np.exp(-z)) - labels
        slope = np.append(np.bincount(feature, value * gap[row], 1 << BITS), gap.sum()) / n + decay * np.append(ahead[:-1], 0)
        new = ahead - 2 * slope
        ahead, now = new + step / (step + 3) * (new - now), new
    return now[:-1], float(now[-1])


def scorer(model: Model) -> Callable[[Column], Column]:
    """The score of a text column as an expression; null and empty texts get the bias alone."""

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams = Grams()
        for texts in parts:
            yield texts.map(lambda text: model.score(grams.of(text))).astype(float)

    return lambda text: scored(F.coalesce(text, F.lit("")))


def learn(docs: DataFrame, labels: DataFrame, folds: int = 5) -> Model:
    """The model of ``docs(doc_id, text)`` with ``labels(doc_id, toxic)`` outside fold 0, which stays for testing.

    Rows without doc_id, label or text teach nothing; of several labels of a document the greatest counts.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull() & (fold(F.col("doc_id"), folds) != 0))
    return fit(texts, known)


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs(doc_id, text)``.

    Rows of fold 0 have held_out true; the model has not learned from them.
    """
    scored = docs.select("doc_id", scorer(learn(docs, labels, folds))(F.col("text")).alias("score"))
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score under 0.5."""
    return docs.where(scorer(learn(docs, labels))(F.col("text")) < 0.5)
