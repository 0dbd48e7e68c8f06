"""The language of texts: first the family, then duels between the languages within it."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import fold, map_rows, rows_of
from .grams import gram_numbers

#: Families of closely related languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Semitic": "am ar he mt",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
    "Malayic": "id ms",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Sizes of the n-grams and bits of their numbers.
SIZES, BITS = (1, 2, 3, 4), 16
NO_LANGUAGE = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text's words in lower case, and how often each occurs."""
    found = gram_numbers(f" {NOT_LETTERS.sub(' ', text.lower())} ", SIZES, BITS).astype(np.uint16)
    found.sort(kind="stable")
    starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    return found[starts].astype(np.int64), np.diff(np.r_[starts, len(found)])


def unit(counts: np.ndarray) -> np.ndarray:
    """Square roots of the counts, scaled to length one."""
    return np.sqrt(counts / counts.sum())


@dataclass(frozen=True)
class Model:
    """Log probabilities (family, n-gram), the languages of each family, and a duel's weights for each pair of them."""

    families: list[str]
    chances: np.ndarray
    languages: dict[str, list[str]]
    duels: dict[tuple[str, str], tuple[np.ndarray, float]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, 0 to 1; without text or anything learned, ``und`` and 0."""
        if text is None or not self.families:
            return NO_LANGUAGE, 0.0
        found, counts = features(text)
        chance = self.chances[:, found] @ counts
        family = int(chance.argmax())
        sure = float(1 / np.exp(chance - chance[family]).sum())
        rivals = self.languages[self.families[family]]
        if len(rivals) == 1:
            return rivals[0], sure
        value, wins, margins = unit(counts), dict.fromkeys(rivals, 0), dict.fromkeys(rivals, 0.0)
        for a, b in combinations(rivals, 2):
            weight, bias = self.duels[a, b]
            margin = float(weight[found] @ value) + bias
            wins[a if margin >= 0 else b] += 1
            margins[a] += margin
            margins[b] -= margin
        best = max(rivals, key=lambda name: (wins[name], margins[name]))
        return best, sure / (1 + float(np.exp(-2 * max(0.0, margins[best]) / (len(rivals) - 1))))


def family_chances(known: DataFrame, families: list[str], family_of: dict[str, str]) -> np.ndarray:
    """Smoothed log probabilities of every n-gram in each family, counted over all rows of ``known(text, lang)``.

    Every task adds up its own texts, so at most one row per family and n-gram and task is shuffled.
    """
    number = {name: i for i, name in enumerate(families)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(families), 1 << BITS), np.int64)
        for text, lang in rows_of(batches):
            found, n = features(text)
            counts[number[family_of[lang]], found] += n
        family, gram = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(family), pa.array(gram), pa.array(counts[family, gram])], ["family", "gram", "n"])

    table = known.select("text", "lang").mapInArrow(run, "family long, gram long, n long").groupBy("family", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(families), 1 << BITS), 0.5)
    counts[table["family"].to_numpy(), table["gram"].to_numpy()] += table["n"].to_numpy()
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def sampled(known: DataFrame, rows_per_language: int) -> DataFrame:
    """(lang, text) of the ``rows_per_language`` documents of each language with the smallest hashes of doc_id.

    Only ids are ranked; texts are then picked where they stand, by a limit per language.
    """
    ranked = known.select("lang", F.xxhash64("doc_id").alias("h")).distinct()
    ranked = ranked.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("place") <= rows_per_language)
    limits = {r["lang"]: r["most"] for r in ranked.groupBy("lang").agg(F.max("h").alias("most")).collect()}
    most = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    chosen = known.where(F.xxhash64("doc_id") <= F.element_at(most, F.col("lang")))
    return chosen.groupBy("lang", "doc_id").agg(F.min("text").alias("text")).select("lang", "text")


def separate(found: list[np.ndarray], counts: list[np.ndarray], sides: np.ndarray, rounds: int = 150, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine for sides of 1 and -1: squared hinge loss by accelerated gradient steps.

    Both sides weigh the same, whatever their numbers of rows.
    """
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    gram, value = np.concatenate(found), np.concatenate([unit(c) for c in counts])
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum()))
    ahead = np.zeros((1 << BITS) + 1)
    now = ahead.copy()
    for step in range(rounds):
        margin = sides * (np.bincount(row, value * ahead[gram], len(found)) + ahead[-1])
        pull = -2 * share * sides * np.maximum(0, 1 - margin)
        slope = np.append(np.bincount(gram, value * pull[row], 1 << BITS) + decay * ahead[:-1], pull.sum())
        new = ahead - 0.25 * slope
        ahead, now = new + step / (step + 3) * (new - now), new
    return now[:-1].astype(np.float32), float(now[-1])


def train_duels(sample: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], tuple[np.ndarray, float]]:
    """One support vector machine for each pair of languages, each trained in a task of its own from ``sample(lang, text)``."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for lang, text in rows:
            found, counts = features(text)
            for i, pair in enumerate(pairs):
                if lang in pair:
                    yield i, 1 if lang == pair[0] else -1, found.astype("<i4").tobytes(), counts.astype("<i4").tobytes()

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["side", "found", "counts"])
        found, counts = ([np.frombuffer(b, "<i4") for b in group[c]] for c in ("found", "counts"))
        weight, bias = separate(found, counts, group["side"].to_numpy())
        return pd.DataFrame({"pair": group["pair"].iloc[:1], "weight": [weight.astype("<f4").tobytes()], "bias": [bias]})

    rows = map_rows(sample, run, "pair int, side int, found binary, counts binary", 64)
    fitted = rows.groupBy("pair").applyInPandas(fit, "pair int, weight binary, bias double").collect()
    return {pairs[r["pair"]]: (np.frombuffer(r["weight"], "<f4"), r["bias"]) for r in fitted}


def learn(docs: DataFrame, folds: int = 5, rows_per_language: int = 400) -> Model:
    """The model of ``docs(doc_id, text, lang)`` outside fold 0, which stays for testing.

    Family statistics come from every row that has an id, a language and a letter; each duel is trained on
    at most ``rows_per_language`` rows of either language.
    """
    known = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    known = known.where(F.col("lang").isNotNull() & (fold(F.col("doc_id"), folds) != 0) & has_letter(F.col("text")))
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    family_of = {lang: FAMILY_OF.get(lang.lower(), lang) for lang in languages}
    members: dict[str, list[str]] = {}
    for lang in languages:
        members.setdefault(family_of[lang], []).append(lang)
    families = sorted(members)
    if not families:
        return Model([], np.zeros((0, 1 << BITS)), {}, {})
    pairs = [pair for name in families for pair in combinations(members[name], 2)]
    duels = train_duels(sampled(known, rows_per_language), pairs) if pairs else {}
    return Model(families, family_chances(known, families, family_of), members, duels)


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row of ``docs(doc_id, text, lang)``.

    Rows of fold 0 have held_out true; the model has not learned from them. A null text or one without a
    letter gives ``und`` with score 0, and so does every text if no language is known.
    """
    model = learn(docs, folds)
    kind = dict(docs.dtypes)["doc_id"]

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, held_out, text in rows:
            yield doc_id, held_out, *model.predict(text)

    held_out = F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(False)).alias("held_out")
    rows = docs.select("doc_id", held_out, F.when(has_letter(F.col("text")), F.col("text")).alias("text"))
    return map_rows(rows, run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
