"""An n-gram language model with interpolated modified Kneser-Ney smoothing, counted on Spark."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from echoterms.session import shuffles_removed, work_folder

from .frames import fold, map_rows, written

#: Stand-in for the end of a text; words have no white space.
END = xxh64_intdigest(b" end")
#: Numbers of a word that training lacks, of what precedes a text's first word, and of the first known word.
UNKNOWN, BEFORE, FIRST = range(3)
HALF = np.uint64(32)
#: Files of a table's shard, in the order in which they are written; the last two are small.
PARTS = ("upper", "lower", "codes", "kinds", "large")
#: Tokens a task counts before it hands on what it has.
COUNTED_AT_ONCE = 1_500_000


def token_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z in lower case, and of its end."""
    words = (text or b"").lower().split()
    return np.fromiter((*map(xxh64_intdigest, words), END), np.uint64, len(words) + 1)


def grams(numbers: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """For each word its own number after those of the ``order`` - 1 words before it; texts begin at ``starts``."""
    place = np.arange(len(numbers)) - np.repeat(starts, np.diff(np.r_[starts, len(numbers)]))
    out = np.empty((len(numbers), order), np.uint32)
    for back in range(order):
        moved = np.concatenate([np.zeros(back, np.uint32), numbers])[: len(numbers)]
        out[:, order - 1 - back] = np.where(place < back, BEFORE, moved)
    return out


def gram_keys(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of n-grams, and of the words before the last, which choose the shard; single words choose their own."""
    key = context = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        context = key
        key = ((key ^ key >> HALF) ^ column.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return key, context if rows.shape[1] > 1 else key


def summed(rows: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in order of their columns, and the sum of each one's counts, which are 1 by default.

    Columns after the first have 32 bits: each joins the rank of the columns before it in one number.
    """
    rank = rows[:, 0].astype(np.uint64)
    for i in range(1, rows.shape[1]):
        if i > 1:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        rank = rank << HALF | rows[:, i]
    order = np.argsort(rank)
    starts = np.flatnonzero(changes(rank[order]))
    if counts is None:
        return rows[order[starts]], np.diff(np.r_[starts, len(rows)])
    return rows[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.r_[True, values[1:] != values[:-1]][: len(values)]


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the fewest bytes that hold the greatest."""
    return counts.astype(np.min_scalar_type(counts.max()))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> HALF) * np.uint64(shards) >> HALF).astype(np.int64)


def _dealt(by: np.ndarray, shards: int) -> Iterable[tuple[int, np.ndarray]]:
    """Each shard that the keys ``by`` choose, with their places in order."""
    shard = shard_of(by, shards).astype(np.min_scalar_type(shards))  # few bytes sort in linear time
    order = np.argsort(shard, kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(shard, minlength=shards))]
    for i in np.flatnonzero(np.diff(bounds)):
        yield int(i), order[bounds[i] : bounds[i + 1]]


def _spread(rows: np.ndarray, counts: np.ndarray, by: np.ndarray, shards: int) -> Iterable[tuple]:
    """Rows dealt by the keys ``by``, as blocks (shard, rows, counts); equal bytes of rows lie together, to compress well."""
    for i, part in _dealt(by, shards):
        yield i, rows[part].view(np.uint8).reshape(len(part), -1).T.tobytes(), narrow(counts[part]).tobytes()


def _gathered(blocks: Iterable[tuple], kind: type, width: int) -> Iterable[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct rows of each shard with their counts, from all its blocks."""
    held: dict[int, list] = {}
    for shard, rows, counts in blocks:
        planes = np.frombuffer(rows, np.uint8).reshape(width * np.dtype(kind).itemsize, -1)
        table = np.ascontiguousarray(planes.T).view(kind)
        held.setdefault(shard, []).append((table, np.frombuffer(counts, f"u{len(counts) // len(table)}").astype(np.int64)))
    for shard in sorted(held):
        yield shard, *summed(*(np.concatenate(c) for c in zip(*held.pop(shard), strict=True)))


BLOCKS = "shard int, rows binary, counts binary"


def discounts(sizes: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    n = np.maximum(np.asarray(sizes, float), 1)
    ratio = n[0] / (n[0] + 2 * n[1])
    return np.r_[0, np.clip([i - (i + 1) * ratio * n[i] / n[i - 1] for i in (1, 2, 3)], 0.05, [1, 2, 3])]


def few(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of numbers as one byte each: codes, the rows that codes from 1 stand for, and the rest as (place, numbers).

    The 255 most frequent rows of numbers up to 255 have a code; 0 marks the rest.
    """
    scale = 256 ** np.arange(values.shape[1])
    packed = np.where((values <= 255).all(axis=1), values @ scale, 0)
    kinds, kind, times = np.unique(packed, return_inverse=True, return_counts=True)
    often = np.argsort(-times * (kinds > 0), kind="stable")[:255]
    often = often[kinds[often] > 0]
    code = np.zeros(len(kinds), np.uint8)
    code[often] = np.arange(1, len(often) + 1)
    codes = code[kind]
    rest = np.flatnonzero(codes == 0)
    return codes, (kinds[often][:, None] // scale % 256).astype(np.uint8), np.c_[rest, values[rest]]


@dataclass
class Table:
    """Sorted keys with columns of numbers, in files that workers map into memory.

    A key's shard follows from the upper bits of the key itself, or of another that is given with it.
    Unless ``whole``, keys are stored without their last 16 bits: of the absent ones that are looked up in
    a shard of a million, about one in 300 million is then taken for another.
    """

    folder: str
    kind: str
    shards: int
    width: int = 1
    whole: bool = False
    opened: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    def _halves(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = keys.astype(np.uint32) if self.whole else (keys >> np.uint64(16)).astype(np.uint16)
        return (keys >> HALF).astype(np.uint32), rest

    def save(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard under a name of its own, then give it its final name in one step."""
        parts = (*self._halves(keys), *coded(values.reshape(len(keys), -1)))
        for name, data in zip(PARTS, parts, strict=True):
            part = f"{self.folder}/{self.kind}-{shard}-{uuid.uuid4().hex}"
            with open(part, "wb") as f:
                np.save(f, data)
            os.replace(part, f"{self.folder}/{self.kind}-{shard}.{name}.npy")

    def _open(self, shard: int) -> tuple[np.ndarray, ...] | None:
        """Both parts of the keys, and the codes of their values with what the codes mean."""
        if shard not in self.opened:
            path = f"{self.folder}/{self.kind}-{shard}"
            held = os.path.exists(f"{path}.{PARTS[-1]}.npy")
            self.opened[shard] = tuple(np.asarray(np.load(f"{path}.{name}.npy", mmap_mode="r" if name in PARTS[:3] else None)) for name in PARTS) if held else None
        return self.opened[shard]

    def find(self, keys: np.ndarray, by: np.ndarray | None = None, firsts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The values of keys, zeros where a key is absent, and their places in the whole table.

        Places count from each shard's number in ``firsts`` and are ``UNKNOWN`` for absent keys. Keys are
        looked up in order, each once.
        """
        order = np.argsort(keys)
        new = changes(keys[order])
        asked, by = keys[order[new]], (keys if by is None else by)[order[new]]
        values, places = np.zeros((len(asked), self.width), np.int64), np.full(len(asked), UNKNOWN, np.uint32)
        for shard, part in _dealt(by, self.shards):
            if held := self._open(shard):
                at, hit = self._places(asked[part], *held[:2])
                part, at = part[hit], at[hit]
                codes, kinds, large = held[2:]
                code = codes[at]
                rare = code == 0
                values[part[~rare]] = kinds[code[~rare] - 1]
                values[part[rare]] = large[np.searchsorted(large[:, 0], at[rare]), 1:]
                if firsts is not None:
                    places[part] = firsts[shard] + at
        back = np.empty(len(keys), np.int64)
        back[order] = np.cumsum(new) - 1
        return values[back], places[back]

    def _places(self, keys: np.ndarray, uppers: np.ndarray, lowers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where keys stand in a shard, and whether they do."""
        upper, lower = self._halves(keys)
        at = np.minimum(np.searchsorted(uppers, upper), len(uppers) - 1)
        on = np.arange(len(at))
        while len(on):  # keys with the same upper half lie in a row
            on = on[(uppers[at[on]] == upper[on]) & (lowers[at[on]] < lower[on]) & (at[on] + 1 < len(uppers))]
            at[on] += 1
        return at, (uppers[at] == upper) & (lowers[at] == lower)


@dataclass
class Level:
    """What the model knows of n-grams of one length."""

    grams: Table  # by n-gram: count; below the longest length, how many distinct words come before it
    contexts: Table  # by all words but the last: total, and how many distinct followers count 1, 2, more; not for single words
    totals: np.ndarray  # the same four numbers over all n-grams
    discounts: np.ndarray


@dataclass
class Model:
    """The tables and totals that a text's probability needs; ``levels`` go from single words to the longest n-grams."""

    words: Table  # by word hash: count
    firsts: np.ndarray  # number of each shard's first word
    levels: list[Level]
    tokens: int
    types: int

    def log10(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in training and log10 probability; ``starts`` are the texts' first tokens."""
        known, numbers = self.words.find(tokens, firsts=self.firsts)
        rows = grams(numbers, starts, len(self.levels))
        p = np.full(len(tokens), 1 / (self.types + 1))
        for n, level in enumerate(self.levels, 1):
            keys, by = gram_keys(rows[:, -n:])
            count = level.grams.find(keys, by)[0][:, 0]
            context = (level.contexts.find(by)[0] if n > 1 else np.tile(level.totals, (len(keys), 1))).astype(float)
            total = np.maximum(context[:, 0], 1)
            left = np.where(context[:, 0] > 0, context[:, 1:] @ level.discounts[1:] / total, 1)
            p = np.maximum(count - level.discounts[np.minimum(count, 3)], 0) / total + left * p
        return known[:, 0], np.log10(p)


def _token_runs(rows: Iterable[tuple]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """The hashed words of many texts at a time, and where each text starts."""
    held, size = [], 0
    for (text,) in rows:
        held.append(token_hashes(text))
        size += len(held[-1])
        if size >= COUNTED_AT_ONCE:
            yield np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])


def train(docs: DataFrame, folder: str, order: int = 3) -> Model:
    """Count ``docs(text)`` and store the model's tables in ``folder``, a path that every worker has mounted.

    ``order`` is the length of the longest n-grams. Words are counted first, and each gets a number of its
    own. Tasks then count n-grams of numbers and hand on one block per shard; each shard is merged by a task
    of its own, which also hands on the n-grams that are one word shorter. The number of shards is the
    session's number of shuffle partitions. The driver gets only a few totals per shard.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("text").cast("binary"))
    words = Table(folder, "words", shards, whole=True)

    def count_words(rows: Iterator[tuple]) -> Iterable[tuple]:
        for tokens, _ in _token_runs(rows):
            keys, counts = np.unique(tokens, return_counts=True)
            yield from _spread(keys, counts, keys, shards)

    def save_words(rows: Iterator[tuple]) -> Iterable[tuple]:
        for shard, keys, counts in _gathered(rows, np.uint64, 1):
            words.save(shard, keys[:, 0], counts)
            yield shard, len(keys), int(counts.sum())

    counted = map_rows(texts, count_words, BLOCKS, 64).repartition(shards, "shard")
    with shuffles_removed(docs.sparkSession):
        found = map_rows(counted, save_words, "shard int, types long, tokens long").collect()
    sizes = np.zeros(shards, np.int64)
    for row in found:
        sizes[row["shard"]] = row["types"]
    types, tokens = int(sizes.sum()), sum(row["tokens"] for row in found)
    if types + FIRST > 1 << 32:
        raise ValueError(f"{types} different words are more than 32-bit numbers can tell apart")
    firsts = FIRST + np.cumsum(sizes) - sizes

    def count_grams(rows: Iterator[tuple]) -> Iterable[tuple]:
        for run, starts in _token_runs(rows):
            found, counts = summed(grams(words.find(run, firsts=firsts)[1], starts, order))
            yield from _spread(found, counts, gram_keys(found)[1], shards)

    blocks, levels = map_rows(texts, count_grams, BLOCKS, 64), []
    for n in range(order, 0, -1):
        level, totals, blocks = _level(blocks, folder, n, shards)
        levels.insert(0, Level(*level, totals[[0, 1, 2, 5]], discounts(totals[1:5])))
    return Model(words, firsts, levels, tokens, types)


def _level(blocks: DataFrame, folder: str, n: int, shards: int) -> tuple[tuple[Table, Table], np.ndarray, DataFrame]:
    """Merge and store n-grams of length ``n``; returns their tables, totals, and the blocks of the next shorter ones."""
    table, contexts = Table(folder, f"grams{n}", shards), Table(folder, f"contexts{n}", shards, 4)

    def merged(rows: Iterator[tuple]) -> Iterable[tuple]:
        for shard, found, counts in _gathered(rows, np.uint32, n):
            keys, by = gram_keys(found)
            order = np.argsort(keys)
            table.save(shard, keys[order], counts[order])
            yield -1, np.r_[counts.sum(), few(counts), (counts >= 3).sum()].astype(np.int64).tobytes(), b""
            if n > 1:
                starts = np.flatnonzero(changes(by))
                columns = [counts, counts == 1, counts == 2, counts >= 3]
                values = np.stack([np.add.reduceat(c.astype(np.int64), starts) for c in columns], axis=1)
                order = np.argsort(by[starts])
                contexts.save(shard, by[starts][order], values[order])
                # What starts a text has nothing before it to be counted, so its own count stands.
                shorter, before = summed(found[:, 1:], np.where(found[:, 1] == BEFORE, counts, 1))
                yield from _spread(shorter, before, gram_keys(shorter)[1], shards)

    out = written(map_rows(blocks.repartition(shards, "shard"), merged, BLOCKS, 64), f"model-grams{n}", "zstd")
    totals = np.zeros(6, np.int64)
    for row in out.where("shard < 0").collect():
        totals += np.frombuffer(row["rows"], np.int64)
    return (table, contexts), totals, out.where("shard >= 0")


def score(docs: DataFrame, model: Model, at_once: int = 500_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs(doc_id, text)``.

    Scores are log10 probabilities of the whole text and its end: ``base_score`` of single tokens with
    0.1 added to each count, ``score`` of the model. Perplexity is 10 ** (-score / n_tokens).
    """
    floor = np.log10(model.tokens + 0.1 * (model.types + 1))

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        ids, texts, size = [], [], 0
        for doc_id, text in rows:
            ids.append(doc_id)
            texts.append(token_hashes(text))
            size += len(texts[-1])
            if size >= at_once:
                yield from scored(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield from scored(ids, texts)

    def scored(ids: list, texts: list[np.ndarray]) -> Iterable[tuple]:
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        counts, logs = model.log10(np.concatenate(texts), starts)
        known = (counts > 0).astype(np.int64)
        sums = [np.add.reduceat(c, starts).tolist() for c in (known, np.log10(counts + 0.1) - floor, logs)]
        for doc_id, n, n_known, base, own in zip(ids, lengths.tolist(), *sums, strict=True):
            yield doc_id, n, n_known, model.tokens, base, own

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_rows(docs.select("doc_id", F.col("text").cast("binary")), run, schema)


def model_folder(docs: DataFrame) -> str:
    """A new folder under ``spark.checkpoint.dir``, as a path; the folder must be mounted on every worker."""
    path = work_folder(docs.sparkSession, "language-model")
    if "://" in path.removeprefix("file://"):
        raise ValueError(f"memory-mapped tables need a mounted folder, not {path}")
    path = "/" + path.removeprefix("file:").lstrip("/")
    os.makedirs(path)
    return path


def language_model_scores(docs: DataFrame, folds: int = 10, order: int = 3) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of ``order`` words trained on those outside fold 0.

    Rows of fold 0 have held_out true. Null texts count as empty: one end token. Rows without doc_id are
    scored, and teach nothing.
    """
    model = train(docs.where(fold(F.col("doc_id"), folds) != 0), model_folder(docs), order)
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(False)).alias("held_out")
    return score(docs, model).select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
