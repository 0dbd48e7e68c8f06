"""Keywords and noun phrases from tagged tokens, checked against hand cases and a brute force."""

import random

from pyspark.sql import functions as F

from echoterms.operators import terms as tm


def tagged(spark, items, tid=1):
    rows = [(tid, i, tok, tag) for i, (tok, tag) in enumerate(items)]
    return spark.createDataFrame(rows, "tid bigint, pos int, token string, tag string")


def pairs(text):
    return [tuple(p.rsplit("/", 1)) for p in text.split()]


def phrases(spark, text, punct=False):
    df = tm.noun_phrases(tagged(spark, pairs(text)), keep_punctuation=punct)
    return [r["phrase"] for r in df.orderBy("pos").collect()]


def test_noun_phrases_hand_cases(spark):
    assert phrases(spark, "this/DT is/VBZ a/DT yellow/JJ dog/NN and/CC the/DT White/NNP House/NNP") == [
        "a yellow dog", "the White House"
    ]
    assert phrases(spark, "the/DT big/JJ") == []
    assert phrases(spark, "rain/NN ./. snow/NN") == ["rain snow"]
    assert phrases(spark, "rain/NN ./. snow/NN", punct=True) == ["rain", "snow"]
    assert phrases(spark, "wow/UH ,/, the/DT dog/NN", punct=True) == ["the dog"]
    assert phrases(spark, "Crème/NN brûlée/NN") == ["Creme brulee"]


def test_null_tags_match_nothing(spark):
    df = tagged(spark, [("a", "DT"), ("dog", None), ("cat", "NN")])
    assert [r["phrase"] for r in tm.noun_phrases(df).collect()] == ["cat"]


def greedy(items, punct):
    """Reference chunker: scan tokens left to right and take the longest DT? JJ* NN+ match."""
    def wordlike(tok):
        return any(ch.isalnum() or ch == "_" for ch in tok)

    seq = [(t, g if wordlike(t) else None) for t, g in items if punct or wordlike(t)]
    out, i = [], 0
    while i < len(seq):
        j = i
        if seq[j][1] == "DT":
            j += 1
        while j < len(seq) and (seq[j][1] or "").startswith("JJ"):
            j += 1
        k = j
        while k < len(seq) and (seq[k][1] or "").startswith("NN"):
            k += 1
        if k > j:
            out.append(" ".join(t for t, _ in seq[i:k]))
            i = k
        else:
            i += 1
    return out


def test_noun_phrases_match_brute_force(spark):
    rng = random.Random(7)
    tags = ["DT", "JJ", "JJR", "NN", "NNS", "NNP", "VB", "IN", ".", ",", None]
    docs = {}
    for tid in range(200):
        n = rng.randint(0, 14)
        items = []
        for i in range(n):
            tag = rng.choice(tags)
            tok = tag if tag in (".", ",") else f"w{tid}x{i}"
            items.append((tok, tag))
        docs[tid] = items
    rows = [(tid, i, t, g) for tid, items in docs.items() for i, (t, g) in enumerate(items)]
    df = spark.createDataFrame(rows, "tid bigint, pos int, token string, tag string")
    for punct in (False, True):
        got = {}
        for r in tm.noun_phrases(df, keep_punctuation=punct).collect():
            got.setdefault(r["tid"], []).append((r["pos"], r["phrase"]))
        for tid, items in docs.items():
            assert [p for _, p in sorted(got.get(tid, []))] == greedy(items, punct), (tid, items)


def test_keywords(spark):
    # Made-up tagged post for the test.
    df = tagged(spark, pairs("The/DT dog/NN dogs/NNS very/RB running/VBG ,/, Ærø/NNP"))
    stops = spark.createDataFrame([("the",), ("dog",)], "word string")
    got = [r["keyword"] for r in tm.keywords(df, stops).orderBy("pos").collect()]
    assert got == ["veri", "run", "aero"]


def test_keyword_stop_test_after_stemming(spark):
    df = tagged(spark, pairs("dogs/NNS very/RB"))
    stops = spark.createDataFrame([("dogs",), ("very",)], "word string")
    assert [r["keyword"] for r in tm.keywords(df, stops).orderBy("pos").collect()] == ["dog", "veri"]


def test_term_counts(spark):
    kw = spark.createDataFrame([(1, 0, "a"), (1, 1, "a"), (2, 0, "b")], "tid bigint, pos int, keyword string")
    ph = spark.createDataFrame([(1, 0, "x y")], "tid bigint, pos int, phrase string")
    got = {(r["tid"], r["kind"], r["term"]): r["n"] for r in tm.term_counts(kw, ph).collect()}
    assert got == {(1, "word", "a"): 2, (2, "word", "b"): 1, (1, "entity", "x y"): 1}
    assert tm.term_counts(None, ph).where(F.col("kind") == "word").count() == 0
