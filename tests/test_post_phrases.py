"""Text analysis on a few posts whose answers are known."""

import pytest
from echoterms.plans import text
from echoterms.schemas import RAW_POST

WHEN = "Tue Feb 07 12:54:27 +0000 2012"
# Made-up posts for the test: (id, user id, retweets, text).
POSTS = [
    (1, 1, 10, "The dogs, the dogs, a cat."),
    (2, 1, 25, "The dogs! A cat? https://t.co/x"),
    (3, 1, 7, "https://t.co/only"),
    (4, 2, 3, "A cat."),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("posts"))
    rows = [
        {"id": i, "created_at": WHEN, "text": t, "retweet_count": rt, "favorite_count": 0, "user": {"id": u, "name": f"Name {u}", "screen_name": f"n{u}"}}
        for i, u, rt, t in POSTS
    ]
    spark.createDataFrame(rows, RAW_POST).write.parquet(f"{root}/tweet_dump.parquet")
    lexicon = [("dogs", "NNS", 5), ("cat", "NN", 5)]
    spark.createDataFrame(lexicon, "token string, tag string, freq bigint").write.parquet(f"{root}/pos_lexicon.parquet")
    spark.createDataFrame([("the",), ("a",)], "word string").write.parquet(f"{root}/stop_words.parquet")
    return root


def test_text_analysis(spark, folder):
    """Plain singular nouns are no keywords; phrases keep their letter case; the lexicon table lacks "the" and "a"."""
    found = {r.tid: (r.sentence_count, r.word_list, r.entity_list) for r in text.analyze_text(spark, folder).collect()}
    assert found == {
        1: (1, ["dog", "dog"], ["The dogs", "the dogs", "a cat"]),
        2: (2, ["dog"], ["The dogs", "A cat"]),
        3: (0, [], []),
        4: (1, [], ["A cat"]),
    }
