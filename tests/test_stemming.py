"""The Snowball English stemmer on fixed word pairs."""

import pytest

from echoterms.operators.stemming import stem, stem_vocabulary

# Word pairs from the published Snowball English (Porter2) algorithm's behaviour.
PAIRS = {
    "running": "run",
    "very": "veri",
    "dogs": "dog",
    "news": "news",
    "early": "earli",
    "caresses": "caress",
    "ponies": "poni",
    "ties": "tie",
    "cats": "cat",
    "agreed": "agre",
    "hopping": "hop",
    "hoping": "hope",
    "happy": "happi",
    "generously": "generous",
    "communication": "communic",
    "relational": "relat",
    "conditional": "condit",
    "digitizer": "digit",
    "hopeful": "hope",
    "goodness": "good",
    "electrical": "electr",
    "adjustment": "adjust",
    "dependent": "depend",
    "adoption": "adopt",
    "controlling": "control",
    "rolling": "roll",
    "skies": "sky",
    "dying": "die",
    "proceed": "proceed",
    "cried": "cri",
    "cry": "cri",
    "by": "by",
    "say": "say",
    "knightly": "knight",
    "sky": "sky",
    "Running": "run",
    "2017": "2017",
    "café": "café",
}


@pytest.mark.parametrize("word,expected", sorted(PAIRS.items()))
def test_pairs(word, expected):
    assert stem(word) == expected


def test_stem_is_lower_case_and_depends_on_lower_case():
    for w in ["Dogs", "DOGS", "dogs"]:
        assert stem(w) == "dog"


def test_vocabulary_job(spark):
    # Made-up tokens for the test, with repeats across rows.
    df = spark.createDataFrame([("Dogs",), ("dogs",), ("running",), ("dogs",), (None,)], "token string")
    got = {r["token"]: r["stem"] for r in stem_vocabulary(df).collect()}
    assert got == {"Dogs": "dog", "dogs": "dog", "running": "run"}
