"""A session, and small made-up documents with the odd rows that every operator must bear."""

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from echoterms.session import local_session

PASSAGE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=4, shuffle_partitions=4, app="llm-tests")


@pytest.fixture(scope="session")
def odd_rows():
    """Texts invented for the tests: nulls, blanks, copies, near copies, shared passages, accents and one very long text."""
    long = " ".join(f"w{i * i % 977}x{i % 13}" for i in range(20_000))
    return [
        (7, None), (3, None), (5, ""), (11, " \n\t "), (2, "One"), (4, "one"), (6, "a b"),
        (20, f"intro one {PASSAGE} tail"), (21, f"{PASSAGE} other end"), (22, f"x {PASSAGE}"), (23, PASSAGE.replace("word30", "changed")),
        (30, "Éa È　b   c\x0bd\x0ce"), (31, "Éa È　b   c d e "), (32, long), (33, long), (34, long + " more"), (35, f"{PASSAGE}\n{PASSAGE}"),
        (40, "same line of text that repeats here\nfirst own line of this document\n\nlast"), (41, "same line of text that repeats here\nanother own line, nothing shared"), (42, "same line of text that repeats here!\n  "),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows as documents, with columns whose names the operators use themselves."""
    rows = [(i, t, "en", "src", i, 1, "k") for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label int, key string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
