"""English stems for the corpus vocabulary.

The vocabulary job is Spark work: distinct tokens are found with a shuffle, stemmed
once each, and the ``(token, stem)`` table is joined back wherever stems are needed.
Only the per-word rule, the Snowball English ("Porter2") algorithm of Porter (2001),
runs in Python, inside an Arrow-batched pandas UDF over distinct words.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOWELS = set("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = set("cdeghkmnrt")
# Whole-word forms the algorithm defines outright.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left as they are once step 1a has run.
EXCEPTIONS_AFTER_1A = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}
# Prefixes after which region R1 starts.
R1_PREFIXES = ("gener", "commun", "arsen")
STEP2 = [
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"), ("iveness", "ive"),
    ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"), ("entli", "ent"), ("ation", "ate"),
    ("alism", "al"), ("aliti", "al"), ("ousli", "ous"), ("iviti", "ive"), ("fulli", "ful"),
    ("enci", "ence"), ("anci", "ance"), ("abli", "able"), ("izer", "ize"), ("ator", "ate"),
    ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
]
STEP3 = [
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
]
STEP4 = [
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous",
    "ive", "ize", "ion", "al", "er", "ic",
]


def _is_vowel(ch: str) -> bool:
    return ch in VOWELS


def _region_after(word: str, start: int) -> int:
    for i in range(start + 1, len(word)):
        if not _is_vowel(word[i]) and _is_vowel(word[i - 1]):
            return i + 1
    return len(word)


def _regions(word: str) -> tuple[int, int]:
    r1 = next((len(p) for p in R1_PREFIXES if word.startswith(p)), None)
    if r1 is None:
        r1 = _region_after(word, 0)
    return r1, _region_after(word, r1)


def _short_syllable_end(word: str) -> bool:
    n = len(word)
    if n == 2:
        return _is_vowel(word[0]) and not _is_vowel(word[1])
    if n >= 3:
        return (
            not _is_vowel(word[-3])
            and _is_vowel(word[-2])
            and not _is_vowel(word[-1])
            and word[-1] not in "wxY"
        )
    return False


def _has_vowel(part: str) -> bool:
    return any(_is_vowel(c) for c in part)


def _longest(word: str, suffixes) -> str | None:
    for s in sorted(suffixes, key=len, reverse=True):
        if word.endswith(s):
            return s
    return None


def stem(token: str | None) -> str | None:
    """The Snowball English stem of a token, in lower case."""
    if token is None:
        return None
    word = token.lower()
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    if word.startswith("'"):
        word = word[1:]
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or _is_vowel(chars[i - 1])):
            chars[i] = "Y"
    word = "".join(chars)
    r1, r2 = _regions(word)

    # Step 0: possessive endings.
    suf = _longest(word, ("'s'", "'s", "'"))
    if suf:
        word = word[: -len(suf)]

    # Step 1a: plural endings.
    suf = _longest(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suf == "sses":
        word = word[:-2]
    elif suf in ("ied", "ies"):
        word = word[:-3] + ("i" if len(word) > 4 else "ie")
    elif suf == "s" and _has_vowel(word[:-2]):
        word = word[:-1]
    if word in EXCEPTIONS_AFTER_1A:
        return word

    # Step 1b: past tense and gerunds.
    suf = _longest(word, ("eedly", "ingly", "edly", "eed", "ing", "ed"))
    if suf in ("eed", "eedly"):
        if len(word) - len(suf) >= r1:
            word = word[: -len(suf)] + "ee"
    elif suf and _has_vowel(word[: -len(suf)]):
        word = word[: -len(suf)]
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word.endswith(DOUBLES):
            word = word[:-1]
        elif r1 >= len(word) and _short_syllable_end(word):
            word += "e"

    # Step 1c: final y after a consonant.
    if len(word) > 2 and word[-1] in "yY" and not _is_vowel(word[-2]):
        word = word[:-1] + "i"

    # Step 2.
    suf = _longest(word, [s for s, _ in STEP2])
    if suf and len(word) - len(suf) >= r1:
        rep = dict(STEP2)[suf]
        if suf == "ogi":
            if word[:-3].endswith("l"):
                word = word[:-3] + rep
        elif suf == "li":
            if len(word) >= 3 and word[-3] in LI_ENDINGS:
                word = word[:-2]
        else:
            word = word[: -len(suf)] + rep

    # Step 3.
    suf = _longest(word, [s for s, _ in STEP3])
    if suf and len(word) - len(suf) >= r1:
        if suf == "ative":
            if len(word) - len(suf) >= r2:
                word = word[:-5]
        else:
            word = word[: -len(suf)] + dict(STEP3)[suf]

    # Step 4.
    suf = _longest(word, STEP4)
    if suf and len(word) - len(suf) >= r2:
        if suf == "ion":
            if word[:-3].endswith(("s", "t")):
                word = word[:-3]
        else:
            word = word[: -len(suf)]

    # Step 5.
    if word.endswith("e"):
        if len(word) - 1 >= r2 or (len(word) - 1 >= r1 and not _short_syllable_end(word[:-1])):
            word = word[:-1]
    elif word.endswith("l"):
        if len(word) - 1 >= r2 and word[:-1].endswith("l"):
            word = word[:-1]

    return word.replace("Y", "y")


def stem_series(tokens: pd.Series) -> pd.Series:
    """Stems of a batch of words; repeated words in a batch are stemmed once."""
    cache: dict[str, str | None] = {}
    return tokens.map(lambda t: cache.setdefault(t, stem(t)) if t is not None else None)


def stem_column(token):
    """Column of stems, computed in Arrow batches by a pandas UDF.

    The UDF is declared non-deterministic only to fence it in: otherwise the optimizer
    infers filters on the stem (from the stop-word anti-join) and evaluates the Python
    call on every token row instead of once per distinct word.
    """
    return F.pandas_udf(stem_series, T.StringType()).asNondeterministic()(token)


def stem_vocabulary(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """One ``(token, stem)`` row per distinct token of ``tokens``."""
    vocab = tokens.select(F.col(token_col).alias("token")).where(F.col("token").isNotNull()).distinct()
    return vocab.select("token", stem_column(F.col("token")).alias("stem"))
