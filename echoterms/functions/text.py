"""Column expressions for post text: link removal, tokens, sentences and ASCII folding.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link is 'https:' in any letter case plus the run of characters after it that are no white space, Unicode's included.
URL_PATTERN = r"(?i)https:[^\s\p{IsWhite_Space}]*"
# A token is a maximal run of Unicode letters, Unicode digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# A sentence starts with a character other than . ! ? or white space and runs to the next . ! or ?
SENTENCE_PATTERN = r"[^.!?\s\p{IsWhite_Space}][^.!?]*"
# A token is punctuation when it holds no letter, digit or underscore.
WORDLIKE_PATTERN = r"[\p{L}\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text: Column | str, pattern: str = URL_PATTERN) -> Column:
    """Delete https links; http links and the surrounding white space stay."""
    return F.regexp_replace(_col(text), pattern, "")


def tokens(text: Column | str) -> Column:
    """Word tokens of a text, in order, case kept; null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def post_tokens(text: Column | str) -> Column:
    """Tokens of a post after link removal."""
    return tokens(strip_urls(text))


def sentence_count(text: Column | str) -> Column:
    """Number of sentences in a text; null or empty text gives 0."""
    return F.regexp_count(F.coalesce(_col(text), F.lit("")), F.lit(SENTENCE_PATTERN)).cast("int")


def is_wordlike(token: Column | str) -> Column:
    """True when a token holds a letter, digit or underscore (so it is not punctuation)."""
    return _col(token).rlike(WORDLIKE_PATTERN)


# Letters without a canonical decomposition that still have a fixed ASCII spelling.
FOLD_EXPANSIONS = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L", "đ": "d", "ð": "d", "Đ": "D", "þ": "th", "Þ": "Th",
}
# After folding, drop every non-ASCII character that is not a letter or digit.
FOLD_DROP_PATTERN = r"[^\x00-\x7F\p{L}\p{N}]"


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """One-to-one fold pairs, built by rule from the Unicode database.

    A character maps to an ASCII letter when its canonical decomposition is that
    letter followed only by combining marks (é to e, Ć to C). Single-letter entries
    of ``FOLD_EXPANSIONS`` are added, so that ``translate`` handles them in the same pass.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if len(decomposed) < 2:
            continue
        base, marks = decomposed[0], decomposed[1:]
        if base.isascii() and base.isalpha() and all(unicodedata.category(m).startswith("M") for m in marks):
            src.append(ch)
            dst.append(base)
    for ch, out in FOLD_EXPANSIONS.items():
        if len(out) == 1:
            src.append(ch)
            dst.append(out)
    return "".join(src), "".join(dst)


def ascii_fold(text: Column | str) -> Column:
    """Fold Latin letters to ASCII, keep other scripts' letters and digits, drop the rest.

    Case and white space are kept and null stays null. Folding is idempotent. Text of as many
    bytes as characters is ASCII already and returned as it is.
    """
    text = out = _col(text)
    for ch, rep in FOLD_EXPANSIONS.items():
        if len(rep) > 1:
            out = F.replace(out, F.lit(ch), F.lit(rep))
    src, dst = fold_table()
    out = F.translate(out, src, dst)
    return F.when(F.octet_length(text) == F.char_length(text), text).otherwise(F.regexp_replace(out, FOLD_DROP_PATTERN, ""))


def frequencies(tokens_col: Column) -> Column:
    """A map from each token of an array to how often it occurs there, in order of first occurrence.

    Tokens are sorted, so that equal ones form runs; a run's length is the distance to the start of the next.
    """

    def runs(found: Column) -> Column:
        """Where runs of equal tokens start, and the end of the last."""
        size, token = F.size(found), lambda i: F.get(found, i)["token"]
        return F.filter(F.sequence(F.lit(0), size), lambda i: (i == 0) | (i == size) | (token(i) != token(i - 1)))

    def counted(found: Column, starts: Column) -> Column:
        def entry(i: Column, end: Column) -> Column:
            first = F.get(found, i)
            return F.struct(first["at"].alias("at"), first["token"].alias("token"), (end - i).cast("bigint").alias("n"))

        entries = F.zip_with(F.slice(starts, 1, F.size(starts) - 1), F.slice(starts, 2, F.size(starts)), entry)
        return F.map_from_entries(F.transform(F.sort_array(entries), lambda e: F.struct(e["token"], e["n"])))

    placed = F.transform(tokens_col, lambda token, at: F.struct(token.alias("token"), at.alias("at")))
    return _with_value(F.sort_array(placed), lambda found: _with_value(runs(found), lambda starts: counted(found, starts)))


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ngrams(tokens_col: Column, n: int) -> Column:
    """All runs of ``n`` consecutive tokens, joined by single spaces, in order."""
    size = F.size(tokens_col)
    idx = F.sequence(F.lit(1), size - n + 1)
    gram = lambda i: F.concat_ws(" ", *[F.get(tokens_col, i - 1 + k) for k in range(n)])
    return F.when(size >= n, F.transform(idx, gram)).otherwise(
        F.array().cast("array<string>")
    )
