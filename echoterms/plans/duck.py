"""Building blocks of the DuckDB reference SQL that tests compare the Spark queries with.

Each query module keeps its reference SQL as a top-level constant next to the query;
those constants are composed from the fragments here. Input tables are DuckDB views
named after the tables.
"""

from __future__ import annotations

from ..functions.text import FOLD_EXPANSIONS, fold_table


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def parse_time(col: str) -> str:
    """The UTC instant (naive TIMESTAMP) of a post time text, or NULL."""
    stream = r"[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}"
    iso = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{stream}') "
        f"THEN try_strptime(substr({col}, 5), '%b %d %H:%M:%S %z %Y') "
        f"WHEN regexp_full_match({col}, '{iso}') "
        f"THEN try_strptime(regexp_replace({col}, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END "
        f"AT TIME ZONE 'UTC')"
    )


def fold(col: str) -> str:
    """ASCII folding by the same rule as the Spark expression."""
    out = col
    for ch, rep in FOLD_EXPANSIONS.items():
        if len(rep) > 1:
            out = f"replace({out}, {_q(ch)}, {_q(rep)})"
    src, dst = fold_table()
    out = f"translate({out}, {_q(src)}, {_q(dst)})"
    return f"regexp_replace({out}, '[^\\x00-\\x7F\\p{{L}}\\p{{N}}]', '', 'g')"


def strip_urls(col: str) -> str:
    return f"regexp_replace({col}, '(?i)https:\\S*', '', 'g')"


def tokens(col: str) -> str:
    return f"regexp_extract_all(coalesce({col}, ''), '[\\p{{L}}\\p{{N}}_]+')"


def sentence_count(col: str) -> str:
    return f"CAST(len(regexp_extract_all(coalesce({col}, ''), '[^.!?\\s][^.!?]*')) AS INTEGER)"


def base_bucket(col: str) -> str:
    d = f"({col} - DATE '2006-03-21')"
    return f"CAST({col} - CAST(((({d} % 30) + 30) % 30) AS INTEGER) AS DATE)"


def classified(table: str = "tweet_dump") -> str:
    """Every raw row with its clean fields and rejection reason (NULL when clean)."""
    ts = parse_time("created_at")
    name = fold('"user".name')
    return f"""
    SELECT *, CAST(creation_timestamp AS DATE) AS creation_date FROM (
      SELECT id AS tid, "user".id AS uid, {name} AS user_name, text AS tweet, created_at,
             {ts} AS creation_timestamp,
             coalesce(retweet_count, 0) AS retweet_count, coalesce(favorite_count, 0) AS favorite_count,
             CASE WHEN "delete" IS NOT NULL THEN 'delete_notice'
                  WHEN "user" IS NULL OR "user".id IS NULL OR "user".name IS NULL OR text IS NULL
                       OR created_at IS NULL THEN 'missing_field'
                  WHEN {ts} IS NULL THEN 'bad_time'
                  WHEN length({name}) = 0 THEN 'blank_name' END AS reason,
             "user".followers_count AS followers_count, "user".friends_count AS friends_count,
             "user".time_zone AS time_zone, lang, place, entities
      FROM {table})"""


def clean(table: str = "tweet_dump") -> str:
    """Clean posts of a raw table, with a few raw fields carried along."""
    return f"SELECT * FROM ({classified(table)}) WHERE reason IS NULL"


# JSON-lines fields, read the way the Spark JSON parser reads them: a line is a record
# only when it is a JSON object, and a field of the wrong type is null.
LINE_IS_OBJECT = "(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"


def json_long(path: str) -> str:
    return (
        f"CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(line, '{path}') AS BIGINT) END"
    )


def json_text(path: str) -> str:
    return (
        f"CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line, '{path}') NOT IN ('NULL') "
        f"THEN json_extract_string(line, '{path}') END"
    )


def json_present(path: str) -> str:
    """Whether a valid JSON line has a non-null value at ``path``."""
    return f"(CASE WHEN NOT json_valid(line) THEN false ELSE coalesce(json_type(line, '{path}'), 'NULL') <> 'NULL' END)"
