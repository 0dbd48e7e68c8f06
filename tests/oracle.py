"""Compare a Spark query with its DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = [
    "tweet_dump", "tweet_batch", "dump_lines", "tagged_tokens", "pos_lexicon",
    "stop_words", "stored_top_lists", "report_requests",
]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def duck_rows(folder: str, sql: str, map_columns=(), views=None):
    con = duckdb.connect()
    for name, pdf in (views or {}).items():
        con.register(name, pdf)
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    out = []
    for r in rows:
        vals = []
        for c, v in zip(cols, r):
            if c in map_columns and isinstance(v, dict):
                v = tuple(sorted(v.items()))
            vals.append(norm(v))
        out.append(tuple(vals))
    return cols, out


def spark_rows(df, map_columns=()):
    cols = df.columns
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if c in map_columns and isinstance(v, dict):
                v = tuple(sorted(v.items()))
            vals.append(norm(v))
        out.append(tuple(vals))
    return cols, out


def assert_same(df, folder, sql, map_columns=(), views=None):
    s_cols, s_rows = spark_rows(df, map_columns)
    d_cols, d_rows = duck_rows(folder, sql, map_columns, views)
    assert s_cols == list(d_cols), (s_cols, d_cols)
    sc, dc = Counter(s_rows), Counter(d_rows)
    only_s = list((sc - dc).elements())[:5]
    only_d = list((dc - sc).elements())[:5]
    assert sc == dc, f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; only spark: {only_s}; only duckdb: {only_d}"
