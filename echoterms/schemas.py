"""Declared schemas of the raw post capture and of the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("created_at", T.StringType()),
    ]
)

ENTITIES = T.StructType(
    [
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
        T.StructField(
            "media",
            T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("type", T.StringType())])),
        ),
        T.StructField("urls", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
    ]
)

PLACE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

DELETE = T.StructType(
    [
        T.StructField(
            "status",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType())]),
        )
    ]
)

# The raw post as captured from the stream; every field may be null.
RAW_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("user", USER),
        T.StructField("entities", ENTITIES),
        T.StructField("place", PLACE),
        T.StructField("delete", DELETE),
    ]
)

# The JSON-lines form adds a few fields that the jobs may read.
RAW_POST_JSON = T.StructType(
    RAW_POST.fields
    + [
        T.StructField("id_str", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField(
            "extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])
        ),
    ]
)


def ranked_list_type(term_field: str) -> T.ArrayType:
    """A ranked list of ``(term, count)`` pairs; list order carries the rank."""
    return T.ArrayType(
        T.StructType([T.StructField(term_field, T.StringType()), T.StructField("count", T.LongType())]),
        containsNull=False,
    )


WORD_LIST = ranked_list_type("word")
ENTITY_LIST = ranked_list_type("entity")

# The eight list columns of the result tables, in their stored order.
LIST_COLUMNS = [
    ("rt_word_list", "rt", "word", "total"),
    ("rt_entity_list", "rt", "entity", "total"),
    ("fav_word_list", "fav", "word", "total"),
    ("fav_entity_list", "fav", "entity", "total"),
    ("rt_word_occur_list", "rt", "word", "occurrences"),
    ("rt_entity_occur_list", "rt", "entity", "occurrences"),
    ("fav_word_occur_list", "fav", "word", "occurrences"),
    ("fav_entity_occur_list", "fav", "entity", "occurrences"),
]
LIST_NAMES = [c for c, *_ in LIST_COLUMNS]


def list_type_for(column: str) -> T.ArrayType:
    return WORD_LIST if "_word_" in column else ENTITY_LIST


ALL_TIME_TABLE = T.StructType(
    [T.StructField("uid", T.LongType()), T.StructField("user_name", T.StringType())]
    + [T.StructField(c, list_type_for(c)) for c in LIST_NAMES]
)
