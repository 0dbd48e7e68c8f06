"""From raw captured posts to the validated post table that every job starts from.

Cleaning is one projection: each raw row gets the first reason it is rejected for,
or none. Clean posts and quarantined rows are the two halves of that projection, so
together they account for every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ascii_fold
from ..functions.time import parse_post_time, utc_date

LEAN_POST_COLUMNS = ["tid", "uid", "user_name", "tweet", "creation_time", "retweet_count", "favorite_count"]
CLEAN_POST_COLUMNS = [
    "tid",
    "uid",
    "user_name",
    "tweet",
    "creation_timestamp",
    "creation_date",
    "retweet_count",
    "favorite_count",
]

# Where each lean field comes from in the raw record; other networks can pass their own mapping.
DEFAULT_FIELD_MAP = {
    "tid": "id",
    "uid": "user.id",
    "user_name": "user.name",
    "tweet": "text",
    "creation_time": "created_at",
    "retweet_count": "retweet_count",
    "favorite_count": "favorite_count",
}

REQUIRED_FIELDS = ["uid", "tweet", "creation_time", "user_name"]


def project_posts(raw: DataFrame, field_map: dict[str, str] | None = None) -> DataFrame:
    """The lean post fields by name; nothing is filtered or changed."""
    fields = field_map or DEFAULT_FIELD_MAP
    return raw.select(*[F.col(src).alias(dst) for dst, src in fields.items()])


def drop_incomplete(lean: DataFrame) -> DataFrame:
    """Keep posts whose author id, author name, text and time text are all present."""
    return lean.dropna(subset=REQUIRED_FIELDS)


def _reason(raw_delete: Column, lean_ok: Column, ts: Column, folded: Column) -> Column:
    return (
        F.when(raw_delete.isNotNull(), F.lit("delete_notice"))
        .when(~lean_ok, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(F.length(folded) == 0, F.lit("blank_name"))
    )


def classify_posts(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every raw row with its clean fields and the first reason it is rejected for.

    ``reason`` is null for clean rows. ``extra`` names raw columns to carry along.
    """
    ts = parse_post_time(F.col("created_at"))
    folded = ascii_fold(F.col("user.name"))
    complete = (
        F.col("user").isNotNull()
        & F.col("user.id").isNotNull()
        & F.col("user.name").isNotNull()
        & F.col("text").isNotNull()
        & F.col("created_at").isNotNull()
    )
    carried = [F.col(c) for c in (extra or [])]
    return (
        raw.select(
            F.col("id").alias("tid"),
            F.col("user.id").alias("uid"),
            folded.alias("user_name"),
            F.col("text").alias("tweet"),
            F.col("created_at"),
            ts.alias("creation_timestamp"),
            F.coalesce(F.col("retweet_count"), F.lit(0).cast("bigint")).alias("retweet_count"),
            F.coalesce(F.col("favorite_count"), F.lit(0).cast("bigint")).alias("favorite_count"),
            _reason(F.col("delete"), complete, ts, folded).alias("reason"),
            *carried,
        )
        .withColumn("creation_date", utc_date("creation_timestamp"))
    )


def clean_posts(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Validated posts: required fields present, time parsed to UTC, name folded, counts defaulted.

    Repeated rows and ids stay: a re-capture is another observation of engagement.
    The plain null tests come first, so that the Parquet scan can skip data by them.
    """
    present = (
        F.col("delete").isNull()
        & F.col("user.id").isNotNull()
        & F.col("user.name").isNotNull()
        & F.col("text").isNotNull()
        & F.col("created_at").isNotNull()
    )
    return (
        classify_posts(raw.where(present), extra)
        .where(F.col("reason").isNull())
        .select(*CLEAN_POST_COLUMNS, *(extra or []))
    )


def quarantine_posts(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning rejects, with the first reason."""
    return classify_posts(raw).where(F.col("reason").isNotNull()).select("tid", "uid", "created_at", "reason")


def fill_missing(raw: DataFrame) -> DataFrame:
    """Flatten non-delete rows and replace every null by a sentinel (-1, 'n/a', false, [])."""
    ints = {
        "tid": "id",
        "uid": "user.id",
        "followers_count": "user.followers_count",
        "friends_count": "user.friends_count",
        "retweet_count": "retweet_count",
        "favorite_count": "favorite_count",
    }
    strings = {
        "user_name": "user.name",
        "tweet": "text",
        "time_zone": "user.time_zone",
        "lang": "lang",
        "city_name": "place.name",
        "country_name": "place.country",
    }
    order = [
        "tid", "uid", "user_name", "tweet", "time_zone", "followers_count", "friends_count",
        "retweet_count", "favorite_count", "lang", "city_name", "country_name",
    ]
    exprs = {k: F.coalesce(F.col(v), F.lit(-1).cast("bigint")) for k, v in ints.items()}
    exprs.update({k: F.coalesce(F.col(v), F.lit("n/a")) for k, v in strings.items()})
    return raw.where(F.col("delete").isNull()).select(
        *[exprs[c].alias(c) for c in order],
        F.coalesce(F.size(F.col("entities.media")) > 0, F.lit(False)).alias("media_attached"),
        F.coalesce(
            F.transform(F.col("entities.hashtags"), lambda h: F.coalesce(h["text"], F.lit("n/a"))),
            F.array().cast("array<string>"),
        ).alias("hashtags"),
    )


def seeded_engagement(posts: DataFrame) -> DataFrame:
    """Reproducible stand-in counts per distinct post id, for dumps without trusted counts.

    h is the first 8 hex digits of md5(decimal tid), unsigned. Retweets are 100 to 1000;
    favourites are the retweets offset by -100 to 300.
    """
    h = F.conv(F.substring(F.md5(F.col("tid").cast("string")), 1, 8), 16, 10).cast("bigint")
    rt = F.lit(100) + F.pmod(h, F.lit(901))
    fav = rt - F.lit(100) + F.pmod(F.floor(h / 901), F.lit(401))
    return (
        posts.where(F.col("tid").isNotNull())
        .select("tid")
        .distinct()
        .select("tid", rt.cast("bigint").alias("retweet_count"), fav.cast("bigint").alias("favorite_count"))
    )


def with_seeded_engagement(posts: DataFrame) -> DataFrame:
    """Replace the stored counts by the seeded ones, computed per row from the tid."""
    h = F.conv(F.substring(F.md5(F.col("tid").cast("string")), 1, 8), 16, 10).cast("bigint")
    rt = (F.lit(100) + F.pmod(h, F.lit(901))).cast("bigint")
    fav = (rt - F.lit(100) + F.pmod(F.floor(h / 901), F.lit(401))).cast("bigint")
    return posts.withColumn("retweet_count", F.coalesce(rt, F.lit(0).cast("bigint"))).withColumn(
        "favorite_count", F.coalesce(fav, F.lit(0).cast("bigint"))
    )
