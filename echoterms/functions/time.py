"""Column expressions for post times and fixed-day buckets.

Results never depend on the session time zone: the offset in the text gives the
instant, and the UTC date and hour are derived from epoch seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Www Mmm dd HH:mm:ss +hhmm yyyy'; the weekday is not checked.
STREAM_TIME_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
STREAM_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"
# ISO 8601 with seconds and either 'Z' or a '+hh:mm' / '-hh:mm' offset.
ISO_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# The global anchor of the 30-day buckets.
BASE_ANCHOR = dt.date(2006, 3, 21)
BUCKET_DAYS = 30

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_time(text: Column | str) -> Column:
    """The UTC instant of a post time text, or null when it is not one of the two forms."""
    s = _col(text)
    stream = F.try_to_timestamp(F.substring(s, 5, 64), F.lit(STREAM_TIME_FORMAT))
    iso = F.try_to_timestamp(s, F.lit(ISO_TIME_FORMAT))
    return F.when(s.rlike(STREAM_TIME_SHAPE), stream).when(s.rlike(ISO_TIME_SHAPE), iso)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour (0 to 23) of an instant."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def fixed_day_bucket(date: Column | str, anchor: Column | dt.date, days: int) -> Column:
    """Round a date down to a multiple of ``days`` counted from ``anchor``.

    Dates before the anchor round down too, because the remainder is never negative.
    """
    a = F.lit(anchor) if isinstance(anchor, dt.date) else anchor
    d = _col(date)
    return F.date_sub(d, F.pmod(F.datediff(d, a), F.lit(days)))


def base_bucket(date: Column | str) -> Column:
    """The 30-day bucket of a date, counted from the global anchor."""
    return fixed_day_bucket(date, BASE_ANCHOR, BUCKET_DAYS)


def month_label(date: Column | str) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def valid_iso_date(text: Column | str) -> Column:
    """The date of 'YYYY-MM-DD' text when it is a real calendar date, else null."""
    s = _col(text)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
