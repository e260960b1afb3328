"""Field access on raw collector messages.

A raw message is one request whose fields are joined by the literal ``#CS#``
with no quoting.  The expressions here split a message once and pick fields by
position, tolerating short, long and null lines.  They are plain Catalyst
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "#CS#"

# Field names of the 12-field layout, in wire order from position 0.
FIELD_NAMES = [
    "time_local", "request", "method", "content_type", "body", "referrer",
    "remote_addr", "user_agent", "time_iso8601", "server_addr", "cookie",
    "active_connections",
]
FIELD_INDEX = {name: i for i, name in enumerate(FIELD_NAMES)}

# Pattern of time_iso8601, such as 2026-03-02T08:00:06+08:00.
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

_TRAILING_SEPARATORS = "(?:#CS#)+\\z"


def split_parts(value: Column) -> Column:
    """All parts of a message, empty ones kept (trailing ones too).

    A null message is read as the empty string, which has one empty part.
    """
    return F.split(F.coalesce(value, F.lit("")), SEPARATOR, -1)


def split_trimmed(value: Column) -> Column:
    """Parts of a message after trailing empty parts are removed."""
    return F.split(F.regexp_replace(F.coalesce(value, F.lit("")), _TRAILING_SEPARATORS, ""),
                   SEPARATOR, -1)


def part(parts: Column, index: int) -> Column:
    """Part ``index`` (from 0) of a split message, ``''`` when it is missing."""
    return F.coalesce(F.get(parts, index), F.lit(""))


def field(parts: Column, name: str) -> Column:
    """Named field of the 12-field layout, ``''`` when missing."""
    return part(parts, FIELD_INDEX[name])


def filter_url(value: Column) -> Column:
    """The URL the filter rules see.

    Part 1, or ``''`` when the line has fewer than three parts once trailing
    empty parts are removed.  Only the first separators are split, so a long
    body is not scanned: the line has three parts after trimming exactly when
    part 2 is non-empty or the remainder holds more than separators.
    """
    head = F.split(F.coalesce(value, F.lit("")), SEPARATOR, 4)
    rest_has_text = F.replace(F.coalesce(F.get(head, 3), F.lit("")), F.lit(SEPARATOR), F.lit("")) != ""
    enough = (F.size(head) >= 3) & ((part(head, 2) != "") | rest_has_text)
    return F.when(enough, part(head, 1)).otherwise(F.lit(""))


def event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with a UTC offset; null when it does not parse."""
    return F.try_to_timestamp(text, F.lit(ISO_TIME_FORMAT))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def next_utc_midnight(day: Column) -> Column:
    """The instant at which a UTC day ends."""
    return F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * 86400)


def local_dt_hour(ts: Column, offset_hours: int = 8) -> tuple[Column, Column]:
    """Directory day ``yyyy-MM-dd`` and hour ``HH`` of an instant at a fixed offset."""
    shifted = F.unix_seconds(ts) + offset_hours * 3600
    day = F.date_from_unix_date(F.floor(shifted / 86400).cast("int"))
    hour = F.lpad(F.floor(F.pmod(shifted, 86400) / 3600).cast("string"), 2, "0")
    return day.cast("string"), hour


def with_parts(df, value_col: str = "value", parts_col: str = "parts"):
    """Add the split parts of the message column once, for reuse by later fields."""
    return df.withColumn(parts_col, split_parts(F.col(value_col)))
