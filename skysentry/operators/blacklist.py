"""Blacklist archive and live-store maintenance.

The archive is an hourly-partitioned table of text rows
(``key_exp_time, key, value`` under ``dt``/``hour`` in UTC+8).  Expiries are
parsed once into epoch milliseconds and compared as numbers.  Every "latest
entry per key" is an arg-max aggregate (``max`` of a struct ordered by expiry
then value), which combines map-side, so a key repeated millions of times is
never gathered in one place.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.functions.fields import local_dt_hour, next_utc_midnight

ARCHIVE_OFFSET_HOURS = 8


def parse_expiry(text: Column) -> Column:
    """Expiry text with surrounding spaces removed, read as an integer; null otherwise."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("long"))


def archive_entries(archive: DataFrame) -> DataFrame:
    """(key, value, expires_ms) of archive rows with a key and an integer expiry."""
    return expiring_rows(archive).filter(F.col("key").isNotNull())


def expiring_rows(archive: DataFrame) -> DataFrame:
    """(key, value, expires_ms) of archive rows with an integer expiry, null keys included."""
    parsed = archive.select("key", "value", parse_expiry(F.col("key_exp_time")).alias("expires_ms"))
    return parsed.filter(F.col("expires_ms").isNotNull())


def blacklist_max_expiry(archive: DataFrame) -> DataFrame:
    """Greatest expiry per key."""
    return archive_entries(archive).groupBy("key").agg(F.max("expires_ms").alias("expires_ms"))


def latest_per_key(entries: DataFrame) -> DataFrame:
    """Entry with the greatest expiry per key; ties go to the greatest value (null lowest)."""
    best = entries.groupBy("key").agg(F.max(F.struct("expires_ms", "value")).alias("_b"))
    return best.select("key", F.col("_b.expires_ms").alias("expires_ms"),
                       F.col("_b.value").alias("value"))


def blacklist_latest(archive: DataFrame) -> DataFrame:
    """For every key, the archived entry with the latest expiry."""
    return latest_per_key(archive_entries(archive)).select("key", "expires_ms", "value")


def ttl_seconds(expires_ms: Column, as_of_ms: int) -> Column:
    """Whole seconds left at ``as_of_ms``; 0 once expired, however long ago."""
    left = F.call_function("div", expires_ms - F.lit(int(as_of_ms)), F.lit(1000))
    return F.when(expires_ms > int(as_of_ms), left).otherwise(F.lit(0)).cast("long")


def blacklist_unexpired(archive: DataFrame, as_of_ms: int) -> DataFrame:
    """Archive rows (repeats and null keys kept) with at least one whole second to live."""
    rows = expiring_rows(archive).withColumn("ttl_s", ttl_seconds(F.col("expires_ms"), as_of_ms))
    return rows.filter(F.col("ttl_s") > 0).select("key", "value", "expires_ms", "ttl_s")


def recent_hours(as_of_ms: int, hours: int = 2,
                 offset_hours: int = ARCHIVE_OFFSET_HOURS) -> list[tuple[str, str]]:
    """(dt, hour) directory names of the hour of ``as_of_ms`` and the ones before it."""
    local = datetime.fromtimestamp(as_of_ms / 1000, tz=timezone.utc) + timedelta(hours=offset_hours)
    out = []
    for back in range(hours):
        t = local - timedelta(hours=back)
        out.append((t.strftime("%Y-%m-%d"), t.strftime("%H")))
    return out


def read_recent_hours(archive: DataFrame, as_of_ms: int, hours: int = 2) -> DataFrame:
    """Only the archive rows of the current and previous hour.

    The predicate is on the partition columns, so on a ``dt=/hour=`` folder
    Spark lists and reads just those directories; a missing hour simply
    contributes nothing.
    """
    cond = None
    for dt, hour in recent_hours(as_of_ms, hours):
        term = (F.col("dt") == dt) & (F.col("hour") == hour)
        cond = term if cond is None else cond | term
    return archive.filter(cond)


def restore_blacklist(archive: DataFrame, as_of_ms: int, live_keys: DataFrame | None = None,
                      hours: int = 2) -> DataFrame:
    """Entries to restore into a lost live store from the last two archive hours.

    Latest entry per key, still alive at ``as_of_ms``, and not already live.
    """
    latest = latest_per_key(archive_entries(read_recent_hours(archive, as_of_ms, hours)))
    alive = latest.withColumn("ttl_s", ttl_seconds(F.col("expires_ms"), as_of_ms)).filter(
        F.col("ttl_s") > 0)
    if live_keys is not None:
        alive = alive.join(live_keys.select("key").distinct(), "key", "left_anti")
    return alive.select("key", "value", "expires_ms", "ttl_s")


def blacklist_missing(candidates: DataFrame, live_keys: DataFrame) -> DataFrame:
    """Candidates whose key is not live yet (exact, case-sensitive key match)."""
    return candidates.join(live_keys.select("key").distinct(), "key", "left_anti")


def archive_rows(entries: DataFrame, offset_hours: int = ARCHIVE_OFFSET_HOURS,
                 at: Column | None = None) -> DataFrame:
    """Entries in the archive's text layout, placed in the hour of ``at`` (by default, of the window's end)."""
    dt, hour = local_dt_hour(next_utc_midnight(F.col("day")) if at is None else at, offset_hours)
    return entries.select(F.col("expires_ms").cast("string").alias("key_exp_time"),
                          "key", "value", dt.alias("dt"), hour.alias("hour"))


def publish_with_ttl(entries: DataFrame, as_of_ms: int) -> DataFrame:
    """The live store after writing ``entries`` with their TTL at ``as_of_ms``.

    Entries with no whole second left are not written.  Per key the written
    entry with the greatest expiry survives (ties: greatest value); the store's
    expiry is ``as_of`` plus the whole seconds written.
    """
    written = entries.withColumn("ttl_s", ttl_seconds(F.col("expires_ms"), as_of_ms)).filter(
        F.col("ttl_s") > 0)
    latest = written.groupBy("key").agg(F.max(F.struct("expires_ms", "value", "ttl_s")).alias("_b"))
    return latest.select("key", F.col("_b.value").alias("value"),
                         (F.lit(int(as_of_ms)) + F.col("_b.ttl_s") * 1000).alias("expires_ms"))


def merge_entries(live: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a keyed (key, value, expires_ms) table.

    A new key is inserted; an existing key takes the update only when its
    expiry is greater, so re-applying the same updates changes nothing.
    Ties keep the entry already live.
    """
    new = updates.select("key", "value", "expires_ms", F.lit(1).alias("_rank"))
    if live is None:
        both = new
    else:
        both = live.select("key", "value", "expires_ms", F.lit(0).alias("_rank")).unionByName(new)
    # Order: expiry first; on equal expiry the live row (rank 0) must win, so rank is negated.
    best = both.groupBy("key").agg(
        F.max(F.struct("expires_ms", (-F.col("_rank")).alias("_r"), "value")).alias("_b"))
    return best.select("key", F.col("_b.value").alias("value"),
                       F.col("_b.expires_ms").alias("expires_ms"))


def purge_expired(live: DataFrame, as_of_ms: int) -> DataFrame:
    """Drop keys whose expiry is at or before ``as_of_ms``; those without one stay."""
    return live.filter(F.col("expires_ms").isNull() | (F.col("expires_ms") > F.lit(int(as_of_ms))))


def restored_store(live: DataFrame | None, archive: DataFrame, as_of_ms: int) -> DataFrame:
    """The live store after what it lacks has been published again from the last two archive hours.

    Keys that are still live keep their value and expiry.
    """
    missing = restore_blacklist(archive, as_of_ms, None if live is None else purge_expired(live, as_of_ms))
    written = missing.select("key", "value", (F.lit(int(as_of_ms)) + F.col("ttl_s") * 1000).alias("expires_ms"))
    return written if live is None else purge_expired(live, as_of_ms).unionByName(written)
