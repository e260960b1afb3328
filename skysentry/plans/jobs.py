"""Scheduled batch jobs: the queries plus the writes they feed.

Each job reads a data folder, runs the named queries and writes their results
where later jobs and the online side read them: the hourly blacklist archive,
the keyed live store, the monitor store, hourly Parquet archives and the
quarantine table.  Writes are keyed, written once per version, or replace their
own hour partitions, so rerunning a job on the same input does not duplicate
its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysentry.operators.blacklist import archive_rows
from skysentry.operators.logs import quarantine_split
from skysentry.plans import batch
from skysentry.plans.workspace import Workspace, epoch_ms
from skysentry.sinks.storage import restore_live_store, upsert_store, write_by_topic, write_hourly, write_once
from skysentry.sources.tables import read_blacklist_archive
from skysentry.streaming.jobs import monitor_records


def run_detection(spark: SparkSession, data_dir: str, archive_path: str, store_path: str,
                  scored_path: str, as_of: str) -> DataFrame:
    """Score every client-day, archive and publish the blacklist, archive scored requests.

    * entries go to the hourly blacklist archive (the hour their window ends,
      UTC+8), next to what other runs stored there;
    * entries still alive at ``as_of`` are upserted into the keyed live store
      (a later expiry replaces an earlier one);
    * scored requests go to Parquet partitioned by the day and hour of the line.

    Returns the blacklist entries.
    """
    entries = batch.blacklist_clients(spark, data_dir).checkpoint()
    as_of_ms = epoch_ms(as_of)
    write_hourly(archive_rows(entries), archive_path, run=f"detect-{as_of_ms}")
    alive = entries.filter(F.col("expires_ms") > F.lit(as_of_ms)).select("key", "value", "expires_ms")
    upsert_store(spark, store_path, f"detect-{as_of_ms}", alive, as_of_ms)
    write_hourly(batch.scored_requests(spark, data_dir, with_hours=True), scored_path,
                 run=f"detect-{as_of_ms}")
    return entries


def run_seat_hoarding(spark: SparkSession, data_dir: str, archive_path: str, store_path: str,
                      as_of: str) -> DataFrame:
    """List clients that hold unusually many seats: archive the entries by hour and publish them.

    ``archive_path`` should not be that of the crawler blacklist.  Returns the entries.
    """
    entries = batch.seat_hoarding_blacklist(spark, data_dir).checkpoint()
    as_of_ms = epoch_ms(as_of)
    write_hourly(archive_rows(entries), archive_path, run=f"seats-{as_of_ms}")
    upsert_store(spark, store_path, f"seats-{as_of_ms}", entries.select("key", "value", "expires_ms"), as_of_ms)
    return entries


def run_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str,
                   run: str = "all") -> DataFrame:
    """Write lines that break the 12-field layout to the quarantine table; return the rest.

    Each run has a folder of its own and is written once, so a rerun adds nothing.
    """
    ok, bad = quarantine_split(Workspace(spark, data_dir).log)
    write_once(bad, f"{quarantine_path}/run={run}")
    return ok


def run_routing(spark: SparkSession, data_dir: str, topics_path: str, run: str = "all") -> None:
    """Write searches and bookings as masked messages to a folder per topic, once per ``run``."""
    write_by_topic(batch.routed_messages(spark, data_dir), topics_path, run)


def run_masked_archive(spark: SparkSession, data_dir: str, archive_path: str, run: str = "all") -> None:
    """Store the filtered, masked log by request hour (UTC+8); a rerun replaces its own rows only."""
    write_hourly(batch.mask_log_archive_rows(spark, data_dir), archive_path, run=run)


def run_restore(spark: SparkSession, archive_path: str, store_path: str, as_of: str) -> bool:
    """Refill a lost live store from the last two archive hours; False if its sentinel says it is intact."""
    return restore_live_store(spark, read_blacklist_archive(spark, archive_path), store_path, epoch_ms(as_of))


def run_known_ips(spark: SparkSession, data_dir: str, list_path: str, run: str = "all") -> DataFrame:
    """Write the busy addresses as a new known-IP list, once per ``run``; returns what was found."""
    found = batch.mine_known_ips(spark, data_dir).checkpoint()
    write_once(found.filter("is_busy").select("ip"), f"{list_path}/run={run}")
    return found


def publish_monitors(spark: SparkSession, data_dir: str, monitor_path: str,
                     as_of: str = "2026-03-09T00:00:00+00:00") -> None:
    """Publish the server snapshot and the hourly preprocessing counts to the monitor store.

    Records are (key, JSON value, ttl_s) with an 86,400 s expiry; each kind
    and time is written once, so a rerun adds nothing.
    """
    stamp = epoch_ms(as_of)
    write_once(batch.link_snapshot(spark, data_dir, as_of),
               f"{monitor_path}/kind=server_snapshot/as_of={stamp}")
    metrics = batch.preprocess_metrics(spark, data_dir)
    write_once(monitor_records(metrics, "CSANTI_MONITOR_PREPROCESS", ["hour_start"]),
               f"{monitor_path}/kind=preprocess/as_of={stamp}")
