"""Server load monitoring: request counts and active connections per server.

Both aggregates are partial/final hash aggregations, so a server that takes a
third of the traffic is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysentry.functions.fields import part, split_parts, split_trimmed
from skysentry.operators.logs import distinct_seq

MONITOR_KEY_PREFIX = "CSANTI_MONITOR_LP"
MONITOR_TTL_S = 86_400


def server_of(value) -> F.Column:
    """Part 9 of all parts (trailing empties kept); ``''`` below 10 parts."""
    parts = split_parts(value)
    return F.when(F.size(parts) < 10, F.lit("")).otherwise(part(parts, 9))


def active_pair(value) -> tuple[F.Column, F.Column]:
    """(server, active) from trailing-trimmed parts; ('', '') below 12 parts."""
    trimmed = split_trimmed(value)
    short = F.size(trimmed) < 12
    server = F.when(short, F.lit("")).otherwise(part(trimmed, 9))
    active = F.when(short, F.lit("")).otherwise(F.element_at(trimmed, -1))
    return server, active


def server_request_counts(log: DataFrame) -> DataFrame:
    """Requests per server address, before any URL filtering."""
    lines = distinct_seq(log.select("seq", server_of(F.col("value")).alias("server")))
    return lines.groupBy("server").agg(F.count(F.lit(1)).alias("requests"))


def server_active_connections(log: DataFrame) -> DataFrame:
    """Active-connection text of each server's line with the greatest seq."""
    server, active = active_pair(F.col("value"))
    lines = log.select("seq", server.alias("server"), active.alias("active"))
    return lines.groupBy("server").agg(F.max_by("active", "seq").alias("active"))


def link_snapshot(log: DataFrame, as_of_ms: int, key_prefix: str = MONITOR_KEY_PREFIX,
                  ttl_s: int = MONITOR_TTL_S, active_member: str = "activeNumMap") -> DataFrame:
    """One monitor record for a batch: both per-server maps as one JSON value.

    Each line is read once and becomes two facts, one for the request count
    (server from all parts) and one for the active connections (server from
    trimmed parts); both are aggregated together, then folded into maps by a
    global aggregate over one row per server.  An empty batch gives no row.
    """
    server, active = active_pair(F.col("value"))
    facts = F.array(
        F.struct(F.lit("c").alias("k"), server_of(F.col("value")).alias("server"),
                 F.lit(None).cast("string").alias("active")),
        F.struct(F.lit("a").alias("k"), server.alias("server"), active.alias("active")))
    lines = distinct_seq(log.select("seq", "value")).select("seq", F.inline(facts))
    per_server = lines.groupBy("k", "server").agg(
        F.count(F.lit(1)).alias("requests"), F.max_by("active", "seq").alias("active"))
    is_count = F.col("k") == "c"
    folded = per_server.agg(
        F.map_from_entries(F.sort_array(F.collect_list(
            F.when(is_count, F.struct("server", "requests"))))).alias("serversCountMap"),
        F.map_from_entries(F.sort_array(F.collect_list(
            F.when(~is_count, F.struct("server", "active"))))).alias(active_member),
        F.count(F.lit(1)).alias("_n"))
    return folded.filter(F.col("_n") > 0).select(
        F.lit(f"{key_prefix}{as_of_ms}").alias("key"),
        F.to_json(F.struct("serversCountMap", active_member)).alias("value"),
        F.lit(ttl_s).cast("long").alias("ttl_s"))
