"""Hourly summaries of the log that can be added up for any period, so that it needn't be read again.

* ``client_summaries``: for each client and hour, sketches of its user agents, itineraries and critical
  sessions. Sketches of several hours unite to that of the whole period, and what two of them share
  can be estimated too.
* ``traffic_summaries``: for each hour, the clients with a fixed share of its lines, and the number of all.
  What they leave out adds up to no more than that share of any period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches are exact up to 2**14 values; beyond, the standard error is 0.8%.
SKETCH_BITS = 14
SKETCHES = ["user_agents", "trips", "cookies"]


def _hour(t: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)


def client_summaries(base: DataFrame) -> DataFrame:
    """(hour, ip, user_agents, trips, cookies): sketches of each client's different values in an hour."""
    trip = F.when((F.coalesce("dep_city", F.lit("")) != "") & (F.coalesce("arr_city", F.lit("")) != ""), F.to_json(F.array("dep_city", "arr_city")))
    values = [F.nullif("user_agent", F.lit("")), trip, F.when(F.col("is_critical"), F.nullif("session_id", F.lit("")))]
    return base.groupBy(_hour(F.col("t")).alias("hour"), "ip").agg(
        *(F.theta_sketch_agg(value, SKETCH_BITS).alias(name) for name, value in zip(SKETCHES, values)))


def united(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """Summaries added up by ``keys``."""
    return summaries.groupBy(*keys).agg(*(F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in SKETCHES))


def period_distincts(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each (day, ip) with a line, how many different values the client showed in the ``days`` days up to it."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86_400).cast("int"))
    daily = united(summaries.withColumn("day", day), "day", "ip")
    # A day's summary counts in the periods of the days after it, where the client was active.
    ends = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    periods = daily.withColumn("later", ends).withColumn("active", F.col("later") == 0).withColumn("day", F.date_add("day", F.col("later")))
    whole = periods.groupBy("day", "ip").agg(F.max("active").alias("active"), *(F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in SKETCHES))
    return whole.filter("active").select("day", "ip", *(F.theta_sketch_estimate(name).cast("long").alias(name) for name in SKETCHES))


def same_address(ip: Column) -> Column:
    """An address as the known-IP list compares it: without white space around it, ASCII letters in lower case."""
    return F.translate(F.regexp_replace(ip, "^\\s+|\\s+$", ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def traffic_summaries(base: DataFrame, max_error: float = 0.0005) -> DataFrame:
    """(hour, ip, requests) of clients with at least ``max_error`` of an hour's lines; a null ip stands for all lines."""
    counted = base.groupBy(_hour(F.col("t")).alias("hour"), same_address(F.col("ip")).alias("ip")).agg(F.count(F.lit(1)).alias("requests"))
    whole = counted.groupBy("hour").agg(F.sum("requests").alias("all"))
    heavy = counted.join(whole, "hour").filter((F.col("ip") != "") & (F.col("requests") >= max_error * F.col("all"))).select("hour", "ip", "requests")
    return heavy.unionByName(whole.select("hour", F.lit(None).cast("string").alias("ip"), F.col("all").alias("requests")))


def busy_ips(summaries: DataFrame, known_ips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """(ip, is_listed, is_busy, requests) of every busy or listed address in the hours of ``summaries``.

    ``requests`` is at most the summaries' error below the true number and never above it.
    """
    sums = summaries.groupBy("ip").agg(F.sum("requests").alias("requests"))
    total = sums.filter("ip is null").select(F.col("requests").alias("all"))
    listed = known_ips.select(same_address(F.col("ip")).alias("ip")).filter("ip != ''").distinct().withColumn("is_listed", F.lit(True))
    both = sums.filter("ip is not null").join(listed, "ip", "full").join(F.broadcast(total), how="left")  # one row
    requests = F.coalesce("requests", F.lit(0))
    rated = both.select("ip", F.coalesce("is_listed", F.lit(False)).alias("is_listed"),
                        (requests >= F.greatest(F.lit(1.0), min_share * F.coalesce("all", F.lit(0)))).alias("is_busy"), requests.alias("requests"))
    return rated.filter("is_listed or is_busy")
