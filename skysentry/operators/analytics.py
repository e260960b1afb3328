"""Operator reports over the client-day features and the request stream.

Every report is skew-aware: top-k runs in two phases, distinct counts are
two-level aggregations, and sessionisation first collapses each client's
activity to one row per active second and cuts sessions per day first, so a
crawler sending a tenth of all traffic never forms one unbounded sorted group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysentry.functions.fields import event_time, part, split_parts, utc_day
from skysentry.operators.logs import distinct_seq


def top_per_group(df: DataFrame, group: list[str], order: list, k: int,
                  rank_col: str = "rank", salt_buckets: int = 64, salt_key: str = "ip") -> DataFrame:
    """Exact top-k rows per group in two phases.

    Phase one keeps the top k inside each (group, hash bucket of ``salt_key``)
    so a huge group is ranked in parallel; phase two ranks at most
    ``k * salt_buckets`` candidates per group.
    """
    bucket = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group, bucket).orderBy(*order)
    pre = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).filter(F.col(rank_col) <= k)


def top_crawler_ips(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest IPs of each day (ties by IP in code-point order)."""
    top = top_per_group(requests, ["day"], [F.col("requests").desc(), F.col("ip").asc()], k)
    return top.select("day", "rank", "ip", "requests")


def look_to_book_ratio(lines: DataFrame) -> DataFrame:
    """Daily searches, bookings and their ratio per client IP.

    ``lines``: one row per base line with day, ip and behavior_type.
    """
    agg = lines.groupBy("day", "ip").agg(
        F.count_if(F.col("behavior_type") == 0).alias("searches"),
        F.count_if(F.col("behavior_type") == 1).alias("bookings"))
    ratio = F.when(F.col("bookings") > 0, F.col("searches") / F.col("bookings"))
    return agg.withColumn("ratio", ratio.cast("double"))


def route_search_demand(searches: DataFrame) -> DataFrame:
    """Daily searches and distinct searching clients per itinerary.

    Distinct clients are counted by a two-level aggregation (itinerary, ip)
    then itinerary, which combines map-side at both levels.
    """
    t = event_time(F.col("time"))
    rows = searches.filter(~F.col("is_empty") & (F.col("dep_city") != "") & (F.col("arr_city") != ""))
    rows = rows.select(utc_day(t).alias("day"), "dep_city", "arr_city", "ip").filter(
        F.col("day").isNotNull())
    per_client = rows.groupBy("day", "dep_city", "arr_city", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("day", "dep_city", "arr_city").agg(
        F.sum("n").alias("searches"), F.count(F.lit(1)).alias("clients"))


def client_sessions(base: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Sessions per client separated by more than ``gap_s`` seconds of silence.

    ``base``: one row per line with ip, t (whole seconds) and is_critical.
    Activity is first collapsed to one row per (ip, second).  Sessions are cut
    inside each (ip, day), which orders at most 86,400 rows, and the day
    segments are then joined across midnight with a window over each client's
    segments (a few per day), so no client's whole history is sorted at once.
    """
    seconds = base.groupBy("ip", F.unix_seconds("t").alias("sec")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_critical").alias("c"))
    seconds = seconds.withColumn("day", F.floor(F.col("sec") / 86400))
    in_day = Window.partitionBy("ip", "day").orderBy("sec")
    cut = F.coalesce((F.col("sec") - F.lag("sec").over(in_day)) > gap_s, F.lit(True)).cast("int")
    numbered = seconds.withColumn("_new", cut).withColumn(
        "_seg", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segments = numbered.groupBy("ip", "day", "_seg").agg(
        F.min("sec").alias("s"), F.max("sec").alias("e"), F.sum("n").alias("n"),
        F.sum("c").alias("c"))
    by_client = Window.partitionBy("ip").orderBy("s")
    joined = segments.withColumn(
        "_new", F.coalesce((F.col("s") - F.lag("e").over(by_client)) > gap_s, F.lit(True)).cast("int"))
    joined = joined.withColumn("_sid", F.sum("_new").over(
        by_client.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = joined.groupBy("ip", "_sid").agg(
        F.min("s").alias("s"), F.max("e").alias("e"),
        F.sum("n").alias("requests"), F.sum("c").alias("critical_requests"))
    return sessions.select("ip", F.timestamp_seconds("s").alias("session_start"),
                           F.timestamp_seconds("e").alias("session_end"),
                           F.col("requests").cast("long"), F.col("critical_requests").cast("long"))


def request_rate_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of daily requests per client, per day."""
    q = F.percentile_approx("requests", [0.5, 0.9, 0.99], accuracy)
    return requests.groupBy("day").agg(q.alias("_q")).select(
        "day", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"))


def ip_distinct_agents_approx(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-empty user agents per client-day."""
    ua = F.when(F.col("user_agent") != "", F.col("user_agent"))
    return base.groupBy("day", "ip").agg(F.approx_count_distinct(ua, rsd).alias("approx_user_agents"))


def hourly_distinct_clients_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct client IPs per UTC hour and server (all lines)."""
    p = split_parts(F.col("value"))
    t = event_time(part(p, 8))
    lines = distinct_seq(log.select("seq", t.alias("t"), part(p, 9).alias("server"),
                                    part(p, 6).alias("ip"))).filter(F.col("t").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("t") / 3600) * 3600)
    return lines.groupBy(hour.alias("hour_start"), "server").agg(
        F.approx_count_distinct("ip", rsd).alias("approx_clients"))


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """One analyst verdict per (day, ip): the latest review, ties to crawler."""
    rows = labels.filter(F.col("is_crawler").isNotNull()).select(
        "day", F.trim(F.col("ip")).alias("ip"), "reviewed_at", "is_crawler")
    best = rows.groupBy("day", "ip").agg(F.max(F.struct("reviewed_at", "is_crawler")).alias("_b"))
    return best.select("day", "ip", F.col("_b.is_crawler").alias("verdict"))


def flow_label_agreement(scored: DataFrame, labels: DataFrame, flow_ids: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of each flow against analyst verdicts."""
    paired = scored.join(latest_verdicts(labels), ["day", "ip"])
    over, v = F.col("is_over_limit"), F.col("verdict")
    counts = paired.groupBy("flow_id").agg(
        F.count_if(over & (v == 1)).alias("tp"), F.count_if(over & (v == 0)).alias("fp"),
        F.count_if(~over & (v == 1)).alias("fn"), F.count_if(~over & (v == 0)).alias("tn"))
    out = flow_ids.select("flow_id").join(counts, "flow_id", "left").na.fill(0, ["tp", "fp", "fn", "tn"])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return out.select(
        "flow_id", tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"), F.col("tn").cast("long").alias("tn"),
        F.when(tp + fp > 0, tp / (tp + fp)).cast("double").alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).cast("double").alias("recall"))
