"""Daily behaviour features per client IP.

The feature base is one row per kept line (one per distinct seq) with a
parsable request time: UTC day, client IP as written, user agent, whether the
URL is a critical page, the session cookie and the searched itinerary.

The base is read once and each line becomes a few facts, aggregated by
(day, ip, fact) with map-side combining:

* the request itself (request and critical-request counts);
* its user agent, itinerary and critical-page session, so distinct counts are
  counts of fact rows: no per-client set is ever collected and a hot client's
  values spread over the shuffle by value;
* the second of a critical-page visit.  Request times have whole-second
  precision, so consecutive gaps are exactly the gaps between distinct
  seconds plus ``count - 1`` zero gaps inside a second.  A client-day has at
  most 86,400 seconds, so the window that orders them is bounded however hot
  the client is.

The block count is a window sum over (day, block) on the per-client table,
whose partitions are bounded by the number of addresses in a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysentry.functions.cookies import SESSION_COOKIE, clean_cookie, cookie_value
from skysentry.functions.fields import event_time, utc_day
from skysentry.functions.regex import any_full_match
from skysentry.operators.requests import with_evaluated

# Feature query names (as rule tables name them) and their output columns.
FEATURE_COLUMNS = {
    "ip_block_requests": "block_requests",
    "ip_requests": "requests",
    "critical_page_requests": "critical_requests",
    "distinct_user_agents": "user_agents",
    "critical_min_gap": "min_gap_s",
    "critical_short_gaps": "short_gaps",
    "distinct_trips": "trips",
    "critical_cookies": "cookies",
}
DEFAULT_SHORT_GAP_S = 3600

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = "^" + "\\.".join([_OCTET] * 4) + "$"


def ip_block(ip: Column) -> Column:
    """First two octets of a dotted IPv4 address; any other address is its own block."""
    return F.when(ip.rlike(_IPV4), F.concat_ws(".", F.get(F.split(ip, "\\."), 0),
                                               F.get(F.split(ip, "\\."), 1))).otherwise(ip)


def gap_column(threshold_s: float) -> str:
    """Column name of the short-gap count for one threshold."""
    text = ("%g" % threshold_s).replace(".", "_").replace("-", "m")
    return f"short_gaps_{text}"


def feature_base(analysed: DataFrame, critical_patterns: list[str],
                 search: Column | None = None) -> DataFrame:
    """Narrow per-line rows for the features, one per distinct seq.

    ``analysed`` carries request fields (request, ip, user_agent, time,
    cookie).  ``search`` is the extracted search struct of the line (null when
    the line is not a search).
    """
    t = event_time(F.col("time"))
    if search is not None:
        analysed = with_evaluated(analysed, "_search", search)
        search = F.col("_search")
    dep = search["dep_city"] if search is not None else F.lit(None).cast("string")
    arr = search["arr_city"] if search is not None else F.lit(None).cast("string")
    rows = analysed.select(
        "seq", t.alias("t"), F.col("ip"), F.col("user_agent"),
        any_full_match(F.col("request"), critical_patterns).alias("is_critical"),
        cookie_value(clean_cookie(F.col("cookie")), SESSION_COOKIE).alias("session_id"),
        dep.alias("dep_city"), arr.alias("arr_city"))
    rows = rows.filter(F.col("t").isNotNull()).withColumn("day", utc_day(F.col("t")))
    return rows.distinct()


def daily_features(base: DataFrame, gap_thresholds: list[float] | None = None,
                   distinct_counts: bool = True, gaps: bool = True) -> DataFrame:
    """One row per (day, ip) of the base with all eight features.

    Columns: day, ip, block, block_requests, requests, critical_requests,
    user_agents, min_gap_s, short_gaps (at the default threshold), trips,
    cookies, and one ``short_gaps_<threshold>`` column per extra threshold.
    A query that needs only counts can leave out the distinct-count or gap
    facts (their columns are then 0 or null).

    The base is read once: each line becomes a few facts (the request itself,
    its user agent, itinerary, critical-page session and critical second),
    aggregated by (day, ip, fact) with map-side combining.  Client features
    then come from that one aggregate: counts directly, gaps through a window
    over each client-day's distinct critical seconds.
    """
    thresholds = sorted(set((gap_thresholds or []) + [DEFAULT_SHORT_GAP_S]))
    none = F.lit("")

    def fact(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("k"), a.alias("a"), b.alias("b"))

    items = [fact("n", none, none)]
    if distinct_counts:
        items += [
            F.when(F.col("user_agent") != "", fact("ua", F.col("user_agent"), none)),
            F.when((F.coalesce(F.col("dep_city"), none) != "")
                   & (F.coalesce(F.col("arr_city"), none) != ""),
                   fact("trip", F.col("dep_city"), F.col("arr_city"))),
            F.when(F.col("is_critical") & (F.col("session_id") != ""),
                   fact("ck", F.col("session_id"), none)),
        ]
    if gaps:
        items.append(F.when(F.col("is_critical"),
                            fact("sec", F.unix_seconds("t").cast("string"), none)))
    facts = (base.select("day", "ip", "is_critical", F.explode(F.array(*items)).alias("f"))
             .filter(F.col("f").isNotNull())
             .groupBy("day", "ip", F.col("f.k").alias("k"), F.col("f.a").alias("a"),
                      F.col("f.b").alias("b"))
             .agg(F.count(F.lit(1)).alias("cnt"), F.count_if("is_critical").alias("crit")))

    # Critical seconds of a client-day share one window partition (at most
    # 86,400 rows); every other fact is alone in its partition, so no hot
    # client's user agents or cookies are ever sorted together.
    k = F.col("k")
    is_sec = k == "sec"
    order = Window.partitionBy("day", "ip", "k", F.when(~is_sec, F.col("a")),
                               F.when(~is_sec, F.col("b"))).orderBy("_sec")
    rows = facts.withColumn("_sec", F.when(is_sec, F.col("a").cast("long")))
    unioned = rows.select(
        "day", "ip",
        F.when(k == "n", F.col("cnt")).alias("n"),
        F.when(k == "n", F.col("crit")).alias("c"),
        (k == "ua").cast("long").alias("ua"),
        (k == "trip").cast("long").alias("trip"),
        (k == "ck").cast("long").alias("cookie"),
        F.when(is_sec, F.col("cnt") - 1).alias("zero_gaps"),
        F.when(is_sec, F.col("_sec") - F.lag("_sec").over(order)).alias("gap"))
    aggs = [
        F.sum("n").alias("requests"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("critical_requests"),
        F.coalesce(F.sum("ua"), F.lit(0)).alias("user_agents"),
        F.coalesce(F.sum("trip"), F.lit(0)).alias("trips"),
        F.coalesce(F.sum("cookie"), F.lit(0)).alias("cookies"),
        F.min(F.least(F.col("gap"), F.when(F.col("zero_gaps") > 0, F.lit(0)))).alias("min_gap_s"),
    ]
    for thr in thresholds:
        zero_part = F.col("zero_gaps") if thr > 0 else F.lit(0)
        count = F.coalesce(zero_part, F.lit(0)) + F.when(F.col("gap") < thr, 1).otherwise(0)
        aggs.append(F.sum(count).cast("long").alias(gap_column(thr)))
    per_client = unioned.groupBy("day", "ip").agg(*aggs)

    block = ip_block(F.col("ip"))
    per_client = per_client.withColumn("block", block).withColumn(
        "block_requests", F.sum("requests").over(Window.partitionBy("day", "block")))
    return per_client.withColumn("short_gaps", F.col(gap_column(DEFAULT_SHORT_GAP_S)))


def windowed_features(base: DataFrame, length_s: int = 3600, slide_s: int = 900,
                      gap_s: float = 60) -> DataFrame:
    """All eight features per (window_start, ip), over windows of ``length_s`` every ``slide_s``.

    Windows start at the multiples of ``slide_s`` since the epoch; one row per client and window
    that holds a line of it.  A window of one UTC day that slides by a day gives the daily features.

    The windows that hold a moment are a range of window numbers.  Whatever counts in the same
    range (lines, first occurrences of a value, gaps) is added up before it is dealt out to the
    windows, so rows multiply only after they have shrunk to a few per client and slide:

    * a value counts in the windows that its previous occurrence is not in;
    * a gap counts in the windows that hold both of its ends.
    """
    t = F.unix_seconds("t")

    def first_window(sec: Column) -> Column:
        return (F.floor((sec - length_s) / slide_s) + 1).cast("long")

    def last_window(sec: Column) -> Column:
        return F.floor(sec / slide_s).cast("long")

    none = F.lit("")

    def fact(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("k"), a.alias("a"), b.alias("b"))

    trip = (F.coalesce("dep_city", none) != "") & (F.coalesce("arr_city", none) != "")
    items = F.array(fact("n", none, none),
                    F.when(F.col("user_agent") != "", fact("ua", F.col("user_agent"), none)),
                    F.when(trip, fact("trip", F.col("dep_city"), F.col("arr_city"))),
                    F.when(F.col("is_critical") & (F.col("session_id") != ""), fact("ck", F.col("session_id"), none)),
                    F.when(F.col("is_critical"), fact("sec", t.cast("string"), none)))
    facts = (base.select("ip", "is_critical", first_window(t).alias("lo"), last_window(t).alias("hi"),
                         F.explode(items).alias("f"))
             .filter(F.col("f").isNotNull())
             .groupBy("ip", "f", "lo", "hi")
             .agg(F.count(F.lit(1)).alias("cnt"), F.count_if("is_critical").alias("crit")))

    # Critical seconds are ordered in pieces no shorter than a window. Each piece also holds those of
    # the one before, for the gaps across its start.
    k, sec = F.col("f.k"), F.col("f.a").cast("long")
    is_sec = k == "sec"
    piece = F.floor(sec / max(length_s, 86_400))
    pieces = F.when(is_sec, F.array(piece, piece + 1)).otherwise(F.array(F.lit(0).cast("long")))
    rows = facts.withColumn("is_sec", is_sec).withColumn("at", F.when(is_sec, sec).otherwise(F.col("hi")))
    rows = rows.select("*", F.posexplode(pieces).alias("copy", "piece"))
    order = Window.partitionBy("ip", "f.k", F.when(~F.col("is_sec"), F.col("f")), "piece").orderBy("at", "lo")
    rows = rows.withColumn("prev", F.lag("at").over(order)).filter(F.col("copy") == 0)

    zero, null = F.lit(0).cast("long"), F.lit(None).cast("long")

    def part(when: Column, lo: Column, hi: Column, **counts: Column) -> Column:
        names = ["n", "crit", "ua", "trip", "ck", "gap", "short"]
        return F.when(when, F.struct(lo.alias("lo"), hi.alias("hi"), *(
            counts.get(name, null if name == "gap" else zero).cast("long").alias(name) for name in names)))

    lo, hi, cnt, prev, one = F.col("lo"), F.col("hi"), F.col("cnt"), F.col("prev"), F.lit(1)
    new = F.greatest(lo, prev + 1)  # greatest skips a null, so a first occurrence counts everywhere
    gap = F.col("at") - prev
    parts = F.array(
        part(k == "n", lo, hi, n=cnt, crit=F.col("crit")),
        *(part(k == name, new, hi, **{name: one}) for name in ("ua", "trip", "ck")),
        part(is_sec & (cnt > 1), lo, hi, gap=zero, short=cnt - 1 if gap_s > 0 else zero),
        part(is_sec & prev.isNotNull(), lo, last_window(prev), gap=gap, short=(gap < gap_s).cast("long")))

    sums = [F.sum(name).alias(name) for name in ("n", "crit", "ua", "trip", "ck", "short")]
    shared = (rows.select("ip", F.explode(parts).alias("p")).filter("p is not null and p.lo <= p.hi")
              .select("ip", "p.*").groupBy("ip", "lo", "hi").agg(*sums, F.min("gap").alias("gap")))
    dealt = (shared.withColumn("w", F.explode(F.sequence("lo", "hi")))
             .groupBy("w", "ip").agg(*sums, F.min("gap").alias("gap")))
    block = F.sum("n").over(Window.partitionBy("w", ip_block(F.col("ip"))))
    return dealt.select(F.timestamp_seconds(F.col("w") * slide_s).alias("window_start"), "ip",
                        block.alias("block_requests"), F.col("n").alias("requests"),
                        F.col("crit").alias("critical_requests"), F.col("ua").alias("user_agents"),
                        F.col("gap").alias("min_gap_s"), F.col("short").alias("short_gaps"),
                        F.col("trip").alias("trips"), F.col("ck").alias("cookies"))
