"""Reports and lists around enforcing the blacklist.

They show what a blacklist in force stops, which bookings lack a search before them, who holds
unusually many seats, and how other rules or limits would decide.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysentry.functions.fields import event_time, next_utc_midnight, utc_day
from skysentry.operators import scoring
from skysentry.operators.analytics import latest_verdicts
from skysentry.operators.blacklist import archive_entries
from skysentry.operators.features import FEATURE_COLUMNS
from skysentry.sources.rules import Flow, FlowRule

SEAT_PREFIX = "CSANTI_OCP_BLACK"
_HOUR_MS = 3_600_000


def blacklisted_requests(requests: DataFrame, archive: DataFrame,
                         ttl_ms: int = scoring.BLACKLIST_TTL_MS) -> DataFrame:
    """Every request a client sent while an entry for it was in force, once per flow.

    ``requests`` has seq, t and ip.  An entry is in force for ``ttl_ms`` before its
    expiry.  Of several entries in force the one that expires last gives the strategy: as all
    last equally long, it is the latest to start.  So requests and entries of a client, flow and
    hour are put in order of time and each request takes the last entry before it, however many
    overlap.  An entry is copied to the few hours it touches.
    """
    prefix = scoring.BLACKLIST_PREFIX + ":"
    owner = F.regexp_extract("key", f"(?s)^{prefix}(.*):([^:]*)$", 1)
    flow = F.regexp_extract("key", f"(?s)^{prefix}(.*):([^:]*)$", 2)
    entries = (archive_entries(archive)
               .filter(F.col("key").rlike(f"(?s)^{prefix}.*:[^:]*$"))
               .filter(F.col("expires_ms").between(0, 1 << 60))
               .groupBy(owner.alias("ip"), flow.alias("flow_id"), "expires_ms")
               .agg(F.max("value").alias("value")))
    first = F.floor((F.col("expires_ms") - ttl_ms) / _HOUR_MS)
    last = F.floor((F.col("expires_ms") - 1) / _HOUR_MS)
    hourly = entries.select("ip", "flow_id", F.explode(F.sequence(first, last)).alias("hour"),
                            (F.col("expires_ms") - ttl_ms).alias("ms"), F.struct("expires_ms", "value").alias("entry"))
    sent = requests.select("seq", "t", "ip", F.unix_millis("t").alias("ms"))
    sent = sent.withColumn("hour", F.floor(F.col("ms") / _HOUR_MS))
    sent = sent.join(hourly.select("ip", "hour", "flow_id").distinct(), ["ip", "hour"])
    so_far = Window.partitionBy("ip", "flow_id", "hour").orderBy("ms", F.col("entry").isNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = sent.withColumn("sent", F.lit(True)).unionByName(hourly, allowMissingColumns=True)
    met = events.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far))
    met = met.filter(F.col("sent") & (F.col("ms") < F.col("entry.expires_ms")))
    latest = met.groupBy("seq", "flow_id").agg(
        F.first("t").alias("t"), F.first("ip").alias("ip"),
        F.max("entry").alias("entry"))
    member = F.try_variant_get(F.try_parse_json("entry.value"), "$.strategy", "variant")
    text = F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
    return latest.select("seq", "t", "ip", "flow_id", text.alias("strategy"))


def attribute_bookings(bookings: DataFrame, searches: DataFrame) -> DataFrame:
    """Each booking with the client's latest search of the same trip at or before it.

    Both inputs are extracted requests.  Searches become one row per client, trip and
    second.  Matches are found within an hour first; a booking without one there takes
    the last search of the hours before.  So no window sorts a busy client's whole history.
    """
    t = event_time(F.col("time"))
    hour = F.floor(F.col("sec") / 3600)
    key = ["ip", "dep", "arr", "hour"]
    wanted = searches.filter("not is_empty and dep_city <> '' and arr_city <> ''").select(
        "ip", F.col("dep_city").alias("dep"), F.col("arr_city").alias("arr"),
        F.unix_seconds(t).alias("sec"), "seq").filter("sec is not null")
    wanted = wanted.groupBy("ip", "dep", "arr", "sec").agg(F.max("seq").alias("search_seq"))

    dep, arr = F.get("dep_city", 0), F.get("arr_city", 0)
    known = F.coalesce((dep != "") & (arr != ""), F.lit(False))
    # A booking without a trip gets a key of its own that no search has.
    booked = bookings.filter("not is_empty").select(
        "seq", "ip", t.alias("t"), F.when(known, dep).otherwise("").alias("dep"),
        F.when(known, arr).otherwise(F.col("seq").cast("string")).alias("arr"))
    booked = booked.filter("t is not null").withColumn("sec", F.unix_seconds("t"))

    events = booked.unionByName(wanted, allowMissingColumns=True).withColumn("hour", hour)
    search = F.when(F.col("search_seq").isNotNull(), F.struct("sec", "search_seq"))
    so_far = Window.partitionBy(*key).orderBy("sec", F.col("search_seq").isNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_hour = events.withColumn("found", F.last(search, ignorenulls=True).over(so_far))
    in_hour = in_hour.filter("search_seq is null")

    before = Window.partitionBy("ip", "dep", "arr").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*key).agg(F.max(search).alias("last"))
    hours = hours.select(*key, F.last("last", ignorenulls=True).over(before).alias("earlier"))
    found = F.coalesce("found", "earlier")
    return in_hour.join(hours, key, "left").select(
        "seq", "ip", "t", found["search_seq"].alias("search_seq"),
        (F.col("sec") - found["sec"]).alias("search_age_s"))


def seat_hoarding(bookings: DataFrame, max_seats: int = 9) -> DataFrame:
    """Blacklist entries for clients whose bookings of a day hold more than ``max_seats`` seats.

    A booking holds a seat per passenger and leg.
    """
    seats = F.size("passenger_type").cast("long") * F.size("dep_city")
    rows = bookings.filter("not is_empty").select(
        utc_day(event_time(F.col("time"))).alias("day"), "ip", seats.alias("seats"))
    total = rows.filter("day is not null").groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("seats").alias("seats"))
    return total.filter(F.col("seats") > max_seats).select(
        "day", "ip", "bookings", "seats", F.concat(F.lit(SEAT_PREFIX + ":"), "ip").alias("key"),
        F.to_json(F.struct("seats", "bookings")).alias("value"),
        (F.unix_millis(next_utc_midnight(F.col("day"))) + scoring.BLACKLIST_TTL_MS).alias("expires_ms"))


def rules_on_trial(flow_rules: list[FlowRule]) -> list[FlowRule]:
    """Disabled rules on a known feature, as if they were enabled."""
    return [replace(r, status=1) for r in flow_rules if r.status != 1 and r.rule_name in FEATURE_COLUMNS]


def trial_disabled_rules(features: DataFrame, flows: list[Flow], flow_rules: list[FlowRule]) -> DataFrame:
    """Client-days that each disabled rule would hit, and the flow's decision with and without it.

    ``features`` needs the gap counts of ``rules_on_trial`` too.
    """
    hits = [F.when((F.col("flow_id") == r.flow_id) & scoring.rule_hit(r),
                   F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(float(r.score)).alias("added")))
            for r in rules_on_trial(flow_rules)]
    hits = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<struct<rule_id:string,added:double>>")
    scored = features.select("*", F.inline(scoring.flow_results(flows, flow_rules)))
    rows = scored.select("day", "ip", "flow_id", "score", "limit_score", "is_over_limit", F.inline(hits))
    trial = F.col("score") + F.col("added")
    return rows.select("rule_id", "day", "ip", "flow_id", "score", "limit_score", "is_over_limit",
                       trial.alias("trial_score"), (trial > F.col("limit_score")).alias("trial_over_limit"))


def tune_flow_limits(scored: DataFrame, labels: DataFrame, flows: DataFrame) -> DataFrame:
    """For each flow the score limit with the best F1 against analyst verdicts, next to the current one.

    Verdicts are first counted per distinct score, of which a flow has few.
    """
    limit = F.coalesce("limit_score", F.lit(scoring.DEFAULT_LIMIT)).cast("double")
    current = flows.select("flow_id", limit.alias("limit_score"))
    counted = scored.join(latest_verdicts(labels), ["day", "ip"]).groupBy("flow_id", "score").agg(
        F.count_if(F.col("verdict") == 1).alias("bad"), F.count_if(F.col("verdict") == 0).alias("good"))
    zero = F.lit(0).cast("long")
    limits = current.select("flow_id", F.col("limit_score").alias("score"), zero.alias("bad"), zero.alias("good"))
    steps = counted.unionByName(limits).groupBy("flow_id", "score").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    flow = Window.partitionBy("flow_id")
    above = flow.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("flow_id", "score", F.sum("bad").over(flow).alias("all_bad"),
                         F.coalesce(F.sum("bad").over(above), zero).alias("tp"),
                         F.coalesce(F.sum("good").over(above), zero).alias("fp"))
    divisor = F.col("tp") + F.col("fp") + F.col("all_bad")
    steps = steps.withColumn("f1", F.when(divisor > 0, 2 * F.col("tp") / divisor).otherwise(0.0))
    best = current.join(steps, "flow_id").groupBy("flow_id", "limit_score").agg(
        F.max(F.when(F.col("score") == F.col("limit_score"), F.col("f1"))).alias("f1"),
        F.max(F.struct("f1", "score")).alias("best"))
    return best.select("flow_id", "limit_score", "f1", F.col("best.score").alias("best_limit"),
                       F.col("best.f1").alias("best_f1"))
