"""Structured Streaming jobs over the raw log topic.

* ``read_log_stream``  - the topic (Kafka) or a landing folder of Parquet files
  as a streaming DataFrame with seq, partition, offset, arrival time, value.
* ``start_preprocess`` - per micro-batch: server snapshot, URL filter with
  rules re-read every batch (changes apply without restart), masking, and
  an idempotent write keyed by batch id.
* ``server_load_windows`` / ``traffic_monitor`` - windowed monitors emitted
  once per window when the watermark closes it.
* ``detect_blacklist`` - daily client features, flow scores and blacklist
  entries as chained event-time aggregations with a 5-hour watermark.

Exactly-once output comes from the checkpoint plus sinks that write each batch
id to its own folder once, so a replayed batch finds its output and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skysentry.functions.cookies import SESSION_COOKIE, clean_cookie, cookie_value
from skysentry.functions.fields import event_time, filter_url, part, split_parts, split_trimmed
from skysentry.functions.masking import mask_identifiers
from skysentry.functions.regex import any_full_match
from skysentry.operators import requests as req
from skysentry.operators import scoring
from skysentry.operators.blacklist import archive_rows
from skysentry.operators.features import gap_column, ip_block
from skysentry.operators.filtering import dropped_predicate
from skysentry.operators.logs import dedupe_redeliveries
from skysentry.operators.monitor import MONITOR_TTL_S, link_snapshot, server_of
from skysentry.sources.rules import FilterRule, Flow, FlowRule, ParseRule
from skysentry.sinks.storage import (complete_folders, remove_folder, store_versions, upsert_store, write_hourly,
                                     write_once)
from skysentry.sources.tables import ACCESS_LOG_SCHEMA

DEDUPE_DELAY = "10 minutes"


# ---------------------------------------------------------------- source

def topic_order(arrival: Column, partition: Column, offset: Column) -> Column:
    """Order number by arrival, partition and offset; unique below 16,384 messages per
    millisecond and partition, and 64 partitions."""
    within = F.pmod(partition, F.lit(64)) * F.lit(1 << 14) + F.pmod(offset, F.lit(1 << 14))
    return F.unix_millis(arrival) * F.lit(1 << 20) + within


def read_log_stream(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
                    topic: str | None = None, starting: str = "earliest",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log as a stream: seq, kafka_partition, kafka_offset, kafka_ts, value.

    With ``kafka`` options the topic is read (``starting`` is ``earliest`` or
    ``latest``) and seq follows arrival time, then partition and offset.  Otherwise
    ``path`` (a folder or glob of Parquet files in the log's schema) is read
    with an explicit schema, oldest files first.
    """
    if kafka is not None:
        raw = (spark.readStream.format("kafka").options(**kafka)
               .option("subscribe", topic).option("startingOffsets", starting).load())
        return raw.select(
            topic_order(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("seq"),
            F.col("partition").cast("int").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
            F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_messages(stream: DataFrame) -> DataFrame:
    """One row per seq; copies share their arrival time, so state lives only minutes."""
    return stream.withWatermark("kafka_ts", DEDUPE_DELAY).dropDuplicates(["seq", "kafka_ts"])


# ----------------------------------------------------------- preprocessing

def preprocess_batch(batch: DataFrame, rules: list[FilterRule], url_only: bool = False) -> DataFrame:
    """Filter (rules in force at arrival) and mask one micro-batch."""
    kept = batch.filter(~dropped_predicate(filter_url(F.col("value")), rules, F.col("kafka_ts")))
    if url_only:
        return kept.select("seq", "kafka_ts", filter_url(F.col("value")).alias("url"))
    return kept.select("seq", "kafka_ts", mask_identifiers(F.col("value")).alias("value"))


def arrival_hour() -> Column:
    return F.date_format("kafka_ts", "yyyyMMddHH")


def new_messages(batch: DataFrame, out_path: str, batch_id: int) -> DataFrame:
    """One row per seq of a micro-batch, without those that an earlier batch delivered.

    Copies of a message share its arrival time, so only output of the arrival hours in this
    batch is read. However late a message is, it is kept.
    """
    spark = batch.sparkSession
    one = batch.dropDuplicates(["seq"])
    earlier = [path for path in complete_folders(spark, f"{out_path}/batch_id=*")
               if path.rsplit("=", 1)[-1] != str(batch_id)]
    if not earlier:
        return one
    hours = [r[0] for r in batch.select(arrival_hour()).distinct().collect()]
    written = (spark.read.schema("seq bigint, arrival_hour string").option("basePath", out_path)
               .parquet(*earlier).filter(F.col("arrival_hour").isin(hours)))
    return one.join(written.select("seq"), "seq", "left_anti")


def print_rows(df: DataFrame) -> None:
    """Print every row to the console of the task that holds it.

    Printing happens inside the tasks, so a large micro-batch is never
    gathered on the driver; in local mode the tasks share the driver's console.
    """
    def show_partition(rows):
        for row in rows:
            print("\t".join("" if v is None else str(v) for v in row))

    df.foreachPartition(show_partition)


def start_preprocess(stream: DataFrame, load_rules: Callable[[], list[FilterRule]], out_path: str,
                     checkpoint: str, snapshot_path: str | None = None, url_only: bool = False,
                     preview: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Start the preprocessing stream.

    ``load_rules`` is called for every micro-batch, so rule changes apply from
    the next batch without a restart; invalid patterns are reported and
    skipped.  Output goes to ``out_path/batch_id=N`` (written once per batch).
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if snapshot_path is not None:
                as_of = batch.agg(F.max(F.unix_millis("kafka_ts"))).collect()[0][0]
                if as_of is not None:
                    write_once(link_snapshot(batch, as_of), f"{snapshot_path}/batch_id={batch_id}")
            fresh = new_messages(batch, out_path, batch_id)
            rules = load_rules()
            broken = [r.pattern for r in rules if not r.valid]
            if broken:
                print(f"batch {batch_id}: ignoring invalid filter patterns {broken!r}")
            out = preprocess_batch(fresh, rules, url_only)
            write_once(out.withColumn("arrival_hour", arrival_hour()), f"{out_path}/batch_id={batch_id}",
                       ["arrival_hour"])
            if preview:
                written = out.sparkSession.read.schema(out.schema)
                print_rows(written.parquet(f"{out_path}/batch_id={batch_id}").select(*out.columns))
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ----------------------------------------------------------------- monitors

def server_load_windows(stream: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Requests and last active-connection text per server and arrival-time window."""
    trimmed = split_trimmed(F.col("value"))
    full = F.size(trimmed) >= 12
    lines = distinct_messages(stream).select(
        F.window("kafka_ts", window).alias("w"), server_of(F.col("value")).alias("server"),
        F.when(full, F.element_at(trimmed, -1)).alias("active"),
        F.when(full, F.col("seq")).alias("order"))
    agg = lines.groupBy("w", "server").agg(F.count(F.lit(1)).alias("requests"),
                                           F.max_by("active", "order").alias("active"))
    return agg.select(F.col("w.start").alias("window_start"), "server", "requests", "active")


def monitor_records(df: DataFrame, key_prefix: str, key_cols: list[str]) -> DataFrame:
    """(key, value JSON, ttl_s) monitor-store rows, one per input row."""
    key = F.concat_ws(":", F.lit(key_prefix), *[F.col(c).cast("string") for c in key_cols])
    return df.select(key.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"),
                     F.lit(MONITOR_TTL_S).cast("long").alias("ttl_s"))


def kept_events(stream: DataFrame, rules: list[FilterRule], delay: str) -> DataFrame:
    """Lines with a parsable request time t (watermarked), one per seq, kept by the filter."""
    t = event_time(part(split_parts(F.col("value")), 8))
    lines = stream.withColumn("t", t).filter(F.col("t").isNotNull())
    lines = lines.withWatermark("t", delay).dropDuplicates(["seq", "t"])
    return lines.filter(~dropped_predicate(filter_url(F.col("value")), rules))


def traffic_monitor(stream: DataFrame, rules: list[FilterRule], classify: list,
                    window: str = "10 minutes", delay: str = "5 hours") -> DataFrame:
    """Requests, searches, bookings and distinct clients per event-time window.

    Distinct clients come from a first aggregation by (window, ip) feeding a
    second by window, so no per-window set of IPs is held.
    """
    lines = kept_events(stream, rules, delay)
    request = part(split_parts(F.col("value")), 1)
    _, behavior = req.classify_columns(request, classify)
    per_ip = lines.select(F.window("t", window).alias("w"),
                          part(split_parts(F.col("value")), 6).alias("ip"),
                          behavior.alias("b")).groupBy("w", "ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("b") == 0).alias("s"),
        F.count_if(F.col("b") == 1).alias("k"))
    per_window = per_ip.groupBy(F.window(F.window_time("w"), window).alias("w2")).agg(
        F.sum("n").alias("requests"), F.sum("s").alias("searches"),
        F.sum("k").alias("bookings"), F.count(F.lit(1)).alias("clients"))
    return per_window.select(F.col("w2.start").alias("window_start"),
                             F.col("requests").cast("long"), F.col("searches").cast("long"),
                             F.col("bookings").cast("long"), F.col("clients").cast("long"))


# ----------------------------------------------------------------- detection

def _gaps(secs: Column) -> tuple[Column, Column]:
    """Gaps between the seconds of an array of (sec, cnt) critical visits, and the number of gaps inside a second."""
    ordered = F.array_sort(secs)
    zero = F.aggregate(ordered, F.lit(0).cast("long"), lambda acc, x: acc + x["cnt"] - 1)
    n = F.size(ordered)
    diffs = F.when(n > 1, F.transform(F.sequence(F.lit(2), n),
                                      lambda i: F.element_at(ordered, i)["sec"]
                                      - F.element_at(ordered, i - 1)["sec"])) \
        .otherwise(F.array().cast("array<bigint>"))
    return diffs, zero


def _gap_stats(secs: Column, thresholds: list[float]) -> dict[str, Column]:
    """Min gap and short-gap counts from an array of (sec, cnt) structs of critical visits."""
    diffs, zero = _gaps(secs)
    out = {"min_gap_s": F.when(zero > 0, F.lit(0).cast("long")).otherwise(F.array_min(diffs))}
    for thr in thresholds:
        zeros = zero if thr > 0 else F.lit(0).cast("long")
        out[gap_column(thr)] = (zeros + F.size(F.filter(diffs, lambda d: d < thr))).cast("long")
    return out


def gap_lengths(secs: Column) -> dict[str, Column]:
    """How often each gap length occurs, as an array of (gap, cnt).

    Different lengths of one day add up to a day at most, so there are never more than 416.
    """
    diffs, zero = _gaps(secs)

    def counted(found: Column) -> Column:
        return F.transform(F.array_distinct(found), lambda gap: F.struct(
            gap.alias("gap"), F.size(F.filter(found, lambda other: other == gap)).cast("long").alias("cnt")))

    # Bound to a variable, the gaps are computed once and not for every length.
    lengths = F.element_at(F.transform(F.array(diffs), counted), 1)
    none = F.struct(F.lit(0).cast("long").alias("gap"), zero.alias("cnt"))
    return {"gaps": F.concat(F.filter(F.array(none), lambda g: g["cnt"] > 0), lengths)}


def feature_lines(stream: DataFrame, filter_rules: list[FilterRule], classify: list,
                  parse: list[ParseRule], critical: list[str], delay: str = "5 hours") -> DataFrame:
    """What the features need of each kept line (one per seq), with its watermarked time ``t``."""
    return narrow_lines(kept_events(stream, filter_rules, delay), req.RequestRules(classify, parse), critical)


def narrow_lines(lines: DataFrame, rules: req.RequestRules, critical: list[str]) -> DataFrame:
    """Raw lines with a request time ``t``, reduced to what the features need of them."""
    analysed = req.analysed_lines(req.request_fields(lines, keep=["t"]), rules)
    search = F.when(F.col("behavior_type") == req.SEARCH,
                    req.first_search([r for r in rules.parse if r.behavior_type == req.SEARCH]))
    return req.with_evaluated(analysed, "_search", search).select(
        "t", "seq", "kafka_ts", "ip", "user_agent",
        any_full_match(F.col("request"), critical).alias("is_critical"),
        cookie_value(clean_cookie(F.col("cookie")), SESSION_COOKIE).alias("session_id"),
        F.col("_search.dep_city").alias("dep_city"), F.col("_search.arr_city").alias("arr_city"))


def detect_features(lines: DataFrame, gap_columns: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Daily per-client features over a stream of ``feature_lines``, emitted when a day closes.

    ``gap_columns`` names what to keep of the critical visits, given as an array of (sec, cnt).

    Stage 1 aggregates (day, ip, fact) where a fact is a request, a user
    agent, an itinerary, a critical-page session or a critical second; stage 2
    folds facts into client features (the critical seconds of a client-day
    are at most 86,400); stage 3 sums requests per (day, block) and hands the
    block total back to every client of the block.
    """
    crit, session = F.col("is_critical"), F.col("session_id")

    def fact(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("k"), a.alias("a"), b.alias("b"))

    none = F.lit("")
    facts = F.array(
        fact("n", none, none),
        F.when(F.col("user_agent") != "", fact("ua", F.col("user_agent"), none)),
        F.when((F.coalesce("dep_city", none) != "") & (F.coalesce("arr_city", none) != ""),
               fact("trip", F.col("dep_city"), F.col("arr_city"))),
        F.when(crit & (session != ""), fact("ck", session, none)),
        F.when(crit, fact("sec", F.unix_seconds("t").cast("string"), none)))
    exploded = lines.select("t", "ip", crit.alias("crit"), F.explode(facts).alias("f")).filter(
        F.col("f").isNotNull())
    stage1 = exploded.groupBy(F.window("t", "1 day").alias("w"), "ip",
                              F.col("f.k").alias("k"), F.col("f.a").alias("a"),
                              F.col("f.b").alias("b")).agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if("crit").alias("c"))
    k = F.col("k")
    stage2 = stage1.groupBy(F.window(F.window_time("w"), "1 day").alias("w"), "ip").agg(
        F.sum(F.when(k == "n", F.col("cnt"))).alias("requests"),
        F.coalesce(F.sum(F.when(k == "n", F.col("c"))), F.lit(0)).alias("critical_requests"),
        F.count_if(k == "ua").alias("user_agents"),
        F.count_if(k == "trip").alias("trips"),
        F.count_if(k == "ck").alias("cookies"),
        F.collect_list(F.when(k == "sec", F.struct(F.col("a").cast("long").alias("sec"),
                                                   F.col("cnt").alias("cnt")))).alias("secs"))
    gaps = gap_columns(F.col("secs"))
    per_client = stage2.select("w", "ip", "requests", "critical_requests", "user_agents", "trips",
                               "cookies", *[v.alias(n) for n, v in gaps.items()])
    member_cols = [c for c in per_client.columns if c != "w"]
    stage3 = per_client.groupBy(F.window(F.window_time("w"), "1 day").alias("w"),
                                ip_block(F.col("ip")).alias("block")).agg(
        F.sum("requests").alias("block_requests"),
        F.collect_list(F.struct(*member_cols)).alias("members"))
    features = stage3.select("w", "block", "block_requests", F.inline("members"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return features.withColumn("day", day).drop("w")


def detect_blacklist(stream: DataFrame, filter_rules: list[FilterRule], classify: list,
                     parse: list[ParseRule], critical: list[str], flows: list[Flow],
                     flow_rules: list[FlowRule], delay: str = "5 hours") -> DataFrame:
    """Blacklist entries of closed days, scored exactly as the batch flagship."""
    lines = feature_lines(stream, filter_rules, classify, parse, critical, delay)
    features = detect_features(lines, lambda secs: _gap_stats(secs, scoring.gap_thresholds(flow_rules)))
    scored = features.select("day", "ip", F.inline(scoring.flow_results(flows, flow_rules)))
    entries = scoring.emit_blacklist(scored)
    return entries.select("day", "ip", "flow_id", "score", "limit_score", "strategy_code",
                          "hit_rules", "key", "value", "expires_ms")


def publisher(spark: SparkSession, archive_path: str, store_path: str) -> Callable[[DataFrame, int], None]:
    """What to do with each micro-batch of blacklist entries: archive them by hour and publish them.

    Archive folders and store versions are named after the micro-batch, so a replayed one repeats
    nothing.  Entries are archived in the hour they start.  Each store version leaves out what has expired
    by the newest entry's start; of the versions made here, the last three stay for readers.
    """
    older, made = set(store_versions(spark, store_path)), []
    start_ms = F.col("expires_ms") - scoring.BLACKLIST_TTL_MS

    def publish(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(start_ms)).collect()[0][0]
        if newest is None:
            return
        write_hourly(archive_rows(batch, at=F.timestamp_millis(start_ms)), archive_path, run=f"stream-{batch_id}")
        version = upsert_store(batch.sparkSession, store_path, f"stream-{batch_id}",
                               batch.select("key", "value", "expires_ms"), newest)
        if version not in older and version not in made:
            made.append(version)
        for old in made[:-3]:
            remove_folder(batch.sparkSession, old)
        del made[:-3]

    return publish


def start_detection(entries: DataFrame, out_path: str, archive_path: str, store_path: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the entries of a detection stream, archive them by hour and publish them."""
    return start_to_folder(entries, out_path, checkpoint,
                           publisher(entries.sparkSession, archive_path, store_path), trigger)


def start_to_folder(df: DataFrame, out_path: str, checkpoint: str,
                    on_batch: Callable[[DataFrame, int], None] | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append a streaming result into ``out_path/batch_id=N`` (a replayed batch adds nothing)."""
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out_path}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(batch.sparkSession.read.parquet(f"{out_path}/batch_id={batch_id}"), batch_id)

    return (df.writeStream.outputMode("append").foreachBatch(run_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_batches(spark: SparkSession, out_path: str, schema: str | None = None) -> DataFrame:
    """Everything a folder sink wrote, without the batch id column."""
    reader = spark.read
    try:
        df = reader.parquet(out_path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id", "arrival_hour")



# ------------------------------------------------------------------ sessions

def client_sessions(stream: DataFrame, filter_rules: list[FilterRule], critical: list[str],
                    gap_s: int = 1800, delay: str = "5 hours") -> DataFrame:
    """Client sessions on a stream, emitted when a session can no longer grow.

    A session window of ``gap_s + 1`` seconds joins lines at most ``gap_s``
    apart (request times are whole seconds), which are exactly the batch
    sessions: a new one starts only after more than ``gap_s`` seconds of
    silence.
    """
    lines = kept_events(stream, filter_rules, delay)
    p = split_parts(F.col("value"))
    staged = lines.select("t", part(p, 6).alias("ip"),
                          any_full_match(part(p, 1), critical).alias("crit"))
    sessions = staged.groupBy("ip", F.session_window("t", f"{gap_s + 1} seconds").alias("s")).agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("requests"), F.count_if("crit").alias("critical_requests"))
    return sessions.select("ip", "session_start", "session_end", "requests", "critical_requests")


# ------------------------------------------------------------- redeliveries

def start_drop_redeliveries(stream: DataFrame, out_path: str, checkpoint: str, window_s: int = 60,
                            trigger: dict | None = None) -> StreamingQuery:
    """Write the stream without messages that the collector delivered twice.

    Each micro-batch is judged by the batch rule, together with the messages of the last
    ``window_s`` seconds of arrival time.  These are the only state; they lie in
    ``out_path/recent/batch_id=N``, and the rows that stay in ``out_path/kept/batch_id=N``.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("seq", "kafka_ts", "value").dropDuplicates(["seq"])
        recent = spark.createDataFrame([], rows.schema)
        if batch_id > 0:
            recent = spark.read.schema(rows.schema).parquet(f"{out_path}/recent/batch_id={batch_id - 1}")
        new = rows.join(recent.select("seq"), "seq", "left_anti")
        both = recent.unionByName(new)
        kept = dedupe_redeliveries(both, window_s, by_arrival=True).join(new.select("seq"), "seq", "left_semi")
        write_once(kept, f"{out_path}/kept/batch_id={batch_id}")
        last = both.agg(F.max("kafka_ts").alias("last"))
        tail = both.join(F.broadcast(last), F.unix_micros("kafka_ts") >= F.unix_micros("last") - window_s * 1_000_000)
        write_once(tail.drop("last"), f"{out_path}/recent/batch_id={batch_id}")

    return (stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ----------------------------------------------------------- monitor store

def publish_monitor(batch: DataFrame, store_path: str, key_prefix: str, key_cols: list[str],
                    batch_id: int) -> None:
    """Write one micro-batch's monitor records (key, JSON value, 86,400 s TTL).

    Each batch writes its own folder once, so a replayed batch does not repeat
    records.
    """
    write_once(monitor_records(batch, key_prefix, key_cols), f"{store_path}/batch_id={batch_id}")
