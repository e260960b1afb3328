"""Named batch queries over a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame whose
columns are the query's documented output.  ``data_dir`` holds one Parquet
dataset per table (``access_log.parquet``, ``filter_rules.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysentry.functions.cookies import USER_COOKIE, SESSION_COOKIE, clean_cookie, cookie_value
from skysentry.functions.fields import local_dt_hour, part, split_parts
from skysentry.operators import features as feat
from skysentry.operators import logs, monitor, privacy
from skysentry.operators import requests as req
from skysentry.operators import scoring
from skysentry.operators.filtering import filter_urls as filter_urls_op
from skysentry.operators.logs import distinct_seq
from skysentry.plans.workspace import Workspace, epoch_ms
from skysentry.sources.rules import read_rule_table as read_rule_table_op

DAY_IP = ["day", "ip"]


# ------------------------------------------------------------------ raw lines

def split_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its 12 named fields."""
    return logs.split_log_fields(Workspace(spark, data_dir).log)


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout check of every line: n_fields and a status (ok or the first problem)."""
    return logs.validate_log_lines(Workspace(spark, data_dir).log)


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without collector redeliveries (identical value within 60 s of arrival)."""
    return logs.dedupe_redeliveries(Workspace(spark, data_dir).log)


def late_arrivals(spark: SparkSession, data_dir: str, min_s: int = 300) -> DataFrame:
    """Lines that reached the topic more than ``min_s`` seconds after their request time."""
    return logs.late_arrivals(Workspace(spark, data_dir).log, min_s)


def clean_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie field with every whitespace and NUL character removed."""
    log = Workspace(spark, data_dir).log
    cookie = part(split_parts(F.col("value")), 10)
    return distinct_seq(log.select("seq", clean_cookie(cookie).alias("cookie")))


def cookie_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ID and user ID read from each line's cookie."""
    log = Workspace(spark, data_dir).log
    cleaned = clean_cookie(part(split_parts(F.col("value")), 10))
    return distinct_seq(log.select("seq", cleaned.alias("_c")).select(
        "seq", cookie_value(F.col("_c"), SESSION_COOKIE).alias("session_id"),
        cookie_value(F.col("_c"), USER_COOKIE).alias("user_id")))


def flag_known_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each line's client IP is on the known high-frequency list."""
    ws = Workspace(spark, data_dir)
    from skysentry.operators.enrich import flag_known_ips as flag
    return flag(ws.log, ws.table("known_ips"))


# ------------------------------------------------------------------ filtering

def read_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL filter rules with a flag telling usable patterns from broken ones."""
    ws = Workspace(spark, data_dir)
    return read_rule_table_op(spark, ws.table("filter_rules"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, url) of the lines whose URL matches no filter rule."""
    ws = Workspace(spark, data_dir)
    return filter_urls_op(ws.log, ws.filter_rules)


def mask_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with mobile phone numbers replaced by their MD5."""
    return privacy.mask_phone_numbers(Workspace(spark, data_dir).log)


def mask_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with phone and national ID numbers replaced by their MD5."""
    return privacy.mask_national_ids(Workspace(spark, data_dir).log)


# ------------------------------------------------------------------- monitor

def server_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per server address, before filtering."""
    return monitor.server_request_counts(Workspace(spark, data_dir).log)


def server_active_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest active-connection count per server address."""
    return monitor.server_active_connections(Workspace(spark, data_dir).log)


def link_snapshot(spark: SparkSession, data_dir: str,
                  as_of: str = "2026-03-09T00:00:00+00:00") -> DataFrame:
    """The per-batch server monitor record as one JSON value with its TTL."""
    return monitor.link_snapshot(Workspace(spark, data_dir).log, epoch_ms(as_of))


# ------------------------------------------------------------------- features

def _features(spark: SparkSession, data_dir: str, trips: bool = False,
              distinct_counts: bool = False, gaps: bool = False) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return feat.daily_features(ws.feature_base(with_trips=trips), [],
                               distinct_counts=distinct_counts, gaps=gaps)


def ip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests per client IP."""
    return _features(spark, data_dir).select("day", "ip", "requests")


def ip_block_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests of each client's IP block, per client."""
    return _features(spark, data_dir).select("day", "ip", "block", "block_requests")


def critical_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests to critical pages per client IP."""
    return _features(spark, data_dir).select("day", "ip", "critical_requests")


def distinct_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily number of different non-empty user agents per client IP."""
    return _features(spark, data_dir, distinct_counts=True).select("day", "ip", "user_agents")


def critical_min_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest gap in seconds between consecutive critical visits of a client-day."""
    return _features(spark, data_dir, gaps=True).select("day", "ip", "min_gap_s")


def critical_short_gaps(spark: SparkSession, data_dir: str, gap_s: int = 3600) -> DataFrame:
    """Daily count of consecutive critical visits closer than ``gap_s`` seconds."""
    ws = Workspace(spark, data_dir)
    f = feat.daily_features(ws.feature_base(with_trips=False), [gap_s], distinct_counts=False)
    return f.select("day", "ip", F.col(feat.gap_column(gap_s)).alias("short_gaps"))


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily number of different (departure, arrival) itineraries a client searched."""
    return _features(spark, data_dir, trips=True, distinct_counts=True).select("day", "ip", "trips")


def critical_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily number of different session cookies a client used on critical pages."""
    return _features(spark, data_dir, distinct_counts=True).select("day", "ip", "cookies")


# -------------------------------------------------------------------- scoring

def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client-day scored against every flow."""
    return Workspace(spark, data_dir).scored()


def emit_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist entries for over-limit flow results."""
    entries = scoring.emit_blacklist(Workspace(spark, data_dir).scored())
    return entries.select("day", "ip", "flow_id", "key", "value", "expires_ms")


def blacklist_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: clients over a flow's limit, with their scores and blacklist entries."""
    entries = scoring.emit_blacklist(Workspace(spark, data_dir).scored())
    return entries.select("day", "ip", "flow_id", "score", "limit_score", "strategy_code",
                          "hit_rules", "key", "value", "expires_ms")


def archive_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist entries in the three-column text layout of the hourly archive."""
    from skysentry.operators.blacklist import archive_rows
    return archive_rows(blacklist_clients(spark, data_dir))


def rule_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each counting scoring rule fires across all client-days."""
    ws = Workspace(spark, data_dir)
    return scoring.rule_hit_summary(ws.scored(), ws.flow_rules, spark)


def scored_requests(spark: SparkSession, data_dir: str, with_hours: bool = False) -> DataFrame:
    """Each request with its client-day features and all flow results.

    ``with_hours`` adds the dt/hour (UTC+8) of the line's request time, for
    archiving the rows by hour.
    """
    ws = Workspace(spark, data_dir)
    # The narrow per-line base feeds both the features and the per-line rows;
    # materialising it once in the checkpoint folder avoids parsing the log twice.
    base = ws.feature_base().checkpoint()
    f = feat.daily_features(base, scoring.gap_thresholds(ws.flow_rules))
    with_flows = f.select(
        "day", "ip", "block_requests", "requests", "critical_requests", "user_agents",
        "min_gap_s", "short_gaps", "trips", "cookies",
        scoring.flow_results(ws.flows, ws.flow_rules).alias("flows"))
    dt, hour = local_dt_hour(F.col("t"))
    lines = base.select("seq", "day", "ip", dt.alias("dt"), hour.alias("hour"))
    out = lines.join(with_flows, DAY_IP).select(
        "seq", "day", "ip", "block_requests", "requests", "critical_requests", "user_agents",
        "min_gap_s", "short_gaps", "trips", "cookies", "flows", "dt", "hour")
    return out if with_hours else out.drop("dt", "hour")


def sliding_client_features(spark: SparkSession, data_dir: str, length_s: int = 3600,
                            slide_s: int = 900, gap_s: float = 60) -> DataFrame:
    """All eight features per client and sliding window, for bursts that daily totals hide."""
    return feat.windowed_features(Workspace(spark, data_dir).feature_base(), length_s, slide_s, gap_s)


# ------------------------------------------------------- classification/rules

def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight type and behaviour of each kept line from the URL classification rules."""
    a = Workspace(spark, data_dir).analysed()
    return distinct_seq(a.select("seq", "flight_type", "behavior_type"))


def audit_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each URL rule matches and how many it decides."""
    from skysentry.operators import rule_index
    ws = Workspace(spark, data_dir)
    rules = rule_index.indexed_rules(ws.table("filter_rules"), ws.table("classify_rules"), ws.table("parse_rules"))
    return rule_index.audit_url_rules(ws.log, rules)


def match_parse_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parse rule that applies to each kept line (null when none)."""
    return distinct_seq(Workspace(spark, data_dir).analysed().select("seq", "rule_id"))


def trip_type_from_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip type from the number of dates in each kept line's referrer."""
    from skysentry.operators.extraction import trip_type_from_referrer as op
    return op(Workspace(spark, data_dir).analysed())


def trip_type_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip type from the SEGTYPE element of kept lines with a body."""
    from skysentry.operators.extraction import trip_type_from_xml as op
    return op(Workspace(spark, data_dir).kept())


# ------------------------------------------------------------------- payloads

def _searches(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    from skysentry.operators.extraction import searches_in_format
    ws = Workspace(spark, data_dir)
    return searches_in_format(ws.analysed(), ws.request_rules.parse, fmt)


def searches_from_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight searches from GET query strings."""
    return _searches(spark, data_dir, "get")


def searches_from_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight searches from URL-encoded form bodies."""
    return _searches(spark, data_dir, "form")


def searches_from_form_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight searches from JSON carried in a named form field."""
    return _searches(spark, data_dir, "form_json")


def searches_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight searches from plain JSON bodies."""
    return _searches(spark, data_dir, "json")


def searches_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight searches and trip type from XML bodies."""
    return _searches(spark, data_dir, "xml")


def extract_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search line as a structured flight search."""
    from skysentry.operators.extraction import extract_searches as op
    ws = Workspace(spark, data_dir)
    return op(ws.analysed(), ws.request_rules.parse)


def _bookings(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    from skysentry.operators.extraction import bookings_in_format
    ws = Workspace(spark, data_dir)
    return bookings_in_format(ws.analysed(), ws.request_rules.parse, fmt)


def bookings_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking details from JSON bodies."""
    return _bookings(spark, data_dir, "json")


def bookings_from_form_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking details from a JSON array in a named form field."""
    return _bookings(spark, data_dir, "form_json")


def bookings_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking details from XML bodies."""
    return _bookings(spark, data_dir, "xml")


def extract_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking line as a structured, pseudonymised booking."""
    from skysentry.operators.extraction import extract_bookings as op
    ws = Workspace(spark, data_dir)
    return op(ws.analysed(), ws.request_rules.parse, hashed=True)


def pseudonymise_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed contact phone, guest ID and passenger ID numbers of extracted bookings."""
    from skysentry.operators.extraction import extract_bookings as op
    ws = Workspace(spark, data_dir)
    clear = op(ws.analysed(), ws.request_rules.parse, hashed=False)
    return privacy.pseudonymise_bookings(clear).select("seq", "contact_phone", "guest_id",
                                                       "id_number")


def json_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level members of JSON-object bodies as a long table."""
    from skysentry.operators.extraction import json_attributes as op
    return op(Workspace(spark, data_dir).log)


def xml_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger ID and flight number node lists of XML bodies as a long table."""
    from skysentry.operators.extraction import xml_attributes as op
    return op(Workspace(spark, data_dir).log)


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query-string and form parameter, raw and decoded."""
    from skysentry.operators.extraction import request_parameters as op
    return op(Workspace(spark, data_dir).log)


# ------------------------------------------------------ processed requests

def _structured(ws: Workspace, by_arrival: bool = False) -> DataFrame:
    from skysentry.operators.enrich import structure_requests as op
    # Whole lines are shuffled once either way; before the parsing, every copy is parsed once too.
    lines = distinct_seq(ws.kept(by_arrival).select("seq", "kafka_ts", "value"))
    return op(ws.analysed(lines), ws.request_rules.parse, ws.table("known_ips"))


PROCESSED_COLUMNS = ["seq", "method", "request", "remote_addr", "user_agent", "time_iso8601",
                     "server_addr", "is_known_ip", "flight_type", "behavior_type", "travel_type",
                     "flight_date", "dep_city", "arr_city", "session_id", "user_id", "referrer",
                     "has_search", "has_booking"]


def structure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed request of each kept line (payloads in nested columns)."""
    return _structured(Workspace(spark, data_dir)).select(*PROCESSED_COLUMNS, "search", "booking")


def export_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed requests as 19-field wire messages."""
    from skysentry.operators.enrich import export_processed as op
    return op(_structured(Workspace(spark, data_dir)))


def import_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed wire messages parsed back into typed processed requests."""
    from skysentry.operators.enrich import export_processed as export, import_processed as op
    from skysentry.operators.enrich import route_requests as route
    structured = _structured(Workspace(spark, data_dir))
    search_type = structured.schema["search"].dataType.simpleString()
    booking_type = structured.schema["booking"].dataType.simpleString()
    messages = export(route(structured)).select("seq", "message")
    return op(messages, search_type, booking_type)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination topic of each processed search and booking."""
    from skysentry.operators.enrich import route_requests as op
    return op(_structured(Workspace(spark, data_dir))).select("seq", "topic")


def routed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked wire messages of searches and bookings with their topic (rules in force at arrival).

    ``has_separator`` flags messages with the field separator inside a field.
    """
    from skysentry.operators.enrich import export_processed as export, route_requests as route
    routed = route(_structured(Workspace(spark, data_dir), by_arrival=True))
    return export(routed, keep=["topic"], masked=True)


def route_processed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic and message of every search and booking."""
    return routed_messages(spark, data_dir).select(
        "seq", "topic", F.col("behavior_type").cast("int"), "message")


def preprocess_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly preprocessing counts: read, dropped, searches, bookings, unparsable."""
    from skysentry.operators.enrich import preprocess_metrics as op
    from skysentry.operators.filtering import dropped_predicate
    from skysentry.functions.fields import filter_url
    ws = Workspace(spark, data_dir)
    lines = req.request_fields(ws.log).withColumn(
        "kept", ~dropped_predicate(filter_url(F.col("value")), ws.filter_rules))
    analysed = req.analysed_lines(lines, ws.request_rules)
    error = (F.when(F.col("behavior_type") == req.SEARCH, ws.search_struct()["parse_error"])
             .when(F.col("behavior_type") == req.BOOKING, ws.booking_struct()["parse_error"]))
    rows = distinct_seq(analysed.select("seq", "kafka_ts", "kept", "behavior_type",
                                        error.alias("parse_error")))
    return op(rows)


def mask_log_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, masked lines with the dt/hour (UTC+8) of their request time."""
    from skysentry.functions.fields import event_time
    from skysentry.functions.masking import mask_identifiers
    ws = Workspace(spark, data_dir)
    kept = distinct_seq(ws.kept().select("seq", "kafka_ts", "value"))
    t = event_time(part(split_parts(F.col("value")), 8))
    when_t = F.coalesce(t, F.col("kafka_ts"))
    dt, hour = local_dt_hour(when_t)
    return kept.select("seq", dt.alias("dt"), hour.alias("hour"), mask_identifiers(F.col("value")).alias("value"))


def audit_masked_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone and ID numbers that the masked archive still holds inside encoded text."""
    return privacy.encoded_identifiers(mask_log_archive(spark, data_dir))


# ------------------------------------------------------------ blacklist store

DEFAULT_RESTORE_AS_OF = "2026-03-05T10:30:00+08:00"


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    from skysentry.sources.tables import read_blacklist_archive
    return read_blacklist_archive(spark, Workspace(spark, data_dir).path("blacklist_archive"))


def blacklist_max_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest numeric expiry per archived key."""
    from skysentry.operators.blacklist import blacklist_max_expiry as op
    return op(_archive(spark, data_dir))


def blacklist_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived entry with the latest expiry per key."""
    from skysentry.operators.blacklist import blacklist_latest as op
    return op(_archive(spark, data_dir))


def blacklist_unexpired(spark: SparkSession, data_dir: str,
                        as_of: str = DEFAULT_RESTORE_AS_OF) -> DataFrame:
    """Archived rows with at least one whole second left at ``as_of``."""
    from skysentry.operators.blacklist import blacklist_unexpired as op
    return op(_archive(spark, data_dir), epoch_ms(as_of))


def read_recent_hours(spark: SparkSession, data_dir: str,
                      as_of: str = DEFAULT_RESTORE_AS_OF) -> DataFrame:
    """Archive rows of the hour of ``as_of`` and the hour before (UTC+8)."""
    from skysentry.operators.blacklist import read_recent_hours as op
    return op(_archive(spark, data_dir), epoch_ms(as_of))


def restore_blacklist(spark: SparkSession, data_dir: str,
                      as_of: str = DEFAULT_RESTORE_AS_OF) -> DataFrame:
    """Live entries rebuilt from the last two archive hours."""
    from skysentry.operators.blacklist import restore_blacklist as op
    return op(_archive(spark, data_dir), epoch_ms(as_of))


def blacklist_missing(spark: SparkSession, data_dir: str,
                      live_as_of: str = "2026-03-05T09:30:00+08:00",
                      as_of: str = DEFAULT_RESTORE_AS_OF) -> DataFrame:
    """Restorable entries whose key is not live yet."""
    from skysentry.operators.blacklist import blacklist_missing as op, restore_blacklist as restore
    archive = _archive(spark, data_dir)
    live = restore(archive, epoch_ms(live_as_of)).select("key")
    return op(restore(archive, epoch_ms(as_of)), live)


def blacklist_restore_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_RESTORE_AS_OF,
                          live: DataFrame | None = None) -> DataFrame:
    """The live store after the recovery job has run on ``live`` (an empty store by default)."""
    from skysentry.operators.blacklist import purge_expired
    from skysentry.session import scratch_path
    from skysentry.sinks.storage import latest_store, restore_live_store, write_version
    store = scratch_path(spark, "live-store")
    if live is not None:
        write_version(spark, store, "before", live)
    restore_live_store(spark, _archive(spark, data_dir), store, epoch_ms(as_of))
    return purge_expired(latest_store(spark, store), epoch_ms(as_of))


def publish_with_ttl(spark: SparkSession, data_dir: str,
                     as_of: str = "2026-03-05T00:00:00+00:00") -> DataFrame:
    """The live store after publishing the flagship's entries at ``as_of``."""
    from skysentry.operators.blacklist import publish_with_ttl as op
    return op(blacklist_clients(spark, data_dir), epoch_ms(as_of))


def merge_live_blacklist(spark: SparkSession, data_dir: str,
                         as_of: str = "2026-03-09T00:00:00+00:00") -> DataFrame:
    """Keyed live blacklist after upserting every day's entries and purging expired keys."""
    from skysentry.operators.blacklist import merge_entries, purge_expired
    entries = emit_blacklist(spark, data_dir)
    return purge_expired(merge_entries(None, entries), epoch_ms(as_of))


# ------------------------------------------------------------------ analytics

def top_crawler_ips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest client IPs of each day."""
    from skysentry.operators.analytics import top_crawler_ips as op
    return op(ip_requests(spark, data_dir), k)


def look_to_book_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily searches, bookings and their ratio per client IP."""
    from skysentry.operators.analytics import look_to_book_ratio as op
    from skysentry.functions.fields import event_time, utc_day
    a = Workspace(spark, data_dir).analysed()
    t = event_time(F.col("time"))
    lines = distinct_seq(a.select("seq", utc_day(t).alias("day"), "ip", "behavior_type"))
    return op(lines.filter(F.col("day").isNotNull()))


def route_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily searches and distinct clients per itinerary."""
    from skysentry.operators.analytics import route_search_demand as op
    return op(extract_searches(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Client sessions split by 30 minutes of silence, with request counts."""
    from skysentry.operators.analytics import client_sessions as op
    return op(Workspace(spark, data_dir).feature_base(with_trips=False), gap_s)


def request_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of daily requests per client."""
    from skysentry.operators.analytics import request_rate_quantiles as op
    return op(ip_requests(spark, data_dir))


def ip_distinct_agents_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct user agents per client IP."""
    from skysentry.operators.analytics import ip_distinct_agents_approx as op
    return op(Workspace(spark, data_dir).feature_base(with_trips=False))


def period_distincts_approx(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Approximate distinct user agents, trips and sessions per client over ``days`` days, from stored summaries."""
    from skysentry.operators.summaries import client_summaries, period_distincts
    from skysentry.session import stored
    return period_distincts(stored(client_summaries(Workspace(spark, data_dir).feature_base()), "client-summaries"), days)


def mine_known_ips(spark: SparkSession, data_dir: str, min_share: float = 0.002, max_error: float = 0.0005) -> DataFrame:
    """Every address with a share of the traffic, and listed ones without, from stored summaries."""
    from skysentry.operators.summaries import busy_ips, traffic_summaries
    from skysentry.session import stored
    ws = Workspace(spark, data_dir)
    return busy_ips(stored(traffic_summaries(ws.feature_base(with_trips=False), max_error), "traffic-summaries"), ws.table("known_ips"), min_share)


def hourly_distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct client IPs per hour and server."""
    from skysentry.operators.analytics import hourly_distinct_clients_approx as op
    return op(Workspace(spark, data_dir).log)


def flow_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of each flow against analyst verdicts."""
    from skysentry.operators.analytics import flow_label_agreement as op
    ws = Workspace(spark, data_dir)
    return op(ws.scored(), ws.table("crawler_labels"), ws.table("flows"))


def ip_linkage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of client IPs linked by shared session or user cookies."""
    from skysentry.operators.linkage import ip_components, link_edges
    a = Workspace(spark, data_dir).analysed()
    cleaned = clean_cookie(F.col("cookie"))
    lines = distinct_seq(a.select("seq", "ip",
                                  cookie_value(cleaned, SESSION_COOKIE).alias("session_id"),
                                  cookie_value(cleaned, USER_COOKIE).alias("user_id")))
    return ip_components(spark, lines.select("ip"), link_edges(lines))


def crawler_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler probability of every client-day from a model fitted on analyst labels."""
    from skysentry.operators.analytics import latest_verdicts
    from skysentry.operators.classifier import train_and_score
    ws = Workspace(spark, data_dir)
    return train_and_score(ws.features(), latest_verdicts(ws.table("crawler_labels")))


# ---------------------------------------------------------------- enforcement

def blacklisted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests a client sent while it was blacklisted, with the strategy in force."""
    from skysentry.operators.enforcement import blacklisted_requests as op
    requests = Workspace(spark, data_dir).feature_base(with_trips=False).select("seq", "t", "ip")
    return op(requests, _archive(spark, data_dir))


def attribute_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking with the client's latest earlier search of the same trip."""
    from skysentry.operators.enforcement import attribute_bookings as op
    return op(extract_bookings(spark, data_dir), extract_searches(spark, data_dir))


def seat_hoarding_blacklist(spark: SparkSession, data_dir: str, max_seats: int = 9) -> DataFrame:
    """Blacklist entries of clients that hold more than ``max_seats`` seats in a day."""
    from skysentry.operators.enforcement import seat_hoarding as op
    return op(extract_bookings(spark, data_dir), max_seats)


def trial_disabled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-days each disabled rule would hit, and whether the decision would change."""
    from skysentry.operators.enforcement import rules_on_trial, trial_disabled_rules as op
    ws = Workspace(spark, data_dir)
    thresholds = scoring.gap_thresholds([*ws.flow_rules, *rules_on_trial(ws.flow_rules)])
    return op(feat.daily_features(ws.feature_base(), thresholds), ws.flows, ws.flow_rules)


def tune_flow_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flow the score limit that agrees best with analyst verdicts."""
    from skysentry.operators.enforcement import tune_flow_limits as op
    ws = Workspace(spark, data_dir)
    return op(ws.scored(), ws.table("crawler_labels"), ws.table("flows"))


# ------------------------------------------------------------------- archives

def write_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log under dt/hour directories of its arrival time and read it back."""
    from skysentry.session import scratch_path
    from skysentry.sinks.storage import write_hourly as write
    from skysentry.sources.tables import ACCESS_LOG_SCHEMA
    path = scratch_path(spark, "write-hourly")
    log = Workspace(spark, data_dir).log
    write(log, path, F.col("kafka_ts"))
    return spark.read.schema(ACCESS_LOG_SCHEMA + ", dt string, hour string").parquet(path)


def mask_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and mask the landed log, store it by request hour, and read it back."""
    from skysentry.session import scratch_path
    from skysentry.sinks.storage import write_hourly as write
    path = scratch_path(spark, "masked-log")
    write(mask_log_archive_rows(spark, data_dir), path, run="all")
    return spark.read.schema("seq bigint, value string, dt string, hour string").parquet(path) \
        .select("seq", "dt", "hour", "value")
