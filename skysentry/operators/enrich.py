"""Enrichment into processed requests, their wire format, routing and metrics.

A processed request gathers, per kept line: masked raw fields, labels
(flight, behaviour, travel type), identities from cookies, the known-IP flag,
core trip fields and the optional search and booking payloads.  Payloads are
extracted from the original body and identifiers are hashed exactly once;
the raw request and referrer are masked before they are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.functions.cookies import SESSION_COOKIE, USER_COOKIE, clean_cookie, cookie_value
from skysentry.functions.fields import SEPARATOR, part, split_parts
from skysentry.functions.masking import mask_identifiers
from skysentry.operators import requests as req
from skysentry.operators.extraction import booking_columns
from skysentry.operators.logs import distinct_seq

# Topic names for routed searches and bookings.
TOPICS = {req.SEARCH: "processedQuery", req.BOOKING: "processedBook"}

# Wire names of the enum codes.
BEHAVIOR_NAMES = {0: "Query", 1: "Book", -1: "Other"}
FLIGHT_NAMES = {0: "National", 1: "International", -1: "Other"}
TRAVEL_NAMES = {0: "OneWay", 1: "RoundTrip", -1: "Unknown"}

WIRE_FIELDS = ["source", "method", "request", "remote_addr", "user_agent", "time_iso8601",
               "server_addr", "is_known_ip", "flight_type", "behavior_type", "travel_type",
               "flight_date", "dep_city", "arr_city", "session_id", "user_id", "search_json",
               "booking_json", "referrer"]
# Request and referrer are masked when requests are structured, and bookings hold hashes.
FREE_TEXT_FIELDS = ["method", "remote_addr", "user_agent", "time_iso8601", "server_addr",
                    "flight_date", "dep_city", "arr_city", "session_id", "user_id", "search_json"]
NULL_TEXT = "NULL"

_EDGE_SPACE = "^\\s+|\\s+$"


def normalise_ip(ip: Column) -> Column:
    return F.lower(F.regexp_replace(ip, _EDGE_SPACE, ""))


def with_known_ip(df: DataFrame, known_ips: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``is_known_ip``: whether the normalised IP is on the list."""
    keys = (known_ips.select(normalise_ip(F.col("ip")).alias("_k")).filter("_k != ''")
            .distinct().withColumn("_hit", F.lit(True)))
    joined = df.withColumn("_k", normalise_ip(F.col(ip_col))).join(keys, "_k", "left")
    return joined.withColumn("is_known_ip", F.coalesce("_hit", F.lit(False))).drop("_k", "_hit")


def flag_known_ips(log: DataFrame, known_ips: DataFrame) -> DataFrame:
    """(seq, ip, is_known_ip) for every line."""
    lines = distinct_seq(log.select("seq", part(split_parts(F.col("value")), 6).alias("ip")))
    return with_known_ip(lines, known_ips).select("seq", "ip", "is_known_ip")


def structure_requests(analysed: DataFrame, rules: list, known_ips: DataFrame) -> DataFrame:
    """Processed requests for analysed (kept) lines, which must hold one row per seq.

    Columns follow the processed-request layout, plus ``search`` and
    ``booking`` nested payloads (booking identifiers hashed, phone and ID numbers in their other
    fields masked).
    """
    search_rules = [r for r in rules if r.behavior_type == req.SEARCH]
    booking_rules = [r for r in rules if r.behavior_type == req.BOOKING]
    rule_flight = req.rule_flight_types(rules)
    staged = analysed.select(
        "seq", "method", "request", "referrer", "ip", "user_agent", "time", "server", "cookie",
        "flight_type", "behavior_type", "ref_travel", "rule_id", "_qp", "_bp", "_doc", "_doc_ok",
        "_json_ok", "_form_bad", "content_type", "body", rule_flight.alias("_rule_flight"))
    staged = req.with_evaluated(staged, "_s", F.when(F.col("behavior_type") == req.SEARCH,
                                                     req.first_search(search_rules)))
    staged = req.with_evaluated(staged, "_b", F.when(F.col("behavior_type") == req.BOOKING,
                                                     req.first_booking(booking_rules)))
    s, b = F.col("_s"), F.col("_b")
    search_flight = F.coalesce(F.col("_rule_flight"), F.lit(-1))
    search_travel = F.when(s["travel_type"].isin(0, 1), s["travel_type"]).otherwise(F.col("ref_travel"))
    has_search = s.isNotNull() & ~s["is_empty"]
    has_booking = b.isNotNull() & ~b["parse_error"]
    payload_flight = F.when((F.col("behavior_type") == req.SEARCH) & search_flight.isin(0, 1),
                            search_flight) \
        .when((F.col("behavior_type") == req.BOOKING) & F.col("_rule_flight").isin(0, 1),
              F.col("_rule_flight"))
    travel = F.when(s.isNotNull(), search_travel).otherwise(F.col("ref_travel"))

    def first_leg(f: str) -> Column:
        return F.coalesce(F.get(b[f], 0), F.lit(""))

    core = {f: mask_identifiers(F.when(has_search, s[f]).when(has_booking, first_leg(f)).otherwise(F.lit("")))
            for f in ("flight_date", "dep_city", "arr_city")}
    cleaned = clean_cookie(F.col("cookie"))
    booking_struct = F.when(b.isNotNull(), F.struct(*booking_columns(b, hashed=True, masked=True),
                                                    b["parse_error"].alias("parse_error")))
    search_struct = F.when(s.isNotNull(), F.struct(*(
        (mask_identifiers(s[f.name]) if f.dataType.simpleString() == "string" else s[f.name]).alias(f.name)
        for f in staged.schema["_s"].dataType)))
    out = staged.select(
        "seq", "method",
        mask_identifiers(F.col("request")).alias("request"),
        F.col("ip").alias("remote_addr"), "user_agent",
        F.col("time").alias("time_iso8601"), F.col("server").alias("server_addr"),
        F.coalesce(payload_flight, F.col("flight_type")).cast("int").alias("flight_type"),
        F.col("behavior_type").cast("int").alias("behavior_type"),
        travel.cast("int").alias("travel_type"),
        core["flight_date"].alias("flight_date"), core["dep_city"].alias("dep_city"),
        core["arr_city"].alias("arr_city"),
        cookie_value(cleaned, SESSION_COOKIE).alias("session_id"),
        cookie_value(cleaned, USER_COOKIE).alias("user_id"),
        mask_identifiers(F.col("referrer")).alias("referrer"),
        F.coalesce(has_search, F.lit(False)).alias("has_search"),
        F.coalesce(has_booking, F.lit(False)).alias("has_booking"),
        search_struct.alias("search"), booking_struct.alias("booking"))
    out = with_known_ip(out, known_ips, "remote_addr")
    return out.select(
        "seq", "method", "request", "remote_addr", "user_agent", "time_iso8601", "server_addr",
        "is_known_ip", "flight_type", "behavior_type", "travel_type", "flight_date", "dep_city",
        "arr_city", "session_id", "user_id", "referrer", "has_search", "has_booking",
        "search", "booking")


def _name(code: Column, names: dict[int, str]) -> Column:
    out = F.lit(names[-1])
    for k, v in names.items():
        out = F.when(code == k, F.lit(v)).otherwise(out)
    return out


def _wire(col: Column) -> Column:
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(NULL_TEXT))


def export_processed(processed: DataFrame, source: Column | None = None,
                     keep: list[str] | None = None, masked: bool = False) -> DataFrame:
    """Render processed requests as 19-field ``#CS#`` messages.

    Empty or null fields become ``NULL``, enum codes their names and payloads
    JSON.  Field 0 (the raw record) is ``NULL`` unless ``source`` is given,
    because the raw record contains the separator.  ``has_separator`` flags a
    message whose fields themselves contain ``#CS#``.  ``keep`` names input
    columns to carry along (such as the routing topic).  With ``masked`` phone and ID numbers are
    hashed in every field that takes text from the line.
    """
    values = {
        "source": source if source is not None else F.lit(""),
        "method": F.col("method"), "request": F.col("request"),
        "remote_addr": F.col("remote_addr"), "user_agent": F.col("user_agent"),
        "time_iso8601": F.col("time_iso8601"), "server_addr": F.col("server_addr"),
        "is_known_ip": F.col("is_known_ip").cast("string"),
        "flight_type": _name(F.col("flight_type"), FLIGHT_NAMES),
        "behavior_type": _name(F.col("behavior_type"), BEHAVIOR_NAMES),
        "travel_type": _name(F.col("travel_type"), TRAVEL_NAMES),
        "flight_date": F.col("flight_date"), "dep_city": F.col("dep_city"),
        "arr_city": F.col("arr_city"), "session_id": F.col("session_id"),
        "user_id": F.col("user_id"),
        "search_json": F.when(F.col("has_search"), F.to_json("search")),
        "booking_json": F.when(F.col("has_booking"), F.to_json("booking")),
        "referrer": F.col("referrer"),
    }
    if masked:
        values |= {f: mask_identifiers(values[f]) for f in FREE_TEXT_FIELDS}
    fields = [_wire(values[f]) for f in WIRE_FIELDS]
    inner = F.exists(F.array(*[values[f] for f in WIRE_FIELDS[1:]]),
                     lambda v: F.coalesce(F.instr(v, SEPARATOR) > 0, F.lit(False)))
    return processed.select("seq", "behavior_type", *(keep or []),
                            F.concat_ws(SEPARATOR, *fields).alias("message"),
                            inner.alias("has_separator"))


def _code(name: Column, names: dict[int, str]) -> Column:
    out = F.lit(-1)
    for k, v in names.items():
        out = F.when(name == v, F.lit(k)).otherwise(out)
    return out.cast("int")


def import_processed(messages: DataFrame, search_type: str, booking_type: str) -> DataFrame:
    """Parse wire messages back into typed processed requests (inverse of the export)."""
    p = F.split(F.col("message"), SEPARATOR, -1)

    def field(i: int) -> Column:
        v = F.get(p, i)
        return F.when(v == NULL_TEXT, F.lit("")).otherwise(F.coalesce(v, F.lit("")))

    idx = {f: i for i, f in enumerate(WIRE_FIELDS)}
    search_text = F.get(p, idx["search_json"])
    booking_text = F.get(p, idx["booking_json"])
    return messages.select(
        *[c for c in messages.columns if c != "message"],
        field(idx["method"]).alias("method"), field(idx["request"]).alias("request"),
        field(idx["remote_addr"]).alias("remote_addr"), field(idx["user_agent"]).alias("user_agent"),
        field(idx["time_iso8601"]).alias("time_iso8601"),
        field(idx["server_addr"]).alias("server_addr"),
        (field(idx["is_known_ip"]) == "true").alias("is_known_ip"),
        _code(field(idx["flight_type"]), FLIGHT_NAMES).alias("flight_type"),
        _code(field(idx["behavior_type"]), BEHAVIOR_NAMES).alias("behavior_type_code"),
        _code(field(idx["travel_type"]), TRAVEL_NAMES).alias("travel_type"),
        field(idx["flight_date"]).alias("flight_date"), field(idx["dep_city"]).alias("dep_city"),
        field(idx["arr_city"]).alias("arr_city"), field(idx["session_id"]).alias("session_id"),
        field(idx["user_id"]).alias("user_id"), field(idx["referrer"]).alias("referrer"),
        F.when(search_text != NULL_TEXT, F.from_json(search_text, search_type)).alias("search"),
        F.when(booking_text != NULL_TEXT, F.from_json(booking_text, booking_type)).alias("booking"))


def route_requests(processed: DataFrame) -> DataFrame:
    """Searches and bookings with their destination topic; other requests are not routed."""
    topic = F.when(F.col("behavior_type") == req.SEARCH, F.lit(TOPICS[req.SEARCH])) \
        .when(F.col("behavior_type") == req.BOOKING, F.lit(TOPICS[req.BOOKING]))
    return processed.withColumn("topic", topic).filter(F.col("topic").isNotNull())


def preprocess_metrics(log_lines: DataFrame) -> DataFrame:
    """Hourly counts: read, dropped, searches, bookings and unparsable payloads.

    ``log_lines`` has one row per distinct seq with kafka_ts, ``kept``,
    ``behavior_type`` and ``parse_error`` (null for lines that were dropped).
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("kafka_ts") / 3600) * 3600)
    kept = F.col("kept")
    return log_lines.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~kept).alias("rows_dropped"),
        F.count_if(kept & (F.col("behavior_type") == req.SEARCH)).alias("searches"),
        F.count_if(kept & (F.col("behavior_type") == req.BOOKING)).alias("bookings"),
        F.count_if(kept & F.coalesce(F.col("parse_error"), F.lit(False))).alias("unparsable"))
