"""Search and booking extraction jobs, trip types and generic payload tables.

All jobs work on analysed lines (see ``requests.analysed_lines``) and are
projections plus a final one-row-per-seq de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysentry.functions.decoding import escape_decode, form_decode
from skysentry.functions.fields import part, split_parts
from skysentry.functions.masking import hash_nonempty, mask_identifiers
from skysentry.functions.payload import (json_is_valid, marked_json, page_document, query_string, unmarked,
                                         xml_is_well_formed)
from skysentry.operators import requests as req
from skysentry.operators.logs import distinct_seq
from skysentry.sources.rules import ParseRule

SEARCH_OUT = req.SEARCH_FIELDS + ["travel_type", "is_empty", "parse_error"]


def searches_in_format(analysed: DataFrame, rules: list[ParseRule], fmt: str) -> DataFrame:
    """Searches of one payload format: rows whose matched rule selects that format."""
    member, value = req.search_in_format(fmt, rules)
    rows = req.with_evaluated(
        analysed.filter(F.col("rule_id").isNotNull() & member), "s", value).select(
        "seq", "rule_id", "s")
    cols = ["seq", "rule_id"] + [F.col(f"s.{c}").alias(c) for c in SEARCH_OUT]
    out = rows.select(*cols)
    if fmt == "get":
        out = out.drop("parse_error")
    return distinct_seq(out)


def bookings_in_format(analysed: DataFrame, rules: list[ParseRule], fmt: str) -> DataFrame:
    """Bookings of one payload format."""
    member, value = req.booking_in_format(fmt, rules)
    rows = req.with_evaluated(
        analysed.filter(F.col("rule_id").isNotNull() & member), "b", value).select(
        "seq", "rule_id", "b")
    cols = ["seq", "rule_id"] + [F.col(f"b.{c}").alias(c)
                                 for c in req.BOOKING_SCALARS + req.BOOKING_LISTS + ["parse_error"]]
    return distinct_seq(rows.select(*cols))


def search_columns(search) -> list:
    """Output columns of an extracted search struct (null struct: no rule or format)."""
    empty = search.isNull()
    cols = [F.when(empty, F.lit("")).otherwise(search[f]).alias(f) for f in req.SEARCH_FIELDS]
    return cols, empty


def extract_searches(analysed: DataFrame, rules: list[ParseRule]) -> DataFrame:
    """Every search line turned into a structured flight search."""
    search_rules = [r for r in rules if r.behavior_type == req.SEARCH]
    rows = req.with_evaluated(analysed.filter(F.col("behavior_type") == req.SEARCH), "s",
                              req.first_search(search_rules)).select(
        "seq", "rule_id", "ip", "time", "ref_travel",
        req.rule_flight_types(search_rules).alias("_rule_flight"), "s")
    s = F.col("s")
    fields, none = search_columns(s)
    travel = F.when(~none & s["travel_type"].isin(0, 1), s["travel_type"]).otherwise(F.col("ref_travel"))
    out = rows.select(
        "seq", "rule_id",
        F.when(none, F.lit(True)).otherwise(s["is_empty"]).alias("is_empty"),
        F.when(none, F.lit(False)).otherwise(s["parse_error"]).alias("parse_error"),
        F.coalesce(F.col("_rule_flight"), F.lit(-1)).cast("int").alias("flight_type"),
        travel.cast("int").alias("travel_type"),
        "ip", "time", *fields)
    return distinct_seq(out)


def booking_columns(b, hashed: bool = True, masked: bool = False) -> list:
    """Fields of a booking; ``masked`` also hides phone and ID numbers in those that aren't hashed."""
    none = b.isNull()
    cols = []
    for f in req.BOOKING_SCALARS:
        c = F.when(none, F.lit("")).otherwise(b[f])
        if hashed and f in ("contact_phone", "guest_id"):
            c = hash_nonempty(c)
        elif masked:
            c = mask_identifiers(c)
        cols.append(c.alias(f))
    for f in req.BOOKING_LISTS:
        c = F.when(none, F.array().cast("array<string>")).otherwise(b[f])
        if hashed and f == "id_number":
            c = F.transform(c, hash_nonempty)
        elif masked:
            c = F.transform(c, mask_identifiers)
        cols.append(c.alias(f))
    return cols


def extract_bookings(analysed: DataFrame, rules: list[ParseRule], hashed: bool = True) -> DataFrame:
    """Every booking line turned into a structured booking, identifiers hashed."""
    booking_rules = [r for r in rules if r.behavior_type == req.BOOKING]
    rows = req.with_evaluated(analysed.filter(F.col("behavior_type") == req.BOOKING), "b",
                              req.first_booking(booking_rules)).select(
        "seq", "rule_id", "ip", "time", "ref_travel",
        req.rule_flight_types(booking_rules).alias("_rule_flight"), "b")
    b = F.col("b")
    none = b.isNull()
    flight = F.when(F.col("_rule_flight").isin(0, 1), F.col("_rule_flight")).otherwise(-1)
    out = rows.select(
        "seq", "rule_id",
        F.when(none, F.lit(True)).otherwise(b["parse_error"]).alias("is_empty"),
        F.when(none, F.lit(False)).otherwise(b["parse_error"]).alias("parse_error"),
        flight.cast("int").alias("flight_type"),
        F.col("ref_travel").cast("int").alias("travel_type"),
        "ip", "time", *booking_columns(b, hashed))
    return distinct_seq(out)


def trip_type_from_referrer(analysed: DataFrame) -> DataFrame:
    """(seq, n_dates, travel_type) from the dates in each referrer."""
    return distinct_seq(analysed.select("seq", "n_dates", F.col("ref_travel").alias("travel_type")))


def trip_type_from_xml(lines: DataFrame) -> DataFrame:
    """(seq, travel_type) from the SEGTYPE of XML bodies; lines with a non-empty body."""
    body = part(split_parts(F.col("value")), 4)
    staged = lines.select("seq", body.alias("body")).filter(F.col("body") != "")
    staged = staged.withColumn("_doc", page_document(F.col("body")))
    staged = staged.withColumn("_ok", xml_is_well_formed(F.col("_doc")))
    return distinct_seq(staged.select("seq", req.segment_trip(F.col("_doc"), F.col("_ok"))
                                      .alias("travel_type")))


def json_attributes(log: DataFrame) -> DataFrame:
    """Top-level members of JSON-object bodies as (seq, name, value) rows.

    A repeated name keeps its last occurrence; strings are unescaped, JSON
    null becomes null and other values keep their JSON text.
    """
    body = part(split_parts(F.col("value")), 4)
    staged = log.select("seq", body.alias("body")).filter(F.ltrim("body").startswith("{"))
    members = F.when(json_is_valid(F.col("body")), F.from_json(marked_json(F.col("body")), "map<string,string>"))
    # Copies of a message have equal bodies, so their rows agree on the last value too.
    rows = staged.select("seq", F.posexplode(F.map_entries(members)).alias("pos", "member"))
    last = rows.groupBy("seq", F.col("member.key").alias("name")).agg(F.max(F.struct("pos", F.col("member.value").alias("value"))).alias("last"))
    return last.select("seq", "name", unmarked(F.col("last.value")).alias("value"))


DEFAULT_XML_PATHS = {
    "id": "/page/ORDER/PSG/IDNO/text()",
    "flight": "/page/ORDER/SEG/FLTNO/text()",
}


def xml_attributes(log: DataFrame, paths: dict[str, str] | None = None) -> DataFrame:
    """Text of named XPath node lists as (seq, name+index, value) rows."""
    paths = paths or DEFAULT_XML_PATHS
    body = part(split_parts(F.col("value")), 4)
    staged = distinct_seq(log.select("seq", body.alias("body")))
    staged = staged.filter(F.instr("body", "<page>") > 0)
    staged = staged.withColumn("_doc", page_document(F.col("body")))
    staged = staged.withColumn("_ok", xml_is_well_formed(F.col("_doc"))).filter("_ok")
    entries = F.array(*[F.struct(F.lit(name).alias("n"), F.xpath("_doc", F.lit(p)).alias("v"))
                        for name, p in paths.items()])
    exploded = staged.select("seq", F.explode(entries).alias("e")).select(
        "seq", "e.n", F.posexplode("e.v").alias("i", "value"))
    return exploded.select("seq", F.concat(F.col("n"), F.col("i").cast("string")).alias("key"), "value")


def request_parameters(log: DataFrame) -> DataFrame:
    """Every parameter of query strings and form bodies, raw and decoded."""
    p = split_parts(F.col("value"))
    staged = distinct_seq(log.select("seq", part(p, 1).alias("request"), part(p, 3).alias("ct"),
                                     part(p, 4).alias("body")))
    form = F.lower(F.col("ct")).startswith("application/x-www-form-urlencoded")
    sources = F.array(
        F.struct(F.lit("query").alias("source"), query_string(F.col("request")).alias("text")),
        F.when(form, F.struct(F.lit("body").alias("source"), F.col("body").alias("text"))))
    exploded = staged.select("seq", F.explode(sources).alias("s")).filter(
        F.col("s").isNotNull() & F.col("s.text").isNotNull())
    pieces = exploded.select("seq", F.col("s.source").alias("source"),
                             F.posexplode(F.split("s.text", "&", -1)).alias("pos", "piece"))
    pieces = pieces.filter(F.instr("piece", "=") > 0)
    kv = F.split("piece", "=", 3)
    out = pieces.select("seq", "source", F.col("pos").cast("int").alias("pos"),
                        F.get(kv, 0).alias("name"), F.get(kv, 1).alias("raw"))
    value = F.when(F.col("source") == "body", form_decode(F.col("raw"))).otherwise(
        escape_decode(F.col("raw")))
    return out.withColumn("value", value)
