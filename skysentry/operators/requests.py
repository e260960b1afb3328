"""Per-line request analysis: classification, parse-rule matching and payload
extraction for flight searches and bookings.

Rules are data.  Each rule table is read once and compiled into literal
column expressions: a ``CASE`` chain in priority order picks the classification
and the parse rule, and each parse rule's selectors become literal JSONPath or
XPath expressions.  The whole analysis is therefore one projection over the
log, with no join and no shuffle; it scales with the log and not with the
rules.  Malformed payloads are detected before any parser that could throw is
called, so a bad payload never fails a job; it yields ``parse_error``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.functions.fields import field, split_parts
from skysentry.functions.memo import per_context
from skysentry.functions.payload import (counted_params, decode_params, has_bad_escape,
                                         from_marked, json_is_valid, json_list, json_scalar,
                                         json_text_or_number, last_param,
                                         page_document, query_string, stripped,
                                         xml_is_well_formed, xml_list, xml_scalar)
from skysentry.functions.regex import full_match
from skysentry.sources.rules import ClassifyRule, ParseRule

SEARCH_FIELDS = ["dep_city", "arr_city", "flight_date", "adult_num", "child_num",
                 "infant_num", "country"]
BOOKING_SCALARS = ["user_id", "guest_id", "contact_name", "contact_phone"]
BOOKING_LISTS = ["passenger_name", "passenger_type", "id_type", "id_number", "dep_city",
                 "arr_city", "flight_date", "flight_no", "cabin"]

SEARCH_FORMATS = ["get", "form", "form_json", "xml", "json"]
BOOKING_FORMATS = ["xml", "json", "form_json"]

SEARCH_TYPE = ("struct<" + ",".join(f"{f}:string" for f in SEARCH_FIELDS)
               + ",travel_type:int,is_empty:boolean,parse_error:boolean>")
BOOKING_TYPE = ("struct<" + ",".join(f"{f}:string" for f in BOOKING_SCALARS) + ","
                + ",".join(f"{f}:array<string>" for f in BOOKING_LISTS) + ",parse_error:boolean>")

# Behaviour codes: search 0, booking 1, other -1.  Flight codes: national 0,
# international 1, other -1.  Travel codes: one-way 0, round trip 1, unknown -1.
SEARCH, BOOKING, OTHER = 0, 1, -1
DATE_IN_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _empty_list() -> Column:
    return F.array().cast("array<string>")


@dataclass
class RequestRules:
    """The compiled rule sets a request analysis needs."""
    classify: list[ClassifyRule]
    parse: list[ParseRule]


# ---------------------------------------------------------------- line fields

def request_fields(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project the fields the analysis uses, splitting each message once.

    ``keep`` names extra input columns to carry along (such as a watermarked
    event-time column of a stream).
    """
    p = F.col("_p")
    carried = ["seq", "kafka_ts", "value"] + list(keep or [])
    return (log.select(*carried, split_parts(F.col("value")).alias("_p"))
            .select(*carried,
                    field(p, "request").alias("request"),
                    field(p, "method").alias("method"),
                    field(p, "content_type").alias("content_type"),
                    field(p, "body").alias("body"),
                    field(p, "referrer").alias("referrer"),
                    field(p, "remote_addr").alias("ip"),
                    field(p, "user_agent").alias("user_agent"),
                    field(p, "time_iso8601").alias("time"),
                    field(p, "server_addr").alias("server"),
                    field(p, "cookie").alias("cookie")))


# ------------------------------------------------------------- classification

@per_context
def classify_columns(request: Column, rules: list[ClassifyRule]) -> tuple[Column, Column]:
    """(flight_type, behavior_type) of the highest-priority fully matching rule; -1 if none."""
    flight = F.lit(OTHER)
    behavior = F.lit(OTHER)
    for r in sorted(rules, key=lambda x: x.priority):  # lowest first, so highest wraps outermost
        m = full_match(request, r.url_pattern)
        flight = F.when(m, F.lit(r.flight_type)).otherwise(flight)
        behavior = F.when(m, F.lit(r.behavior_type)).otherwise(behavior)
    return flight.cast("int"), behavior.cast("int")


@per_context
def match_rule_column(method: Column, behavior: Column, request: Column,
                      rules: list[ParseRule]) -> Column:
    """id of the highest-priority parse rule with same method (any case), same
    behaviour and a full URL match; null when none matches.

    The cheap equality tests come first so the regex runs only when they pass.
    """
    out = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda x: (x.priority, x.id), reverse=False):
        cond = ((F.upper(method) == F.lit(r.method.upper()))
                & (behavior == F.lit(r.behavior_type))
                & full_match(request, r.url_pattern))
        out = F.when(cond, F.lit(r.id)).otherwise(out)
    return out


def referrer_trip(referrer: Column) -> tuple[Column, Column]:
    """(n_dates, travel_type) from the dates written in a referrer URL."""
    n = F.regexp_count(referrer, F.lit(DATE_IN_TEXT)).cast("int")
    travel = F.when(n == 1, 0).when(n == 2, 1).otherwise(-1).cast("int")
    return n, travel


def segment_trip(doc: Column, ok: Column) -> Column:
    """Travel type from the first SEGTYPE element of a checked page document."""
    seg = F.when(ok, stripped(F.xpath_string(doc, F.lit("//SEGTYPE"))))
    return F.when(seg == "S", 0).when(seg == "R", 1).otherwise(-1).cast("int")


def analysed_lines(lines: DataFrame, rules: RequestRules) -> DataFrame:
    """Add classification, matched rule and the shared payload intermediates."""
    flight, behavior = classify_columns(F.col("request"), rules.classify)
    staged = lines.withColumns({"flight_type": flight, "behavior_type": behavior})
    staged = staged.withColumn(
        "rule_id", match_rule_column(F.col("method"), F.col("behavior_type"), F.col("request"),
                                     rules.parse))
    n_dates, ref_travel = referrer_trip(F.col("referrer"))
    doc = page_document(F.col("body"))
    staged = staged.withColumns({
        "n_dates": n_dates,
        "ref_travel": ref_travel,
        "_qp": counted_params(query_string(F.col("request"))),
        "_bp": decode_params(counted_params(F.col("body"))),
        "_doc": doc,
    })
    return staged.withColumns({
        "_form_bad": has_bad_escape(F.col("_bp")),
        "_doc_ok": xml_is_well_formed(F.col("_doc")),
        "_json_ok": json_is_valid(F.col("body")),
    })


def with_evaluated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The value comes out of a one-row generator, so the optimizer cannot inline
    the (large, rule-derived) expression into later filters or projections
    that read several of its fields.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


# ------------------------------------------------------------ row conditions

def _is(col: Column, text: str) -> Column:
    return F.lower(col) == F.lit(text)


def search_condition(fmt: str, r: ParseRule) -> Column | None:
    """Whether a line matched to rule ``r`` belongs to search format ``fmt``.

    None when the rule's flags exclude the format for every line, so the
    format is left out of the plan altogether.
    """
    method, ct, body = F.col("method"), F.col("content_type"), F.col("body")
    post = _is(method, "post")
    if fmt == "get":
        return _is(method, "get") if r.is_normal_get else None
    if fmt == "form":
        return post if r.is_normal_form else None
    if fmt == "form_json":
        return post if (r.is_json and r.form_field != "") else None
    if fmt == "xml":
        return (post & _is(ct, "text/xml") & (body != "")) if (r.is_text_xml and r.is_xml) else None
    if fmt == "json":
        ok = r.is_application_json and r.is_json and not r.is_normal_form
        return (post & _is(ct, "application/json") & (body != "")) if ok else None
    raise ValueError(fmt)


def booking_condition(fmt: str, r: ParseRule) -> Column | None:
    """Whether a line matched to rule ``r`` belongs to booking format ``fmt`` (None: never)."""
    ct, body = F.col("content_type"), F.col("body")
    if fmt == "xml":
        return (_is(ct, "text/xml") & (body != "")) if (r.is_text_xml and r.is_xml) else None
    if fmt == "json":
        ok = r.is_application_json and r.is_json and not r.is_normal_form
        return (_is(ct, "application/json") & (body != "")) if ok else None
    if fmt == "form_json":
        ok = r.is_json and not r.is_normal_form and not r.is_application_json and r.form_field != ""
        return F.lit(True) if ok else None
    raise ValueError(fmt)


# -------------------------------------------------------------- search values

def _int_or_minus_one(text: Column) -> Column:
    return F.coalesce(F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int")), F.lit(-1))


def _search_struct(values: dict[str, Column], travel: Column, is_empty: Column,
                   error: Column) -> Column:
    cols = [F.coalesce(values[f], F.lit("")).alias(f) for f in SEARCH_FIELDS]
    return F.struct(*cols, travel.cast("int").alias("travel_type"),
                    is_empty.alias("is_empty"), error.alias("parse_error"))


def _failed_search() -> Column:
    return _search_struct({f: F.lit("") for f in SEARCH_FIELDS}, F.lit(-1), F.lit(True),
                          F.lit(True))


def search_value(fmt: str, r: ParseRule) -> Column:
    """The search struct that format ``fmt`` extracts with rule ``r``'s selectors."""
    sel = r.selector
    if fmt in ("get", "form"):
        params = F.col("_qp") if fmt == "get" else F.col("_bp")
        vals = {f: (last_param(params, sel(f)) if sel(f) else F.lit("")) for f in SEARCH_FIELDS}
        travel = _int_or_minus_one(last_param(params, sel("travel_type"))) \
            if sel("travel_type") else F.lit(-1)
        empty = F.size(params) == 0
        if fmt == "get":
            return _search_struct(vals, travel, empty, F.lit(False))
        return F.when(F.col("_form_bad"), _failed_search()).otherwise(
            _search_struct(vals, travel, empty, F.lit(False)))
    if fmt in ("form_json", "json"):
        text = last_param(F.col("_bp"), r.form_field) if fmt == "form_json" else F.col("body")
        ok = text.isNotNull() & json_is_valid(text) if fmt == "form_json" else F.col("_json_ok")
        found = from_marked(text, lambda t: _search_struct(
            {f: json_scalar(t, sel(f)) for f in SEARCH_FIELDS}, F.lit(-1), F.lit(False), F.lit(False)))
        return F.when(ok, found) \
            .otherwise(_failed_search())
    if fmt == "xml":
        doc, ok = F.col("_doc"), F.col("_doc_ok")
        vals = {f: xml_scalar(doc, ok, sel(f)) for f in SEARCH_FIELDS}
        seg = xml_scalar(doc, ok, sel("travel_type"))
        travel = F.when(seg == "S", 0).when(seg == "R", 1).otherwise(-1)
        return F.when(ok, _search_struct(vals, travel, F.lit(False), F.lit(False))) \
            .otherwise(_failed_search())
    raise ValueError(fmt)


def _per_rule(rules: list[ParseRule], make, null_type: str | None = None) -> Column:
    """CASE rule_id WHEN r.id THEN make(r) ... END (null for no rule)."""
    out = None
    for r in rules:
        value = make(r)
        if value is None:
            continue
        cond = F.col("rule_id") == F.lit(r.id)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    if out is not None:
        return out
    return F.lit(None).cast(null_type) if null_type else F.lit(None)


def _first_of(formats: list[str], cond_of, value_of, r: ParseRule) -> Column | None:
    out = None
    for fmt in formats:
        cond = cond_of(fmt, r)
        if cond is None:
            continue
        val = value_of(fmt, r)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


@per_context
def search_in_format(fmt: str, rules: list[ParseRule]) -> tuple[Column, Column]:
    """(row belongs to format, extracted struct) for one search format."""
    member = _per_rule(rules, lambda r: search_condition(fmt, r))
    value = _per_rule(rules, lambda r: search_value(fmt, r)
                      if search_condition(fmt, r) is not None else None, SEARCH_TYPE)
    return F.coalesce(member, F.lit(False)), value


@per_context
def first_search(rules: list[ParseRule]) -> Column:
    """Struct from the first format (get, form, form_json, xml, json) that holds the line."""
    return _per_rule(rules, lambda r: _first_of(SEARCH_FORMATS, search_condition, search_value, r),
                     SEARCH_TYPE)


# ------------------------------------------------------------- booking values

def _booking_struct(scalars: dict[str, Column], lists: dict[str, Column], error: Column) -> Column:
    cols = [F.coalesce(scalars[f], F.lit("")).alias(f) for f in BOOKING_SCALARS]
    cols += [F.coalesce(lists[f], _empty_list()).alias(f) for f in BOOKING_LISTS]
    return F.struct(*cols, error.alias("parse_error"))


def _failed_booking() -> Column:
    return _booking_struct({f: F.lit("") for f in BOOKING_SCALARS},
                           {f: _empty_list() for f in BOOKING_LISTS}, F.lit(True))


def _json_booking(text: Column, r: ParseRule) -> Column:
    sel = r.selector

    def found(marked: Column) -> Column:
        scalars = {f: json_text_or_number(marked, sel(f)) for f in BOOKING_SCALARS}
        lists = {f: json_list(marked, sel(f)) for f in BOOKING_LISTS}
        if sel("family_name"):
            family = json_list(marked, sel("family_name"))
            lists["passenger_name"] = F.zip_with(
                family, lists["passenger_name"],
                lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))))
        return _booking_struct(scalars, lists, F.lit(False))

    return F.when(json_is_valid(text), from_marked(text, found)).otherwise(_failed_booking())


def booking_value(fmt: str, r: ParseRule) -> Column:
    """The booking struct that format ``fmt`` extracts with rule ``r``'s selectors."""
    sel = r.selector
    if fmt == "json":
        return _json_booking(F.replace(F.col("body"), F.lit("\\x22"), F.lit('"')), r)
    if fmt == "form_json":
        raw = last_param(F.col("_bp"), r.form_field)
        bracketed = raw.startswith("[") & raw.endswith("]") & (F.length(raw) >= 2)
        unwrapped = F.when(bracketed, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
        text = F.replace(unwrapped, F.lit("\\x22"), F.lit('"'))
        return F.when(raw.isNull(), _failed_booking()).otherwise(_json_booking(text, r))
    if fmt == "xml":
        doc, ok = F.col("_doc"), F.col("_doc_ok")
        scalars = {f: xml_scalar(doc, ok, sel(f)) for f in BOOKING_SCALARS}
        scalars["contact_name"] = F.substring_index(scalars["contact_name"], "|", 1)
        scalars["contact_phone"] = F.substring_index(scalars["contact_phone"], "/", 1)
        lists = {f: xml_list(doc, ok, sel(f)) for f in BOOKING_LISTS}
        return F.when(ok, _booking_struct(scalars, lists, F.lit(False))).otherwise(_failed_booking())
    raise ValueError(fmt)


@per_context
def booking_in_format(fmt: str, rules: list[ParseRule]) -> tuple[Column, Column]:
    """(row belongs to format, extracted struct) for one booking format."""
    member = _per_rule(rules, lambda r: booking_condition(fmt, r))
    value = _per_rule(rules, lambda r: booking_value(fmt, r)
                      if booking_condition(fmt, r) is not None else None, BOOKING_TYPE)
    return F.coalesce(member, F.lit(False)), value


@per_context
def first_booking(rules: list[ParseRule]) -> Column:
    """Struct from the first format (xml, json, form_json) that holds the line."""
    return _per_rule(rules, lambda r: _first_of(BOOKING_FORMATS, booking_condition, booking_value, r),
                     BOOKING_TYPE)


@per_context
def rule_flight_types(rules: list[ParseRule]) -> Column:
    """The matched rule's flight_type (null without a rule)."""
    return _per_rule(rules, lambda r: F.lit(r.flight_type), "int")
