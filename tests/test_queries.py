"""Named queries on the smallest data set, compared with reference SQL and with
brute-force recomputation from the raw tables."""

import math
import os
import re
from collections import defaultdict
from datetime import datetime, timezone

import duckdb
import pytest

from skysentry.plans import batch
from skysentry.plans.sql import available, reference_sql

TABLES = ["access_log", "blacklist_archive", "filter_rules", "critical_pages"]


def normalise(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows_of(records):
    return sorted((tuple(normalise(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, small_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    expected = con.execute(reference_sql(name)).fetchall()
    got = getattr(batch, name)(spark, small_dir).collect()
    assert rows_of(got) == rows_of(expected)


def brute_features(small_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT seq, value FROM '{small_dir}/access_log.parquet'").fetchall()
    rules = [r[0] for r in con.execute(f"SELECT value FROM '{small_dir}/filter_rules.parquet'").fetchall()]
    valid = []
    for p in rules:
        try:
            re.compile(p)
            valid.append(p)
        except re.error:
            pass
    crit = [r[0] for r in con.execute(f"SELECT url_pattern FROM '{small_dir}/critical_pages.parquet'").fetchall()]
    out = defaultdict(lambda: {"requests": 0, "critical": 0, "times": []})
    for _, v in rows:
        parts = (v or "").split("#CS#")
        trimmed = list(parts)
        while trimmed and trimmed[-1] == "":
            trimmed.pop()
        url = trimmed[1] if len(trimmed) >= 3 else ""
        if any(re.fullmatch(p, url) for p in valid):
            continue
        t_text = parts[8] if len(parts) > 8 else ""
        if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d", t_text):
            continue
        t = datetime.strptime(t_text, "%Y-%m-%dT%H:%M:%S%z")
        key = (t.astimezone(timezone.utc).date(), parts[6] if len(parts) > 6 else "")
        f = out[key]
        f["requests"] += 1
        if any(re.fullmatch(c, parts[1] if len(parts) > 1 else "") for c in crit):
            f["critical"] += 1
            f["times"].append(int(t.timestamp()))
    return out


def test_features_match_brute_force(spark, small_dir):
    expected = brute_features(small_dir)
    got = {(r["day"], r["ip"]): r for r in batch.critical_min_gap(spark, small_dir)
           .join(batch.ip_requests(spark, small_dir), ["day", "ip"])
           .join(batch.critical_page_requests(spark, small_dir), ["day", "ip"]).collect()}
    assert set(got) == set(expected)
    for key, f in expected.items():
        times = sorted(f["times"])
        gaps = [b - a for a, b in zip(times, times[1:])]
        row = got[key]
        assert row["requests"] == f["requests"]
        assert row["critical_requests"] == f["critical"]
        assert row["min_gap_s"] == (min(gaps) if gaps else None)


def test_flagship_matches_stream_free_recomputation(spark, small_dir):
    clients = batch.blacklist_clients(spark, small_dir)
    scored = batch.score_flows(spark, small_dir).filter("is_over_limit")
    assert clients.count() == scored.count()
    for r in clients.collect():
        assert r["score"] > r["limit_score"]
        assert r["key"] == f"CSANTI_ANTI_BLACK:{r['ip']}:{r['flow_id']}"
        end = datetime(r["day"].year, r["day"].month, r["day"].day, tzinfo=timezone.utc)
        assert r["expires_ms"] == int(end.timestamp() * 1000) + 86_400_000 + 3_600_000
        assert r["hit_rules"] == sorted(r["hit_rules"])


def test_every_search_and_booking_line_is_extracted(spark, small_dir):
    classes = batch.classify_requests(spark, small_dir)
    searches = batch.extract_searches(spark, small_dir)
    bookings = batch.extract_bookings(spark, small_dir)
    assert searches.count() == classes.filter("behavior_type = 0").count()
    assert bookings.count() == classes.filter("behavior_type = 1").count()
    leaked = bookings.filter("contact_phone rlike '^1[0-9]{10}$'").count()
    assert leaked == 0


def test_quarantine_and_monitors(spark, small_dir, scratch):
    from skysentry.plans.jobs import publish_monitors, run_quarantine
    ok = run_quarantine(spark, small_dir, f"{scratch}/quarantine")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.filter("status = 'ok'").count() == 0
    log_rows = spark.read.parquet(os.path.join(small_dir, "access_log.parquet")).count()
    assert ok.count() + bad.count() == log_rows
    publish_monitors(spark, small_dir, f"{scratch}/monitor")
    records = spark.read.parquet(f"{scratch}/monitor")
    assert records.filter("ttl_s != 86400").count() == 0
    assert records.filter("kind = 'server_snapshot'").count() == 1


def test_processed_requests_round_trip(spark, small_dir):
    from pyspark.sql import functions as F
    from skysentry.operators.enrich import export_processed, import_processed, route_requests
    structured = batch.structure_requests(spark, small_dir)
    search_type = structured.schema["search"].dataType.simpleString()
    booking_type = structured.schema["booking"].dataType.simpleString()
    routed = route_requests(structured)
    back = import_processed(export_processed(routed).select("seq", "message"), search_type, booking_type)
    fields = ["method", "request", "remote_addr", "user_agent", "time_iso8601", "server_addr",
              "is_known_ip", "flight_type", "travel_type", "flight_date", "dep_city", "arr_city",
              "session_id", "user_id", "referrer"]
    left = routed.select("seq", *[F.coalesce(F.col(c), F.lit("")).alias(c) if c not in (
        "is_known_ip", "flight_type", "travel_type") else F.col(c) for c in fields],
        F.col("behavior_type").alias("code"))
    right = back.select("seq", *fields, F.col("behavior_type_code").alias("code"))
    left_rows = sorted(tuple(r) for r in left.collect())
    right_rows = sorted(tuple(r) for r in right.select(left.columns).collect())
    assert left_rows and left_rows == right_rows
    searches = {tuple(r) for r in back.filter("search is not null").select("seq", "search.dep_city").collect()}
    original = {tuple(r) for r in routed.filter("has_search").select("seq", "search.dep_city").collect()}
    assert searches == original


def test_classifier_probabilities(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scored = batch.crawler_classifier(spark, data_dir)
    rows = scored.collect()
    assert rows and all(0.0 <= r["crawler_probability"] <= 1.0 for r in rows)
    labelled = [r for r in rows if r["verdict"] is not None]
    crawlers = [r["crawler_probability"] for r in labelled if r["verdict"] == 1]
    humans = [r["crawler_probability"] for r in labelled if r["verdict"] == 0]
    assert crawlers and humans
    assert sum(crawlers) / len(crawlers) > sum(humans) / len(humans)
