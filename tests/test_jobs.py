"""Jobs on small logs built by the test, including odd rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from conftest import line, log_frame
from skysentry.operators import features as feat
from skysentry.operators import blacklist as bl
from skysentry.operators import monitor, scoring
from skysentry.operators.filtering import filter_urls
from skysentry.operators.logs import dedupe_redeliveries, validate_log_lines
from skysentry.sources.rules import FilterRule, Flow, FlowRule


def ms(text):
    return int(datetime.fromisoformat(text).timestamp() * 1000)


def test_server_counts_and_active(spark):
    rows = [
        (1, "2026-03-02 00:00:00", line(server="s1", active="7")),
        (2, "2026-03-02 00:00:01", line(server="s1", active="9")),
        (3, "2026-03-02 00:00:02", "#CS#".join(["x"] * 9)),               # 9 fields
        (4, "2026-03-02 00:00:03", line(server="s2", active="")),         # last field empty
        (5, "2026-03-02 00:00:04", line(server="s1", active="3") + "#CS#13"),  # 13 fields
        (5, "2026-03-02 00:00:04", line(server="s1", active="3") + "#CS#13"),  # repeated row
        (6, "2026-03-02 00:00:05", None),
    ]
    log = log_frame(spark, rows)
    counts = {r["server"]: r["requests"] for r in monitor.server_request_counts(log).collect()}
    assert counts == {"s1": 3, "": 2, "s2": 1}
    active = {r["server"]: r["active"] for r in monitor.server_active_connections(log).collect()}
    assert active["s1"] == "13" and active[""] == ""
    snap = monitor.link_snapshot(log, 1000).first()
    assert snap["key"] == "CSANTI_MONITOR_LP1000" and snap["ttl_s"] == 86400
    assert monitor.link_snapshot(log.limit(0), 1000).count() == 0


def test_filter_rules(spark):
    log = log_frame(spark, [(1, "2026-03-02 00:00:00", line(request="/a.js")),
                            (2, "2026-03-02 00:00:00", line(request="/a.js?v=1")),
                            (3, "2026-03-02 00:00:00", None)])
    rules = [FilterRule(1, ".*\\.js", None, True), FilterRule(2, "([a-z", None, False)]
    kept = {r["seq"] for r in filter_urls(log, rules).collect()}
    assert kept == {2, 3}
    assert {r["seq"] for r in filter_urls(log, []).collect()} == {1, 2, 3}
    later = [FilterRule(1, ".*\\.js", ms("2026-03-03T00:00:00+00:00") * 1000, True)]
    assert {r["seq"] for r in filter_urls(log, later, by_arrival=True).collect()} == {1, 2, 3}


def test_validate_lines(spark):
    log = log_frame(spark, [(1, "2026-03-02 00:00:00", line()),
                            (2, "2026-03-02 00:00:00", ""),
                            (3, "2026-03-02 00:00:00", "a#CS#b"),
                            (4, "2026-03-02 00:00:00", line(time="2026-03-02 08:00:00")),
                            (5, "2026-03-02 00:00:00", line(ip=""))])
    got = {r["seq"]: (r["n_fields"], r["status"]) for r in validate_log_lines(log).collect()}
    assert got == {1: (12, "ok"), 2: (1, "null"), 3: (2, "short"), 4: (12, "bad_time"),
                   5: (12, "bad_ip")}


def test_redeliveries(spark):
    v = line(request="/x")
    log = log_frame(spark, [(1, "2026-03-02 00:00:00", v), (2, "2026-03-02 00:00:50", v),
                            (3, "2026-03-02 00:01:45", v), (4, "2026-03-02 00:05:00", v),
                            (5, "2026-03-02 00:05:00", ""), (6, "2026-03-02 00:05:01", "")])
    assert sorted(r["seq"] for r in dedupe_redeliveries(log).collect()) == [1, 4, 5, 6]


def base_rows(spark, rows):
    df = spark.createDataFrame(rows, "seq bigint, t string, ip string, user_agent string, "
                               "is_critical boolean, session_id string, dep_city string, arr_city string")
    return df.withColumn("t", F.col("t").cast("timestamp")).withColumn("day", F.to_date("t"))


def test_gaps_and_distinct_counts(spark):
    rows = [
        (1, "2026-03-02 01:00:00", "10.1.0.1", "a", True, "s1", "CAN", "PEK"),
        (2, "2026-03-02 01:00:00", "10.1.0.1", "b", True, "s1", "PEK", "CAN"),
        (3, "2026-03-02 01:10:00", "10.1.0.1", "", True, "s2", "CAN", "PEK"),
        (4, "2026-03-02 03:10:00", "10.1.0.1", "a", False, "s3", "", "PEK"),
        (5, "2026-03-02 05:00:00", "10.1.0.2", "a", True, "", None, None),
        (6, "2026-03-02 05:00:00", "weird-ip", "a", False, "", None, None),
    ]
    f = feat.daily_features(base_rows(spark, rows), [10.0])
    got = {r["ip"]: r for r in f.collect()}
    a = got["10.1.0.1"]
    assert (a["requests"], a["critical_requests"], a["user_agents"], a["trips"], a["cookies"]) == (4, 3, 2, 2, 2)
    assert a["min_gap_s"] == 0 and a["short_gaps"] == 2 and a[feat.gap_column(10.0)] == 1
    assert a["block"] == "10.1" and a["block_requests"] == 5
    assert got["10.1.0.2"]["min_gap_s"] is None and got["10.1.0.2"]["short_gaps"] == 0
    assert got["weird-ip"]["block"] == "weird-ip" and got["weird-ip"]["block_requests"] == 1


def test_scoring_strict_limit(spark):
    features = spark.createDataFrame(
        [("2026-03-02", "10.0.0.1", 5, 10, None, 0), ("2026-03-02", "10.0.0.2", 9, 10, 3, 2)],
        "day string, ip string, requests long, block_requests long, min_gap_s long, short_gaps_3600 long"
    ).withColumn("day", F.to_date("day"))
    flows = [Flow("F1", "f", None, "BLOCK"), Flow("F2", "g", 50.0, "CAPTCHA")]
    rules = [FlowRule("R1", "F1", "ip_requests", "count", 1, 0, 4.0, 0.0, 60),
             FlowRule("R2", "F1", "critical_min_gap", "count", 1, 0, 5.0, 0.0, 40),
             FlowRule("R3", "F1", "unknown_feature", "count", 1, 0, 0.0, 0.0, 99),
             FlowRule("R4", "F2", "critical_short_gaps", "count", 1, 0, 3600.0, 1.0, 60),
             FlowRule("R5", "F2", "critical_short_gaps", "count", 1, 0, 3600.0, None, 60),
             FlowRule("R6", "F2", "ip_requests", "count", 0, 0, 0.0, 0.0, 60)]
    scored = {(r["ip"], r["flow_id"]): r for r in scoring.score_flows(features, flows, rules).collect()}
    one = scored[("10.0.0.1", "F1")]
    assert one["score"] == 60.0 and one["limit_score"] == 100.0 and not one["is_over_limit"]
    two = scored[("10.0.0.2", "F1")]
    assert two["score"] == 100.0 and not two["is_over_limit"] and two["hit_rules"] == ["R1", "R2"]
    assert scored[("10.0.0.2", "F2")]["is_over_limit"] and scored[("10.0.0.2", "F2")]["hit_rules"] == ["R4"]
    hit_time = two["hit_time"].replace(tzinfo=timezone.utc)
    assert hit_time == datetime(2026, 3, 3, tzinfo=timezone.utc)
    entries = scoring.emit_blacklist(scoring.score_flows(features, flows, rules)).collect()
    assert [(e["key"], e["expires_ms"]) for e in entries] == [
        ("CSANTI_ANTI_BLACK:10.0.0.2:F2", ms("2026-03-03T00:00:00+00:00") + 3_600_000)]


def archive(spark, rows):
    return spark.createDataFrame(rows, "key_exp_time string, key string, value string, dt string, hour string")


def test_blacklist_archive_rules(spark):
    a = archive(spark, [("999", "k1", "a", "2026-03-05", "10"), ("1000", "k1", "b", "2026-03-05", "10"),
                        (" 1000", "k1", "c", "2026-03-05", "09"), (None, "k2", "x", "2026-03-05", "10"),
                        ("", "k2", "y", "2026-03-05", "10"), ("12ab", "k2", "z", "2026-03-05", "10"),
                        ("5", None, "n", "2026-03-05", "10"), ("7", "k3", None, "2026-03-05", "10"),
                        ("7", "k3", "v", "2026-03-04", "23")])
    latest = {r["key"]: (r["expires_ms"], r["value"]) for r in bl.blacklist_latest(a).collect()}
    assert latest == {"k1": (1000, "c"), "k3": (7, "v")}
    as_of = 0
    ttl = sorted((r["key"], r["ttl_s"]) for r in bl.blacklist_unexpired(a, as_of).collect())
    assert ("k1", 1) in ttl and ("k1", 0) not in ttl and len([k for k in ttl if k[0] == "k3"]) == 0


def test_recent_hours_and_restore(spark):
    assert bl.recent_hours(ms("2026-03-05T00:10:00+08:00")) == [("2026-03-05", "00"), ("2026-03-04", "23")]
    a = archive(spark, [(str(ms("2026-03-05T02:00:00+08:00")), "k1", "v1", "2026-03-05", "00"),
                        (str(ms("2026-03-05T02:00:00+08:00")), "k2", "v2", "2026-03-04", "23"),
                        (str(ms("2026-03-05T02:00:00+08:00")), "k3", "v3", "2026-03-04", "22")])
    as_of = ms("2026-03-05T00:10:00+08:00")
    restored = bl.restore_blacklist(a, as_of)
    assert sorted(r["key"] for r in restored.collect()) == ["k1", "k2"]
    again = bl.restore_blacklist(a, as_of, live_keys=restored.select("key"))
    assert again.count() == 0
    empty = archive(spark, [])
    assert bl.restore_blacklist(empty, as_of).count() == 0


def test_merge_is_idempotent(spark):
    day1 = spark.createDataFrame([("k1", "a", 100), ("k2", "b", 100)], "key string, value string, expires_ms long")
    day2 = spark.createDataFrame([("k1", "c", 200), ("k2", "d", 50)], "key string, value string, expires_ms long")
    live = bl.merge_entries(bl.merge_entries(None, day1), day2)
    twice = bl.merge_entries(live, day2)
    rows = sorted(tuple(r) for r in twice.collect())
    assert rows == sorted(tuple(r) for r in live.collect()) == [("k1", "c", 200), ("k2", "b", 100)]
    assert bl.purge_expired(live, 100).count() == 1


def test_recent_hours_prune_partitions(spark, scratch):
    a = archive(spark, [("1", "k1", "v", "2026-03-05", "10"), ("1", "k2", "v", "2026-03-05", "09"),
                        ("1", "k3", "v", "2026-03-05", "08"), ("1", "k4", "v", "2026-03-04", "10")])
    a.write.partitionBy("dt", "hour").parquet(f"{scratch}/archive")
    from skysentry.sources.tables import read_blacklist_archive
    stored = read_blacklist_archive(spark, f"{scratch}/archive")
    recent = bl.read_recent_hours(stored, ms("2026-03-05T10:30:00+08:00"))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "dt#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r["key"] for r in recent.collect()) == ["k1", "k2"]


def test_linkage_long_chain_converges(spark):
    from skysentry.operators.linkage import ip_components, link_edges
    ips = [f"10.0.0.{i:02d}" for i in range(12)]
    rows = []
    for i in range(11):  # ip i and ip i+1 share session s<i>
        rows += [(ips[i], f"s{i}", ""), (ips[i + 1], f"s{i}", "")]
    rows += [("192.0.2.9", "", "u1"), ("192.0.2.8", "", "")]
    lines = spark.createDataFrame(rows, "ip string, session_id string, user_id string")
    got = {r["ip"]: (r["cluster"], r["cluster_size"])
           for r in ip_components(spark, lines.select("ip"), link_edges(lines)).collect()}
    assert all(got[ip] == ("10.0.0.00", 12) for ip in ips)
    assert got["192.0.2.9"] == ("192.0.2.9", 1) and got["192.0.2.8"] == ("192.0.2.8", 1)


def test_sessions_cross_midnight(spark):
    from skysentry.operators.analytics import client_sessions
    rows = [("a", "2026-03-02 23:50:00", True), ("a", "2026-03-03 00:10:00", False),
            ("a", "2026-03-03 00:40:00", False), ("a", "2026-03-03 01:10:01", True),
            ("b", "2026-03-03 00:10:00", False), ("b", "2026-03-03 00:10:00", True)]
    base = spark.createDataFrame(rows, "ip string, t string, is_critical boolean").withColumn(
        "t", F.col("t").cast("timestamp"))
    got = sorted((r["ip"], str(r["session_start"]), r["requests"], r["critical_requests"])
                 for r in client_sessions(base).collect())
    assert got == [("a", "2026-03-02 23:50:00", 3, 1), ("a", "2026-03-03 01:10:01", 1, 1),
                   ("b", "2026-03-03 00:10:00", 2, 1)]


def test_routed_messages_hold_no_identifier(spark, small_dir, scratch):
    from skysentry.functions.masking import identifier_pattern
    from skysentry.plans import jobs
    from skysentry.sources.tables import read_table
    for _ in range(2):  # the second run adds nothing
        jobs.run_routing(spark, small_dir, f"{scratch}/topics")
    routed = spark.read.parquet(f"{scratch}/topics")
    assert routed.count() == routed.select("seq").distinct().count() > 0
    lines = read_table(spark, small_dir, "access_log").select("seq", "value").dropDuplicates(["seq"])
    found = lines.join(routed, "seq").select(
        "message", F.explode(F.regexp_extract_all("value", F.lit(identifier_pattern()), F.lit(0))).alias("number"))
    assert found.count() > 0 and found.filter(F.contains("message", "number")).count() == 0
