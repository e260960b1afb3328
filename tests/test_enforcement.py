"""Enforcement reports on small tables built by the test, including odd rows."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from skysentry.operators import enforcement as enf
from skysentry.operators.classifier import FEATURES, train_and_score
from skysentry.sources.rules import Flow, FlowRule

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
MS = int(START.timestamp() * 1000)


def stamp(seconds):
    return (START + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S+00:00")


def test_requests_under_an_entry_in_force(spark):
    sent = [(1, 0, "1.1.1.1"), (2, 3600, "1.1.1.1"), (3, 7199, "1.1.1.1"), (4, 7200, "1.1.1.1"), (5, 3700, "fe80::1"), (6, 3700, "9.9.9.9")]
    requests = spark.createDataFrame([(s, (MS // 1000) + t, ip) for s, t, ip in sent], "seq long, sec long, ip string")
    requests = requests.select("seq", F.timestamp_seconds("sec").alias("t"), "ip")
    end = str(MS + 7_200_000)
    archive = spark.createDataFrame([
        (end, "CSANTI_ANTI_BLACK:1.1.1.1:F1", '{"strategy":"BLOCK"}'),
        (end, "CSANTI_ANTI_BLACK:1.1.1.1:F1", None),
        (str(MS + 7_100_000), "CSANTI_ANTI_BLACK:1.1.1.1:F1", '{"strategy":"OLD"}'),
        (end, "CSANTI_ANTI_BLACK:fe80::1:F2", '{"strategy":5}'),
        ("soon", "CSANTI_ANTI_BLACK:9.9.9.9:F1", "{}"), (end, None, "{}"), (end, "other:9.9.9.9:F1", "{}"),
    ], "key_exp_time string, key string, value string")
    found = {(r["seq"], r["flow_id"]): r["strategy"] for r in enf.blacklisted_requests(requests, archive).collect()}
    assert found == {(2, "F1"): "BLOCK", (3, "F1"): "BLOCK", (5, "F2"): None}


def test_overlapping_entries_are_not_paired_with_every_request(spark):
    n = 1000
    requests = spark.range(n).select(F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") + MS // 1000 + 1800).alias("t"), F.lit("1.1.1.1").alias("ip"))
    # Entry i starts with second i of the hour.
    archive = spark.range(n).select((F.col("id") * 1000 + MS + 5_400_000).cast("string").alias("key_exp_time"), F.lit("CSANTI_ANTI_BLACK:1.1.1.1:F1").alias("key"),
                                    F.concat(F.lit('{"strategy":"S'), "id", F.lit('"}')).alias("value"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = enf.blacklisted_requests(requests, archive)
        assert {r["seq"]: r["strategy"] for r in found.collect()} == {i: f"S{i}" for i in range(n)}

        def most_rows(node):
            rows = node.metrics().get("numOutputRows")
            return max([rows.get().value() if rows.isDefined() else 0, *(most_rows(node.children().apply(k)) for k in range(node.children().size()))])

        assert most_rows(found._jdf.queryExecution().executedPlan()) <= 10 * n
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_classifier_computes_the_features_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        computed.add(1)
        return x

    columns = [counted("id").alias(f) if f == "requests" else (F.col("id") % 7).alias(f) for f in FEATURES]
    features = spark.range(40).select(F.lit("2026-03-02").cast("date").alias("day"), F.col("id").cast("string").alias("ip"), *columns)
    verdicts = spark.range(20).select(F.lit("2026-03-02").cast("date").alias("day"), F.col("id").cast("string").alias("ip"), (F.col("id") % 2).cast("int").alias("verdict"))
    assert train_and_score(features, verdicts).count() == 40
    assert computed.value == 40


def test_bookings_find_their_search(spark):
    rng = random.Random(7)
    # Times up to ten hours apart, many equal, over few clients and trips.
    made = lambda first: [(first + i, f"ip{rng.randrange(2)}", rng.choice([rng.randrange(36000), 3600]), rng.choice(["CAN", "can", ""]), "PEK") for i in range(80)]
    searches, bookings = made(0), made(1000)
    schema = "seq long, ip string, time string, dep_city string, arr_city string, is_empty boolean"
    s = spark.createDataFrame([(q, ip, stamp(t), d, a, False) for q, ip, t, d, a in searches] + [(500, "ip0", "bad", "CAN", "PEK", False)], schema)
    b = spark.createDataFrame([(q, ip, stamp(t), [d] if d else [], [a, "x"], False) for q, ip, t, d, a in bookings],
                              schema.replace("city string", "city array<string>"))
    expected = set()
    for q, ip, t, d, a in bookings:
        before = [(u, p) for p, other, u, e, f in searches if d and (other, e, f) == (ip, d, a) and u <= t]
        expected.add((q, max(before)[1], t - max(before)[0]) if before else (q, None, None))
    assert {(r["seq"], r["search_seq"], r["search_age_s"]) for r in enf.attribute_bookings(b, s).collect()} == expected


def test_seat_hoarding(spark):
    rows = [("a", stamp(0), ["ADT"] * 3, ["CAN"] * 3), ("a", stamp(5), [], ["CAN"]), ("b", stamp(0), ["ADT"] * 5, ["CAN", None]), ("b", "bad", ["ADT"] * 50, ["CAN"])]
    frame = spark.createDataFrame([(*r, False) for r in rows], "ip string, time string, passenger_type array<string>, dep_city array<string>, is_empty boolean")
    found = [(r["ip"], r["bookings"], r["seats"], r["key"], r["expires_ms"]) for r in enf.seat_hoarding(frame).collect()]
    assert found == [("b", 1, 10, "CSANTI_OCP_BLACK:b", MS + 86_400_000 + 3_600_000)]


def test_disabled_rules_are_tried_alone(spark):
    features = spark.createDataFrame([("2026-03-02", "a", 5, 1), ("2026-03-02", "b", 1, 1)], "day string, ip string, requests long, trips long").withColumn("day", F.to_date("day"))
    rule = lambda name, feature, status, score: FlowRule(name, "F1", feature, "count", status, 0, 2.0, None, score)
    rules = [rule("R1", "ip_requests", 1, 60), rule("R2", "ip_requests", 0, 50), rule("R3", "distinct_trips", 0, 50), rule("R4", "unknown", 0, 50)]
    found = enf.trial_disabled_rules(features, [Flow("F1", "f", None, "BLOCK")], rules).collect()
    assert [(r["rule_id"], r["ip"], r["score"], r["is_over_limit"], r["trial_score"], r["trial_over_limit"]) for r in found] == [("R2", "a", 60.0, False, 110.0, True)]
    assert enf.trial_disabled_rules(features, [Flow("F1", "f", None, "BLOCK")], rules[:1]).count() == 0


def test_limits_agree_with_verdicts(spark):
    pairs = [("a", 10.0, 0), ("b", 30.0, 1), ("c", 50.0, 1), ("d", 20.0, 0), ("e", 90.0, None)]
    day = F.to_date(F.lit("2026-03-02"))
    scored = spark.createDataFrame([("F1", ip, s) for ip, s, _ in pairs], "flow_id string, ip string, score double").withColumn("day", day)
    labels = spark.createDataFrame([(ip, v, 1) for ip, _, v in pairs], "ip string, is_crawler int, reviewed_at int").withColumn("day", day)
    flows = spark.createDataFrame([("F1", 30.0), ("F2", None)], "flow_id string, limit_score double")
    found = {r["flow_id"]: tuple(r)[1:] for r in enf.tune_flow_limits(scored, labels, flows).collect()}
    assert found == {"F1": (30.0, 2 / 3, 20.0, 1.0), "F2": (100.0, 0.0, 100.0, 0.0)}
