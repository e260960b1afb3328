"""Inputs at the edge of what the jobs accept. All phone and ID numbers are made up for the tests."""

import hashlib
import json
import os
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import line, log_frame
from skysentry.functions.masking import identifier_pattern
from skysentry.functions.regex import any_full_match, is_valid_java_regex
from skysentry.operators import blacklist, extraction
from skysentry.operators.logs import dedupe_redeliveries
from skysentry.plans import batch

AT = "2026-03-02 00:00:00"
PHONE = "13800000000"


def test_long_query_parameters_are_decoded(spark):
    texts = ["x" * 100_000, "%u4E2D%uD83D%uDE00" * 5_000, "%uD83D" + "y" * 50_000]
    log = log_frame(spark, [(k, AT, line(request=f"/p?a={text}")) for k, text in enumerate(texts)])
    got = {r["seq"]: r["value"] for r in extraction.request_parameters(log).collect()}
    assert got == {0: texts[0], 1: "中\U0001F600" * 5_000, 2: None}


@pytest.mark.parametrize(("pattern", "valid", "matching"), [
    ("/a.*)|(/b", False, []), ("(?x)/c # note", True, ["/c"]), ("/d\\Q.x", True, ["/d.x"]), ("(?i)/E", True, ["/E", "/e"]), ("/f#", True, ["/f#"])])
def test_patterns_count_as_written(spark, pattern, valid, matching):
    assert is_valid_java_regex(spark, pattern) == valid
    if valid:
        urls = spark.createDataFrame([(u,) for u in ["/abc", "/c", "/c # note", "/d.x", "/E", "/e", "/f#", "/g"]], "url string")
        for patterns, more in (([pattern], []), ([pattern, "/g"], ["/g"])):
            assert [r[0] for r in urls.filter(any_full_match(F.col("url"), patterns)).collect()] == matching + more


def test_repeated_json_names_keep_the_last_value(spark):
    bodies = ['{"a":1,"b":"x","a":3}', '{"a":"y","a":null}', '[{"a":1}]']
    log = log_frame(spark, [(k, AT, line(body=body)) for k, body in enumerate(bodies)] * 2)
    assert sorted(map(tuple, extraction.json_attributes(log).collect())) == [(0, "a", "3"), (0, "b", "x"), (1, "a", None)]


def test_extreme_expiries_are_compared_without_overflow(spark):
    rows = [("-9223372036854775808", "old"), ("9223372036854775807", "new"), ("1999", "short"), ("2000", "second")]
    archive = spark.createDataFrame([(e, k, "v", "d", "h") for e, k in rows], "key_exp_time string, key string, value string, dt string, hour string")
    got = {r["key"]: r["ttl_s"] for r in blacklist.blacklist_unexpired(archive, 1000).collect()}
    assert got == {"new": 9223372036854774, "second": 1}


def test_redeliveries_are_judged_in_the_order_asked_for(spark):
    log = log_frame(spark, [(1, "2026-03-02 00:00:10", "a"), (2, "2026-03-02 00:00:00", "a")])
    assert [r["seq"] for r in dedupe_redeliveries(log, by_arrival=True).collect()] == [2]


def test_bookings_in_messages_hide_numbers_in_every_field(spark, small_dir, scratch):
    """A copy of the tables whose only lines are JSON bookings with phone numbers as names and user id."""
    rule = next(r for r in spark.read.parquet(f"{small_dir}/parse_rules.parquet").collect() if r["behavior_type"] == 1 and r["is_json"] and r["is_application_json"])
    body = {}
    for name, path in rule["selectors"].items():
        keys, place = [k for k in path.replace("$", "").replace("[*]", ".*").split(".") if k], body
        for k, key in enumerate(keys):
            following = keys[k + 1] if k + 1 < len(keys) else None
            if key == "*":
                place = place[0] if place else (place.append({}) or place[0])
            elif following is None:
                place[key] = "Zhao " if name == "family_name" else PHONE
            else:
                place = place.setdefault(key, [] if following == "*" else {})
    url = next(r["value"] for r in batch.split_log_fields(spark, small_dir).join(batch.match_parse_rule(spark, small_dir), "seq").filter(F.col("rule_id") == rule["id"]).select(F.col("request").alias("value")).limit(1).collect())
    for name in os.listdir(small_dir):
        if name != "access_log.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(scratch, name))
    log_frame(spark, [(1, AT, line(request=url, method=rule["method"], content_type="application/json", body=json.dumps(body)))]).write.parquet(f"{scratch}/access_log.parquet")
    (found,) = batch.structure_requests(spark, scratch).collect()
    assert found["has_booking"] and found["booking"]["user_id"] == hashlib.md5(PHONE.encode()).hexdigest().upper()
    assert PHONE not in json.dumps(found.asDict(recursive=True))
    (message,) = batch.route_processed_requests(spark, scratch).collect()
    assert PHONE not in message["message"]


def test_search_for_numbers_is_about_as_fast_as_one_for_digits(spark):
    compiled = spark.sparkContext._jvm.java.util.regex.Pattern.compile
    text = "a=b&c=1234;" * 200_000

    def seconds(pattern):
        matcher, times = compiled(pattern).matcher(text), []
        for _ in range(7):
            matcher.reset()
            start = time.perf_counter()
            assert not matcher.find()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(identifier_pattern()) < 6 * seconds("[0-9]{9}")


def test_audit_of_the_masked_archive_equals_a_search_in_python(spark, small_dir):
    expected = Counter()
    for seq, value in batch.mask_log_archive(spark, small_dir).select("seq", "value").collect():
        text = re.sub(r"(?:%|\\x)([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)) if int(m[1], 16) < 128 else "?", value or "")
        for found in re.findall(identifier_pattern(), re.sub("[0-9A-F]{32,}", "?", text)):
            expected[seq, "phone" if len(found) == 11 else "id", hashlib.md5(found.encode()).hexdigest().upper()] += 1
    got = batch.audit_masked_archive(spark, small_dir).collect()
    assert expected and {tuple(r)[:3]: r["occurrences"] for r in got} == expected


def test_restore_of_an_empty_archive_only_sets_the_sentinel(spark, small_dir):
    assert [tuple(r) for r in batch.blacklist_restore_job(spark, small_dir, "2030-01-01T00:00:00+08:00").collect()] == [("dang", "no", None)]
