"""Rules found through the word index against the chain of regexes that runs them all."""

import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from conftest import line, log_frame
from skysentry.operators import rule_index
from skysentry.plans import batch
from skysentry.plans.workspace import Workspace


@pytest.mark.parametrize(("pattern", "word"), [
    ("/air/search/.*", "search"), (".*\\.js", "js"), ("/favicon\\.ico", "favicon"), ("/air/(intl|xml).*", "air"), ("/air/search.*", "air"),
    ("/ab?/c+/d{2}/ee", "ee"), ("a|b", ""), ("(?i)/air", ""), ("\\Qa.b\\E", ""), ("/[a-z]long/x", "x"), ("/[a[b]]/long", ""), ("", ""),
    (".*", ""), ("/a\\d/\\w+", ""), ("/one/(a/(b|c)/long)*", "one"), ("/x y/", "x"), ("/é1/", "1"), ("/member/*", "")])
def test_required_words(pattern, word):
    assert rule_index.required_word(pattern) == word


def test_labels_equal_the_chain(spark, small_dir):
    ws = Workspace(spark, small_dir)
    rules = rule_index.indexed_rules(ws.table("filter_rules"), ws.table("classify_rules"), ws.table("parse_rules"))
    labels = rule_index.label_requests(ws.log, rules).filter("not is_dropped")
    chain = batch.classify_requests(spark, small_dir).join(batch.match_parse_rule(spark, small_dir), "seq").join(
        batch.split_log_fields(spark, small_dir).select("seq", "request", "method"), "seq")
    columns = ["request", "method", "flight_type", "behavior_type", "rule_id"]
    expected = sorted(map(tuple, chain.groupBy(*columns).count().collect()), key=repr)
    assert sorted(map(tuple, labels.groupBy(*columns).agg(F.sum("lines")).collect()), key=repr) == expected


compiled = cache(re.compile)  # the module's own cache is too small for thousands of patterns


def outcomes(lines, filters, classify, parse):
    """Outcome of each line by kind, and the rules it matches, on patterns that mean the same in Python."""
    out = []
    for url, method in lines:
        dropped = [("filter", i) for i, p in filters if compiled(p).fullmatch(url)]
        labels = sorted((r for r in classify if compiled(r[1]).fullmatch(url)), reverse=True)
        behavior = labels[0][3] if labels else -1
        found = sorted(((r[3], r[0]) for r in parse if compiled(r[1]).fullmatch(url) and r[2].upper() == method.upper() and r[4] == behavior), reverse=True)
        matched = dropped or [("classify", r[0]) for r in labels] + [("parse", i) for _, i in found]
        out.append((bool(dropped), None if dropped else (labels[0][2:] if labels else (-1, -1)), None if dropped else found[0][1] if found else None, matched))
    return out


def test_thousands_of_rules_are_counted_like_one_by_one(spark):
    """Made-up rules: 10,000 that match little, and a few that overlap."""
    filters = [(1, "/static/.*"), (2, "/static/.*"), (3, ".*\\.js"), (4, "/dead"), *((k, f"/page{k}/.*") for k in range(10, 10_000))]
    classify = [(10, "/air/.*", 0, 0), (20, "/air/a.*", 0, 0), (30, "/air/b.*", 1, 1), (5, ".*", -1, -1)]
    parse = [("p1", "/air/.*", "GET", 1, 0), ("p2", "/air/a", "get", 1, 0), ("p3", "/air/b", "POST", 9, 0), ("p4", "/air/b", "POST", 2, 1)]
    lines = [("/static/x", "GET"), ("/static/x.js", "GET"), ("/y.js", "GET"), ("/page77/q", "GET"), ("/air/a", "Get"), ("/air/a", "Get"), ("/air/b", "post"), ("/air/c", "GET"), ("/", "GET"), ("/xstatic/", "PUT")]
    log = log_frame(spark, [(k, "2026-03-02 00:00:00", line(request=url, method=method)) for k, (url, method) in enumerate(lines)] * 2)
    rules = rule_index.indexed_rules(
        spark.createDataFrame([*filters, (10_001, "([a-z")], "rule_id long, value string"), spark.createDataFrame(classify, "priority int, url_pattern string, flight_type int, behavior_type int"),
        spark.createDataFrame(parse, "id string, url_pattern string, method string, priority int, behavior_type int").withColumn("flight_type", F.lit(0)))
    got = {(r["kind"], r["rule"]): (r["matches"], r["decides"]) for r in rule_index.audit_url_rules(log, rules).collect()}
    assert len(got) == len(filters) + 1 + len(classify) + len(parse)
    all_rules = outcomes(lines, filters, classify, parse)
    for kind, rule in [*(("filter", k) for k in (1, 2, 3, 4, 77, 78)), *(("classify", r[0]) for r in classify), *(("parse", r[0]) for r in parse)]:
        # Behaviours stay as they are when a parse rule is missing; a classification's absence only changes labels.
        without = outcomes(lines, [r for r in filters if (kind, r[0]) != ("filter", rule)], [r for r in classify if (kind, r[0]) != ("classify", rule)], [r for r in parse if (kind, r[0]) != ("parse", rule)])
        place = {"filter": 0, "classify": 1, "parse": 2}[kind]
        matches = sum((kind, rule) in (row[3] if kind != "filter" else [("filter", i) for i, p in filters if compiled(p).fullmatch(lines[k][0])]) for k, row in enumerate(all_rules))
        assert got[kind, str(rule)] == (matches, sum(a[place] != b[place] for a, b in zip(all_rules, without))), (kind, rule)
    assert got["filter", "10001"] == (0, 0)
