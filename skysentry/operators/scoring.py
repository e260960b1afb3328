"""Scoring client-days against flows, and turning results into blacklist entries.

Flows and their rules are configuration: each flow becomes one struct
expression over the feature columns, and all flows of a client-day are built
as an array and ``inline``-d.  Pairing every client-day with every flow is
therefore a projection, not a join.

Rule semantics: a rule counts when its status is 1 and its ``rule_name`` is a
known feature.  It hits when the feature is greater than ``value0``; the
minimum gap hits when it is less than ``value0``; the short-gap count uses
``value0`` as the gap length and hits when the count is greater than
``value1``.  Null never hits.  The flow score is the sum of hitting rules'
scores, and a flow is over its limit when the score is strictly greater.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.functions.fields import next_utc_midnight
from skysentry.operators.features import FEATURE_COLUMNS, gap_column
from skysentry.sources.rules import Flow, FlowRule

BLACKLIST_PREFIX = "CSANTI_ANTI_BLACK"
BLACKLIST_TTL_MS = 3_600_000
DEFAULT_LIMIT = 100.0

FLOW_RESULT_TYPE = ("struct<flow_id:string,score:double,limit_score:double,"
                    "is_over_limit:boolean,strategy_code:string,hit_rules:array<string>,"
                    "hit_time:timestamp>")


def counting_rules(flow_rules: list[FlowRule]) -> list[FlowRule]:
    """Enabled rules on a known feature, sorted by rule_id."""
    return sorted((r for r in flow_rules if r.status == 1 and r.rule_name in FEATURE_COLUMNS),
                  key=lambda r: r.rule_id)


def gap_thresholds(flow_rules: list[FlowRule]) -> list[float]:
    """The gap lengths the short-gap rules need counts for."""
    return sorted({float(r.value0) for r in counting_rules(flow_rules)
                   if r.rule_name == "critical_short_gaps" and r.value0 is not None})


def rule_hit(r: FlowRule) -> Column:
    """Whether rule ``r`` hits on the feature columns of the current row."""
    if r.rule_name == "critical_short_gaps":
        if r.value1 is None:
            return F.lit(False)
        hit = F.col(gap_column(float(r.value0))) > F.lit(r.value1)
    elif r.rule_name == "critical_min_gap":
        hit = F.col(FEATURE_COLUMNS[r.rule_name]) < F.lit(r.value0)
    else:
        hit = F.col(FEATURE_COLUMNS[r.rule_name]) > F.lit(r.value0)
    return F.coalesce(hit, F.lit(False))


def flow_result(flow: Flow, rules: list[FlowRule], hit_time: Column) -> Column:
    """The result struct of one flow for the current client-day."""
    mine = [r for r in rules if r.flow_id == flow.flow_id]
    hits = {r.rule_id: rule_hit(r) for r in mine}
    score = F.lit(0.0)
    for r in mine:
        score = score + F.when(hits[r.rule_id], F.lit(float(r.score))).otherwise(F.lit(0.0))
    hit_ids = (F.array_compact(F.array(*[F.when(hits[r.rule_id], F.lit(r.rule_id)) for r in mine]))
               if mine else F.array().cast("array<string>"))
    limit = F.lit(flow.limit_score if flow.limit_score is not None else DEFAULT_LIMIT).cast("double")
    return F.struct(
        F.lit(flow.flow_id).alias("flow_id"),
        score.cast("double").alias("score"),
        limit.alias("limit_score"),
        (score > limit).alias("is_over_limit"),
        F.lit(flow.strategy_code).alias("strategy_code"),
        hit_ids.cast("array<string>").alias("hit_rules"),
        hit_time.alias("hit_time"))


def flow_results(flows: list[Flow], flow_rules: list[FlowRule]) -> Column:
    """Array of every flow's result, sorted by flow_id."""
    rules = counting_rules(flow_rules)
    hit_time = next_utc_midnight(F.col("day"))
    items = [flow_result(f, rules, hit_time) for f in sorted(flows, key=lambda f: f.flow_id)]
    return F.array(*items) if items else F.array().cast(f"array<{FLOW_RESULT_TYPE}>")


def score_flows(features: DataFrame, flows: list[Flow], flow_rules: list[FlowRule]) -> DataFrame:
    """One row per (day, ip) and flow with score, limit and hit rules."""
    return features.select("day", "ip", F.inline(flow_results(flows, flow_rules)))


def blacklist_key(ip: Column, flow_id: Column, prefix: str = BLACKLIST_PREFIX) -> Column:
    return F.concat(F.lit(prefix + ":"), ip, F.lit(":"), flow_id)


def blacklist_value(score: Column, strategy: Column) -> Column:
    """JSON object with members score and strategy."""
    return F.to_json(F.struct(score.alias("score"), strategy.alias("strategy")))


def emit_blacklist(scored: DataFrame, ttl_ms: int = BLACKLIST_TTL_MS,
                   prefix: str = BLACKLIST_PREFIX) -> DataFrame:
    """Over-limit results as entries keyed ``prefix:ip:flow_id`` that expire ``ttl_ms`` after
    the window end.  Keeps the scoring columns alongside the entry."""
    over = scored.filter(F.col("is_over_limit"))
    return over.select(
        "day", "ip", "flow_id", "score", "limit_score", "strategy_code", "hit_rules", "hit_time",
        blacklist_key(F.col("ip"), F.col("flow_id"), prefix).alias("key"),
        blacklist_value(F.col("score"), F.col("strategy_code")).alias("value"),
        (F.unix_millis("hit_time") + F.lit(ttl_ms)).alias("expires_ms"))


def rule_hit_summary(scored: DataFrame, flow_rules: list[FlowRule], spark) -> DataFrame:
    """How often each counting rule hits, overall and on over-limit results.

    Explodes each result's hit list (bounded by the rule count) and aggregates
    by rule; rules that never hit are added with zeros from the rule table.
    """
    rules = counting_rules(flow_rules)
    hits = (scored.select("flow_id", "is_over_limit", F.explode("hit_rules").alias("rule_id"))
            .groupBy("flow_id", "rule_id")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_if("is_over_limit").alias("over_limit_hits")))
    table = spark.createDataFrame([(r.flow_id, r.rule_id, r.rule_name) for r in rules],
                                  "flow_id string, rule_id string, rule_name string")
    return (table.join(hits, ["flow_id", "rule_id"], "left")
            .select("flow_id", "rule_id", "rule_name",
                    F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                    F.coalesce("over_limit_hits", F.lit(0)).cast("long").alias("over_limit_hits")))
