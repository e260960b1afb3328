"""Rule tables: URL filters, parse rules, classification rules, critical pages,
known IPs and scoring flows.

Rule tables are configuration: small, fixed-size tables that the driver reads
once (behind a row-count guard) and turns into literal column expressions.
Request data never goes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysentry.functions.regex import is_valid_java_regex

@dataclass(frozen=True)
class FilterRule:
    rule_id: int | None
    pattern: str
    changed_at_us: int | None
    valid: bool


@dataclass(frozen=True)
class ParseRule:
    id: str
    flight_type: int
    behavior_type: int
    url_pattern: str
    method: str
    form_field: str
    is_normal_get: bool
    is_normal_form: bool
    is_application_json: bool
    is_text_xml: bool
    is_json: bool
    is_xml: bool
    selectors: dict = field(hash=False, default_factory=dict)
    priority: int = 0

    def selector(self, name: str) -> str:
        return (self.selectors or {}).get(name) or ""


@dataclass(frozen=True)
class ClassifyRule:
    priority: int
    url_pattern: str
    flight_type: int
    behavior_type: int


@dataclass(frozen=True)
class Flow:
    flow_id: str
    flow_name: str
    limit_score: float | None
    strategy_code: str


@dataclass(frozen=True)
class FlowRule:
    rule_id: str
    flow_id: str
    rule_name: str
    rule_type: str
    status: int
    crawler_type: int
    value0: float
    value1: float | None
    score: int


def read_rule_table(spark: SparkSession, filter_rules: DataFrame) -> DataFrame:
    """Filter rules, one pattern per row, flagged by whether they compile.

    Validation runs on the driver over the distinct patterns of the small table;
    the verdict is attached as a literal ``isin`` so the rows themselves stay
    in Spark.
    """
    patterns = {r[0] for r in filter_rules.select("value").collect()}
    valid = sorted(p for p in patterns if p is not None and is_valid_java_regex(spark, p))
    is_valid = F.col("value").isin(valid) if valid else F.lit(False)
    return filter_rules.select("rule_id", "value", "changed_at",
                               F.coalesce(is_valid, F.lit(False)).alias("is_valid"))


def read_rule_table_jdbc(spark: SparkSession, url: str, table: str, field_name: str = "value",
                         properties: dict | None = None) -> DataFrame:
    """Filter rules from a relational rule store; only the pattern column is read."""
    return spark.read.jdbc(url, table, properties=properties or {}).select(
        F.col(field_name).alias("value"))


def load_filter_rules(spark: SparkSession, filter_rules: DataFrame) -> list[FilterRule]:
    cols = filter_rules.columns
    sel = [F.col("rule_id") if "rule_id" in cols else F.lit(None).cast("long").alias("rule_id"),
           F.col("value"),
           (F.unix_micros("changed_at") if "changed_at" in cols
            else F.lit(None).cast("long")).alias("changed_at_us")]
    rows = filter_rules.select(*sel).collect()
    cache: dict[str, bool] = {}
    out = []
    for r in rows:
        if r["value"] is None:
            continue
        if r["value"] not in cache:
            cache[r["value"]] = is_valid_java_regex(spark, r["value"])
        out.append(FilterRule(r["rule_id"], r["value"], r["changed_at_us"], cache[r["value"]]))
    return out


def load_parse_rules(spark: SparkSession, parse_rules: DataFrame) -> list[ParseRule]:
    """Parse rules with a compiling URL pattern, highest priority first."""
    rows = parse_rules.collect()
    rules = []
    for r in rows:
        if r["url_pattern"] is None or not is_valid_java_regex(spark, r["url_pattern"]):
            continue
        d = r.asDict()
        d["selectors"] = dict(d.get("selectors") or {})
        d["form_field"] = d.get("form_field") or ""
        d["method"] = d.get("method") or ""
        for flag in ("is_normal_get", "is_normal_form", "is_application_json", "is_text_xml",
                     "is_json", "is_xml"):
            d[flag] = bool(d.get(flag))
        rules.append(ParseRule(**d))
    return sorted(rules, key=lambda x: -x.priority)


def load_classify_rules(spark: SparkSession, classify_rules: DataFrame) -> list[ClassifyRule]:
    """Classification rules with a compiling pattern, highest priority first."""
    rows = classify_rules.collect()
    rules = [ClassifyRule(r["priority"], r["url_pattern"], r["flight_type"], r["behavior_type"])
             for r in rows
             if r["url_pattern"] is not None and is_valid_java_regex(spark, r["url_pattern"])]
    return sorted(rules, key=lambda x: -x.priority)


def load_patterns(spark: SparkSession, df: DataFrame, column: str = "url_pattern") -> list[str]:
    """Distinct compiling patterns of a one-column pattern table (critical pages)."""
    rows = df.select(column).collect()
    patterns = {r[0] for r in rows if r[0] is not None}
    return sorted(p for p in patterns if is_valid_java_regex(spark, p))


def load_flows(flows: DataFrame) -> list[Flow]:
    rows = flows.collect()
    return sorted((Flow(r["flow_id"], r["flow_name"], r["limit_score"], r["strategy_code"])
                   for r in rows), key=lambda f: f.flow_id)


def load_flow_rules(flow_rules: DataFrame) -> list[FlowRule]:
    rows = flow_rules.collect()
    return sorted((FlowRule(**r.asDict()) for r in rows), key=lambda r: r.rule_id)
