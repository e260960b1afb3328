"""URL rules in any number, matched through an index of words.

A chain of regexes runs every rule on every request, and its plan grows with the table. Most patterns,
though, can only match a URL that holds a certain word, such as ``search`` in ``/air/search/.*``.
Rules are joined to requests by that word, so a request meets the few rules that it could match,
and only these run their regex. The plan is the same for ten rules and for ten thousand.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.functions.fields import filter_url, part, split_parts
from skysentry.functions.regex import anchored, is_valid_java_regex
from skysentry.operators.logs import distinct_seq

RULE_SCHEMA = ("kind string, rule string, regex string, word string, priority long, flight_type int, "
               "behavior_type int, method string")
REQUEST = ["url", "request", "method"]
_PIECE = re.compile(r"\\.|\[(?:\\.|[^\]\\])*\]|\{[^}]*\}|.", re.DOTALL)
_WORD = re.compile(r"(?<![A-Za-z0-9\0])[A-Za-z0-9]+(?![A-Za-z0-9\0])")


def required_word(pattern: str) -> str:
    """The longest word that stands by itself in every text that ``pattern`` matches as a whole.

    A word is a run of ASCII letters and digits. It is '' where none is certain: all that isn't a
    plain character counts as unknown, and flags, quotes and alternatives outside groups make
    everything so.
    """
    if "(?" in pattern or "\\Q" in pattern:
        return ""
    known, depth = "", 0  # unknown parts are NUL
    for piece in _PIECE.findall(pattern):
        if piece == "|" and not depth or piece[0] == "[" and "[" in piece[1:]:
            return ""
        depth += (piece == "(") - (piece == ")")
        if piece[0] in "*?{":
            known = known[:-1] + "\0"
        elif depth or piece in list(").^$+") or piece[0] == "[" or piece[0] == "\\" and piece[1].isalnum():
            known += "\0"
        else:
            known += piece[-1]
    return max(_WORD.findall(known), key=len, default="")


def indexed_rules(filters: DataFrame, classify: DataFrame, parse: DataFrame) -> DataFrame:
    """All rows of the three rule tables in one, named by their first column.

    ``regex`` is null for patterns that don't compile. Rule tables are small: the driver reads the
    patterns to find each one's word.
    """
    spark = filters.sparkSession
    rows = [("filter", str(r["rule_id"]), r["value"], None, None, None, None) for r in filters.collect()]
    rows += [("classify", str(r["priority"]), r["url_pattern"], r["priority"], r["flight_type"], r["behavior_type"], None) for r in classify.collect()]
    rows += [("parse", r["id"], r["url_pattern"], r["priority"], r["flight_type"], r["behavior_type"], r["method"] or "") for r in parse.collect()]
    usable = {pattern: is_valid_java_regex(spark, pattern) for pattern in {r[2] for r in rows}}
    return spark.createDataFrame([(kind, rule, anchored(pattern) if usable[pattern] else None, required_word(pattern or ""), *rest)
                                  for kind, rule, pattern, *rest in rows], RULE_SCHEMA)


def matched_rules(log: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct (url, request, method) of the log: its number of lines and the rules it meets.

    ``filters`` are those that match its ``url``. ``classes`` match its ``request``, and so do ``parsers``,
    which must also fit its method and the behaviour that the last of ``classes`` gives it. Both are
    sorted, the rule that applies last.
    """
    p = split_parts(F.col("value"))
    lines = distinct_seq(log.select("seq", filter_url(F.col("value")).alias("url"), part(p, 1).alias("request"), part(p, 2).alias("method")))
    # Equal requests are matched once, however often a crawler repeats them.
    requests = lines.groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("lines"))
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.concat_ws(" ", "url", "request"), "[^A-Za-z0-9]+")))
    text = F.when(F.col("kind") == "filter", F.col("url")).otherwise(F.col("request"))
    matches = F.rlike(text, F.col("regex")) & ((F.col("kind") != "parse") | (F.upper("method") == F.upper("rule_method")))
    rule = F.struct("priority", "rule", "flight_type", "behavior_type", "kind")
    found = (requests.withColumn("word", F.explode(words)).join(rules.withColumnRenamed("method", "rule_method"), "word", "left")
             .groupBy(*REQUEST, "lines").agg(F.collect_list(F.when(matches, rule)).alias("found")))

    def of(kind: str) -> Column:
        return F.array_sort(F.filter("found", lambda r: r["kind"] == kind))

    staged = found.select(*REQUEST, "lines", of("filter").alias("filters"), of("classify").alias("classes"), of("parse").alias("parsers"))
    behavior = F.coalesce(F.try_element_at("classes", F.lit(-1))["behavior_type"], F.lit(-1))
    return staged.withColumn("parsers", F.filter("parsers", lambda r: r["behavior_type"] == behavior))


def label_requests(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Whether each distinct request is dropped, its flight type and behaviour, and its parse rule."""
    last = F.try_element_at("classes", F.lit(-1))
    return matched_rules(log, rules).select(
        *REQUEST, "lines", (F.size("filters") > 0).alias("is_dropped"), F.coalesce(last["flight_type"], F.lit(-1)).alias("flight_type"),
        F.coalesce(last["behavior_type"], F.lit(-1)).alias("behavior_type"), F.try_element_at("parsers", F.lit(-1))["rule"].alias("rule_id"))


def audit_url_rules(log: DataFrame, rules: DataFrame) -> DataFrame:
    """(kind, rule, matches, decides): lines each rule matches, and lines that would fare differently without it.

    Filters are judged on all lines, the other rules on those that no filter drops. A rule that decides
    nothing is dead or repeats others.
    """
    last, next_ = F.try_element_at("classes", F.lit(-1)), F.try_element_at("classes", F.lit(-2))

    def outcome(rule: Column) -> Column:
        return F.struct(F.coalesce(rule["flight_type"], F.lit(-1)), F.coalesce(rule["behavior_type"], F.lit(-1)))

    def judged(found: str, decides: Column) -> Column:
        """The rules of ``found``, the last of which decides if ``decides`` holds."""
        final = F.try_element_at(found, F.lit(-1))["rule"]
        return F.transform(found, lambda r: F.struct(r["kind"].alias("kind"), r["rule"].alias("rule"), ((r["rule"] == final) & decides).alias("decides")))

    none = F.array().cast("array<struct<kind:string,rule:string,decides:boolean>>")
    kept = F.size("filters") == 0
    counted = matched_rules(log, rules).select("lines", F.explode(F.concat(
        judged("filters", F.size("filters") == 1),
        F.when(kept, judged("classes", outcome(last) != outcome(next_))).otherwise(none),
        F.when(kept, judged("parsers", F.lit(True))).otherwise(none))).alias("r"))
    sums = counted.groupBy("r.kind", "r.rule").agg(F.sum("lines").alias("matches"), F.sum(F.when(F.col("r.decides"), F.col("lines")).otherwise(0)).alias("decides"))
    return rules.select("kind", "rule").join(sums, ["kind", "rule"], "left").select(
        "kind", "rule", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("matches", "decides")))
