"""URL filtering with reloadable regex rules.

A line is dropped when its URL fully matches any valid rule.  Rules become a
disjunction of literal ``rlike`` predicates evaluated in one projection: no
join and no shuffle, whatever the size of the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.functions.fields import filter_url
from skysentry.functions.regex import any_full_match
from skysentry.operators.logs import distinct_seq
from skysentry.sources.rules import FilterRule


def dropped_predicate(url: Column, rules: list[FilterRule], arrival: Column | None = None) -> Column:
    """True when ``url`` matches a valid rule (in force at ``arrival`` when given).

    Without ``arrival`` every valid rule applies.  With it, a rule whose
    ``changed_at`` is after the arrival time is not yet in force.  Rules that
    come into force at the same time share one combined regex, so the URL is
    scanned once per group rather than once per rule.
    """
    groups: dict[int | None, list[str]] = {}
    for r in rules:
        if not r.valid:
            continue
        since = r.changed_at_us if arrival is not None else None
        groups.setdefault(since, []).append(r.pattern)
    terms = []
    for since, patterns in sorted(groups.items(), key=lambda kv: (kv[0] is not None, kv[0] or 0)):
        term = any_full_match(url, patterns)
        if since is not None:
            term = (F.unix_micros(arrival) >= F.lit(since)) & term
        terms.append(term)
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, terms)


def keep_lines(log: DataFrame, rules: list[FilterRule], by_arrival: bool = False) -> DataFrame:
    """Lines that survive the filter, with their ``url`` column added (not de-duplicated)."""
    url = filter_url(F.col("value"))
    arrival = F.col("kafka_ts") if by_arrival else None
    with_url = log.withColumn("url", url)
    return with_url.filter(~dropped_predicate(F.col("url"), rules, arrival))


def filter_urls(log: DataFrame, rules: list[FilterRule], by_arrival: bool = False) -> DataFrame:
    """One row (seq, url) per distinct kept line."""
    return distinct_seq(keep_lines(log, rules, by_arrival).select("seq", "url"))
