"""A workspace bundles the tables of one data folder and the compiled rules.

Queries share its lazily built stages (kept lines, analysed requests,
features, flow scores) so each named query is a short composition.  Nothing
here runs a job except reading the small rule tables into the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysentry.operators import features as feat
from skysentry.operators import requests as req
from skysentry.operators import scoring
from skysentry.operators.filtering import keep_lines
from skysentry.sources import rules as rule_src
from skysentry.sources.tables import read_access_log, read_table, table_path

# Compiled rule tables per SparkContext, folder and table version.
_RULES: dict = {}


def epoch_ms(text: str) -> int:
    """Epoch milliseconds of an ISO-8601 time with offset, e.g. 2026-03-05T10:30:00+08:00."""
    ts = datetime.fromisoformat(text)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp() * 1000)


class Workspace:
    """Tables of one data folder plus compiled rules and shared stages."""

    def __init__(self, spark: SparkSession, data_dir: str, log: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._log = log

    # ------------------------------------------------------------- tables
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def log(self) -> DataFrame:
        return self._log if self._log is not None else read_access_log(self.spark, self.data_dir)

    # -------------------------------------------------------------- rules
    def _version(self, name: str) -> int | None:
        """Modification time of a rule table, so an edited table is read again."""
        try:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            return int(path.getFileSystem(conf).getFileStatus(path).getModificationTime())
        except Exception:
            return None

    def _rules(self, name: str, load):
        """A rule table compiled by ``load``, reused while the table is unchanged."""
        version = self._version(name)
        key = (id(self.spark.sparkContext), self.data_dir, name, version)
        if version is None or key not in _RULES:
            value = load(self.table(name))
            if version is None:
                return value
            _RULES[key] = value
        return _RULES[key]

    @cached_property
    def filter_rules(self) -> list[rule_src.FilterRule]:
        return self._rules("filter_rules", lambda t: rule_src.load_filter_rules(self.spark, t))

    @cached_property
    def request_rules(self) -> req.RequestRules:
        return req.RequestRules(
            classify=self._rules("classify_rules",
                                 lambda t: rule_src.load_classify_rules(self.spark, t)),
            parse=self._rules("parse_rules", lambda t: rule_src.load_parse_rules(self.spark, t)))

    @cached_property
    def critical_patterns(self) -> list[str]:
        return self._rules("critical_pages", lambda t: rule_src.load_patterns(self.spark, t))

    @cached_property
    def flows(self) -> list[rule_src.Flow]:
        return self._rules("flows", rule_src.load_flows)

    @cached_property
    def flow_rules(self) -> list[rule_src.FlowRule]:
        return self._rules("flow_rules", rule_src.load_flow_rules)

    # ------------------------------------------------------------- stages
    def kept(self, by_arrival: bool = False) -> DataFrame:
        """Lines that survive the URL filter (not yet de-duplicated)."""
        return keep_lines(self.log, self.filter_rules, by_arrival)

    def analysed(self, lines: DataFrame | None = None) -> DataFrame:
        """Kept lines with request fields, labels, matched rule and payload intermediates."""
        src = lines if lines is not None else self.kept()
        return req.analysed_lines(req.request_fields(src), self.request_rules)

    def search_struct(self):
        """Extracted search of an analysed line (null when it is not a search)."""
        rules = [r for r in self.request_rules.parse if r.behavior_type == req.SEARCH]
        return F.when(F.col("behavior_type") == req.SEARCH, req.first_search(rules))

    def booking_struct(self):
        """Extracted booking of an analysed line (null when it is not a booking)."""
        rules = [r for r in self.request_rules.parse if r.behavior_type == req.BOOKING]
        return F.when(F.col("behavior_type") == req.BOOKING, req.first_booking(rules))

    def feature_base(self, with_trips: bool = True) -> DataFrame:
        search = self.search_struct() if with_trips else None
        return feat.feature_base(self.analysed(), self.critical_patterns, search)

    def features(self, with_trips: bool = True) -> DataFrame:
        thresholds = scoring.gap_thresholds(self.flow_rules)
        return feat.daily_features(self.feature_base(with_trips), thresholds)

    def scored(self) -> DataFrame:
        return scoring.score_flows(self.features(), self.flows, self.flow_rules)
