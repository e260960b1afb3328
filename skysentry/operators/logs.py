"""Raw-line jobs: splitting, validation, de-duplication and lateness.

Rows sharing a ``seq`` are copies of one message; every job keeps one row per
``seq``.  De-duplication is done after projecting to the columns a job needs,
so the shuffle carries narrow rows rather than whole messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysentry.functions.fields import (FIELD_NAMES, ISO_TIME_FORMAT, event_time, part,
                                        split_parts)


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq`` (rows that share a seq are identical copies).

    Keyed by seq alone, so wide rows (whole messages, payload structs) are not
    hashed as keys; when the input is already hash-partitioned by seq the
    de-duplication needs no shuffle of its own.  Narrow projections can use a
    plain ``distinct`` instead, which aggregates without sorting.
    """
    return df.dropDuplicates(["seq"])


def split_log_fields(log: DataFrame) -> DataFrame:
    """Split each line into the 12 named fields; missing parts are ``''``."""
    parts = split_parts(F.col("value"))
    lines = log.select("seq", parts.alias("_p"))
    out = lines.select(
        "seq",
        F.size("_p").alias("n_fields"),
        *[part(F.col("_p"), i).alias(name) for i, name in enumerate(FIELD_NAMES)])
    return distinct_seq(out)


_STRICT_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"


def validate_log_lines(log: DataFrame) -> DataFrame:
    """Classify each line against the 12-field layout.

    status is the first that applies: ``null`` (null or empty value), ``short``
    (< 12 parts), ``long`` (> 12), ``bad_time`` (field 8 is not
    ``yyyy-MM-ddTHH:mm:ss+hh:mm``), ``bad_ip`` (field 6 empty), else ``ok``.
    """
    parts = split_parts(F.col("value"))
    n = F.when(F.col("value").isNull(), F.lit(None).cast("int")).otherwise(F.size(parts))
    t_text = part(parts, 8)
    good_time = t_text.rlike(_STRICT_TIME) & F.try_to_timestamp(t_text, F.lit(ISO_TIME_FORMAT)).isNotNull()
    status = (F.when(F.col("value").isNull() | (F.col("value") == ""), "null")
              .when(n < 12, "short")
              .when(n > 12, "long")
              .when(~good_time, "bad_time")
              .when(part(parts, 6) == "", "bad_ip")
              .otherwise("ok"))
    return distinct_seq(log.select("seq", n.alias("n_fields"), status.alias("status")))


def quarantine_split(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable lines unchanged, quarantined lines with status and raw value)."""
    checked = log.join(validate_log_lines(log).select("seq", "status"), "seq")
    ok = checked.filter(F.col("status") == "ok").drop("status")
    bad = checked.filter(F.col("status") != "ok")
    return ok, bad


def dedupe_redeliveries(log: DataFrame, window_s: int = 60, by_arrival: bool = False) -> DataFrame:
    """Drop messages the collector delivered twice.

    A row is a redelivery when an identical non-empty value has a smaller seq
    and a kafka_ts at most ``window_s`` seconds earlier (with ``by_arrival``, when such a row
    comes first by kafka_ts, then seq).  Rows are grouped by
    (value, arrival bucket), each row also copied into the next bucket as a
    reference, so a repeated value never forms one unbounded group; null and
    empty values each get a group of their own and always pass.  The log is
    read once.
    """
    rows = distinct_seq(log.select("seq", "kafka_ts", "value"))
    blank = F.col("value").isNull() | (F.col("value") == "")
    bucket = F.floor(F.unix_micros("kafka_ts") / (window_s * 1_000_000))
    alone = F.when(blank, F.col("seq"))
    copies = F.array(F.struct(bucket.alias("b"), F.lit(True).alias("own")),
                     F.when(~blank, F.struct((bucket + 1).alias("b"), F.lit(False).alias("own"))))
    exploded = (rows.select("seq", "kafka_ts", "value", alone.alias("_alone"),
                            F.explode(copies).alias("_c"))
                .filter(F.col("_c").isNotNull())
                .select("seq", "kafka_ts", "value", "_alone", F.col("_c.b").alias("_b"),
                        F.col("_c.own").alias("_own")))
    w = (Window.partitionBy(F.xxhash64("value"), "value", "_alone", "_b").orderBy(*(["kafka_ts"] if by_arrival else []), "seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    flagged = exploded.withColumn("_prev", F.max(F.unix_micros("kafka_ts")).over(w))
    redelivered = F.col("_prev").isNotNull() & (
        F.unix_micros("kafka_ts") - F.col("_prev") <= window_s * 1_000_000)
    return flagged.filter(F.col("_own") & ~redelivered).select("seq", "kafka_ts", "value")


def late_arrivals(log: DataFrame, min_s: int = 300) -> DataFrame:
    """Lines whose arrival lags their request time by more than ``min_s`` seconds."""
    t = event_time(part(split_parts(F.col("value")), 8))
    lines = log.select("seq", t.alias("t"), "kafka_ts").filter(F.col("t").isNotNull())
    late = F.floor((F.unix_micros("kafka_ts") - F.unix_micros("t")) / 1_000_000)
    # Truncate toward zero for negative lags as well.
    late = F.when(F.unix_micros("kafka_ts") >= F.unix_micros("t"), late).otherwise(
        -F.floor((F.unix_micros("t") - F.unix_micros("kafka_ts")) / 1_000_000))
    out = lines.select("seq", "t", "kafka_ts", late.cast("long").alias("lateness_s"))
    return distinct_seq(out.filter(F.col("lateness_s") > min_s))
