"""Streaming jobs on small logs written by the test, compared with batch results."""

import os

from pyspark.sql import functions as F

from conftest import line, log_frame
from skysentry.operators import analytics
from skysentry.operators import features as feat
from skysentry.sources.rules import FilterRule
from skysentry.streaming import jobs


def write_log(spark, folder, rows, name):
    log_frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def stream_folder(spark, scratch, batches):
    """A landing folder with one file per batch (later batches are newer files)."""
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    for i, rows in enumerate(batches):
        staging = os.path.join(scratch, f"staging-{i}")
        log_frame(spark, rows).coalesce(1).write.parquet(staging)
        written = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.link(os.path.join(staging, written), os.path.join(src, f"part-{i:03d}.parquet"))
    return jobs.read_log_stream(spark, src, max_files_per_trigger=1)


# Made-up requests; the last record is far in the future only to close open windows.
ROWS = [
    (1, "2026-03-02 00:00:00", line(request="/air/search/a", ip="10.1.0.1", time="2026-03-02T08:00:00+08:00")),
    (2, "2026-03-02 00:10:00", line(request="/air/search/b", ip="10.1.0.1", time="2026-03-02T08:10:00+08:00")),
    (2, "2026-03-02 00:10:00", line(request="/air/search/b", ip="10.1.0.1", time="2026-03-02T08:10:00+08:00")),
    (3, "2026-03-02 01:00:00", line(request="/static/x.js", ip="10.1.0.1", time="2026-03-02T09:00:00+08:00")),
    (4, "2026-03-02 02:00:00", line(request="/air/search/c", ip="10.1.0.1", time="2026-03-02T10:00:01+08:00")),
    (5, "2026-03-02 02:00:00", line(request="/air/search/c", ip="10.2.0.9", time="2026-03-02T10:00:01+08:00")),
    (6, "2026-03-02 06:00:00", line(request="/air/book/x", ip="10.2.0.9", time="2026-03-02T10:20:00+08:00")),
    (7, "2026-03-02 06:00:05", None),
]
FLUSH = [(99, "2100-01-01 00:00:00", line(request="/flush", ip="flush", time="2100-01-01T08:00:00+08:00"))]
RULES = [FilterRule(1, "/static/.*", None, True)]
CRITICAL = ["/air/search/.*"]


def run(df, scratch, name):
    out, ckpt = os.path.join(scratch, name, "out"), os.path.join(scratch, name, "ckpt")
    q = jobs.start_to_folder(df, out, ckpt)
    q.awaitTermination()
    assert q.exception() is None
    return jobs.read_batches(df.sparkSession, out)


def test_stream_sessions_equal_batch(spark, scratch):
    stream = stream_folder(spark, scratch, [ROWS[:4], ROWS[4:], FLUSH])
    got = run(jobs.client_sessions(stream, RULES, CRITICAL), scratch, "sessions")
    rows = sorted((r["ip"], r["requests"], r["critical_requests"]) for r in got.collect())
    assert rows == sorted([("10.1.0.1", 2, 2), ("10.1.0.1", 1, 1), ("10.2.0.9", 2, 1)])
    log = log_frame(spark, ROWS)
    from skysentry.operators.filtering import keep_lines
    from skysentry.functions.fields import event_time, part, split_parts
    from skysentry.functions.regex import any_full_match
    p = split_parts(F.col("value"))
    base = keep_lines(log, RULES).select(
        "seq", event_time(part(p, 8)).alias("t"), part(p, 6).alias("ip"),
        any_full_match(part(p, 1), CRITICAL).alias("is_critical")).filter("t is not null").distinct()
    batch_rows = sorted(tuple(r) for r in analytics.client_sessions(base).collect())
    stream_rows = sorted(tuple(r) for r in got.select(
        "ip", "session_start", "session_end", "requests", "critical_requests").collect())
    assert stream_rows == batch_rows


def test_stream_redeliveries(spark, scratch):
    v = line(request="/x")
    rows = [(1, "2026-03-02 00:00:00", v), (2, "2026-03-02 00:00:30", v),
            (3, "2026-03-02 00:00:31", ""), (4, "2026-03-02 00:00:32", "")]
    later = [(2, "2026-03-02 00:00:30", v), (5, "2026-03-02 00:01:20", v), (6, "2026-03-02 00:02:21", v),
             (7, "2026-03-02 05:00:00", v)]
    stream = stream_folder(spark, scratch, [rows, later])
    out = os.path.join(scratch, "redeliveries")
    query = jobs.start_drop_redeliveries(stream, out, os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    got = jobs.read_batches(spark, f"{out}/kept")
    # 5 repeats 2 within a minute; 6 comes 61 seconds after 5, and 7 hours later.
    assert sorted(r["seq"] for r in got.collect()) == [1, 3, 4, 6, 7]


def test_stream_features_equal_batch(spark, scratch):
    stream = stream_folder(spark, scratch, [ROWS[:3], ROWS[3:], FLUSH])
    got = run(jobs.detect_features(jobs.feature_lines(stream, RULES, [], [], CRITICAL), lambda secs: jobs._gap_stats(secs, [600.0, 3600.0])), scratch, "features")
    cols = ["day", "ip", "requests", "critical_requests", "min_gap_s", feat.gap_column(3600.0),
            feat.gap_column(600.0), "block_requests"]
    stream_rows = sorted(tuple(r) for r in got.select(*cols).collect())
    assert [r[1] for r in stream_rows] == ["10.1.0.1", "10.2.0.9"]
    one = stream_rows[0]
    assert one[2:] == (3, 3, 600, 1, 0, 3)


def test_rule_reload_and_restart(spark, scratch):
    from skysentry.streaming.jobs import read_batches, start_preprocess
    first = [(1, "2026-03-02 00:00:00", line(request="/a.js")),
             (2, "2026-03-02 00:00:01", line(request="/b.css", body="tel=13800000000"))]
    second = [(3, "2026-03-02 00:01:00", line(request="/c.js")),
              (4, "2026-03-02 00:01:01", line(request="/d.css"))]
    calls = []

    def rules():
        # The .js rule exists only from the second micro-batch on.
        calls.append(1)
        return [FilterRule(1, ".*\\.js", None, True)] if len(calls) > 1 else []

    src = os.path.join(scratch, "landing")
    os.makedirs(src)

    def land(rows, name):
        staging = os.path.join(scratch, "staging-" + name)
        log_frame(spark, rows).coalesce(1).write.parquet(staging)
        written = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.link(os.path.join(staging, written), os.path.join(src, name + ".parquet"))

    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    land(first, "part-000")
    q = start_preprocess(jobs.read_log_stream(spark, src, max_files_per_trigger=1), rules, out, ckpt)
    q.awaitTermination()
    land(second, "part-001")
    # Restart from the same checkpoint: only the new file is read.
    q = start_preprocess(jobs.read_log_stream(spark, src, max_files_per_trigger=1), rules, out, ckpt)
    q.awaitTermination()
    got = read_batches(spark, out).collect()
    assert sorted(r["seq"] for r in got) == [1, 2, 4]
    masked = {r["seq"]: r["value"] for r in got}[2]
    assert "13800000000" not in masked and "5DAAD257487F1B493114181A22E37EB5" in masked
