"""Sliding feature windows against a recount of every window, on made-up requests."""

import random
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from skysentry.operators.features import daily_features, windowed_features
from skysentry.plans import batch
from skysentry.plans.workspace import Workspace

BASE = "seq bigint, sec bigint, ip string, user_agent string, is_critical boolean, session_id string, dep_city string, arr_city string"


def made_up_lines():
    draw, out = random.Random(11), []
    for seq in range(500):
        # Bursts around midnight, with quiet hours and a client that never rests.
        sec = 86_400 * 3 + draw.choice([0, 1, -7_000, 40_000, 90_000]) + draw.choice([0, 1, 2, 5, 60, 61, 900, draw.randint(-4_000, 4_000)])
        out.append((seq, sec, draw.choice(["10.0.0.1"] * 4 + ["10.0.0.2", "10.0.9.9", "fe80::1", ""]), draw.choice(["a", "b", "c", ""]),
                    draw.random() < 0.6, draw.choice(["s1", "s2", "", None]), draw.choice(["PEK", "", None]), draw.choice(["SHA", "CAN"])))
    return out


def block(ip):
    return ".".join(ip.split(".")[:2]) if ip.startswith("10.") else ip


def recounted(lines, length, slide, gap_s):
    out = {}
    lowest, highest = min(r[1] for r in lines), max(r[1] for r in lines)
    for start in range((lowest - length) // slide * slide, highest + 1, slide):
        inside = [r for r in lines if start <= r[1] < start + length]
        for ip in {r[2] for r in inside}:
            mine = [r for r in inside if r[2] == ip]
            visits = sorted(r[1] for r in mine if r[4])
            gaps = [b - a for a, b in zip(visits, visits[1:])]
            out[start, ip] = (
                sum(block(r[2]) == block(ip) for r in inside), len(mine), len(visits), len({r[3] for r in mine} - {""}), min(gaps, default=None),
                sum(g < gap_s for g in gaps), len({r[6:] for r in mine if r[6] and r[7]}), len({r[5] for r in mine if r[4] and r[5]}))
    return out


@pytest.mark.parametrize(("length", "slide", "gap_s"), [(3600, 900, 60), (1000, 700, 2), (50, 400, 60), (200_000, 43_200, 3600), (60, 60, 0)])
def test_every_window_equals_a_recount(spark, length, slide, gap_s):
    lines = made_up_lines()
    base = spark.createDataFrame(lines, BASE).withColumn("t", F.timestamp_seconds("sec"))
    got = {(int(r[0].replace(tzinfo=timezone.utc).timestamp()), r[1]): tuple(r)[2:] for r in windowed_features(base, length, slide, gap_s).collect()}
    assert got == recounted(lines, length, slide, gap_s)


def test_windows_of_a_day_are_the_daily_features(spark, small_dir):
    names = ["ip", "block_requests", "requests", "critical_requests", "user_agents", "min_gap_s", "short_gaps", "trips", "cookies"]
    windows = batch.sliding_client_features(spark, small_dir, 86_400, 86_400, 3600)
    daily = daily_features(Workspace(spark, small_dir).feature_base())
    got = sorted(map(tuple, windows.select(F.to_date("window_start").alias("day"), *names).collect()), key=repr)
    assert got and got == sorted(map(tuple, daily.select("day", *names).collect()), key=repr)
