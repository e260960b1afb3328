"""Summaries added up over hours, and address ranges, against plain counts on made-up rows."""

import ipaddress
import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import line, log_frame
from skysentry.operators import ranges, summaries

BASE = "seq bigint, sec bigint, ip string, user_agent string, is_critical boolean, session_id string, dep_city string, arr_city string"


@pytest.fixture(scope="module")
def lines():
    draw, out = random.Random(2), []
    for seq in range(3_000):
        ip = draw.choices(["10.0.0.1", " 10.0.0.1", "FE80::1", "10.0.0.2", "", f"10.9.{seq % 250}.{seq % 7}"], [30, 5, 5, 1, 3, 56])[0]
        out.append((seq, draw.randrange(12) * 40_000 + draw.randrange(3_600), ip, draw.choice(["", f"agent {draw.randrange(40)}"]), draw.random() < 0.5,
                    draw.choice(["", None, f"s{draw.randrange(30)}"]), draw.choice(["", "PEK", "SHA"]), draw.choice([None, "CAN", "SZX"])))
    return out


@pytest.fixture(scope="module")
def base(spark, lines):
    return spark.createDataFrame(lines, BASE).withColumn("t", F.timestamp_seconds("sec"))


@pytest.mark.parametrize("days", [1, 3])
def test_distinct_values_of_several_days(base, lines, days):
    def found(day, ip):
        mine = [x for x in lines if x[2] == ip and day - days < x[1] // 86_400 <= day]
        return len({x[3] for x in mine} - {""}), len({x[6:] for x in mine if x[6] and x[7]}), len({x[5] for x in mine if x[4] and x[5]})

    expected = {(date(1970, 1, 1) + timedelta(day), ip): found(day, ip) for day, ip in {(x[1] // 86_400, x[2]) for x in lines}}
    got = summaries.period_distincts(summaries.client_summaries(base), days)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == expected


def test_large_counts_stay_within_five_percent(spark):
    rows = spark.range(200_000).select(F.timestamp_seconds(F.col("id") % 7 * 3600).alias("t"), F.lit("10.0.0.1").alias("ip"), (F.col("id") % 60_000).cast("string").alias("user_agent"),
                                       F.lit(True).alias("is_critical"), F.lit(None).cast("string").alias("session_id"), F.lit("a").alias("dep_city"), F.lit("b").alias("arr_city"))
    ((_, _, agents, trips, cookies),) = summaries.period_distincts(summaries.client_summaries(rows)).collect()
    assert abs(agents - 60_000) < 3_000 and (trips, cookies) == (1, 0)


def test_busy_addresses_within_the_error_bound(spark, base, lines):
    share, error = 0.01, 0.004
    count = Counter(x[2].strip().lower() for x in lines)
    known = spark.createDataFrame([("10.0.0.2 ",), ("10.0.0.2",), ("192.0.2.1",), ("fe80::1",)], "ip string")
    got = {r["ip"]: r for r in summaries.busy_ips(summaries.traffic_summaries(base, error), known, share).collect()}
    for ip in {*count, "192.0.2.1"} - {""}:
        if abs(count[ip] / len(lines) - share) > error:
            assert (ip in got and got[ip]["is_busy"]) == (count[ip] / len(lines) > share)
    assert {ip for ip, r in got.items() if r["is_listed"]} == {"10.0.0.2", "192.0.2.1", "fe80::1"} and "" not in got
    assert all(0 <= count[ip] - r["requests"] <= error * len(lines) for ip, r in got.items())


ADDRESSES = ["10.1.2.3", " 10.1.2.3\t", "10.1.2.03", "10.1.2.256", "10.1.2", "255.255.255.255", "::", "::1", "1::", "fe80::1", "FE80:0::0001", "fe80:0:0:0:0:0:0:1", "::ffff:10.0.0.1",
             "1:2:3:4:5:6:10.1.2.3", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8", "1::2::3", "1:2:3:4:5:6:7:8:9", ":1", "1:", ":::", "12345::", "g::", "fe80::1%eth0", "10.0.0.1::", "", "x", "1:2:3:4:5:6:7:8::", "1:2"]


def test_longest_range_equals_a_search_of_all(spark):
    networks = ["10.1.2.0/24", "10.1.0.0/16", "10.1.2.3/32", "0.0.0.0/1", "fe80::/10", "fe80::/64", "::ffff:0:0/96", "1:2:3::/47", "::/127"]
    known = [ipaddress.ip_network(n, strict=False) for n in networks]
    expected = []
    for seq, text in enumerate(ADDRESSES):
        try:
            if "%" in text:
                raise ValueError
            address = ipaddress.ip_address(text.strip())
            best = max((n for n in known if n.version == address.version and address in n), key=lambda n: n.prefixlen, default=None)
        except ValueError:
            best = None
        expected.append((seq, text, best and (str(best.network_address) if best.version == 4 else ":".join(re.findall("....", f"{int(best.network_address):032x}"))), best and best.prefixlen))
    log = log_frame(spark, [(k, "2026-03-02 00:00:00", line(ip=ip)) for k, ip in enumerate(ADDRESSES)] * 2 + [(99, "2026-03-02 00:00:00", None)])
    table = spark.createDataFrame([(n.split("/")[0], int(n.split("/")[1])) for n in networks] + [("nonsense", 8), ("10.0.0.0", 77)], "network string, prefix_length int")
    assert sorted(map(tuple, ranges.match_ranges(log, table).collect())) == [*expected, (99, "", None, None)]
    assert ranges.match_ranges(log, table.limit(0)).filter("network is not null").isEmpty()
