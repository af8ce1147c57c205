"""The bucketed point-in-range join against all pairs tested one by one, on made-up rows
with nulls, inverted ranges, ranges over many buckets and points on the bounds."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.operators.ranges import point_in_range_join

T0 = dt.datetime(2026, 5, 1)
HOUR_US = 3_600 * 1_000_000


def make_rows(seed=7):
    rng = random.Random(seed)
    points, ranges = [], []
    for i in range(400):
        key = rng.choice(["k1", "k2", "k3", None])
        ts = None if i % 37 == 0 else T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        points.append((i, key, ts))
    for j in range(60):
        key = rng.choice(["k1", "k2", "k3", None])
        lo = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        hi = lo + dt.timedelta(minutes=rng.randrange(-120, 60 * 30))  # some inverted
        if j % 11 == 0:
            hi = None
        ranges.append((j, key, lo, hi))
    # points exactly on both bounds of one range
    ranges.append((1000, "k1", T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=29)))
    points += [(5000, "k1", T0 + dt.timedelta(hours=5)), (5001, "k1", T0 + dt.timedelta(hours=29))]
    return points, ranges


def brute(points, ranges):
    out = []
    for pid, pk, ts in points:
        for rid, rk, lo, hi in ranges:
            if pk is not None and pk == rk and ts is not None and lo is not None and hi is not None and lo <= ts <= hi:
                out.append((pid, rid))
    return out


def test_bucketed_join_finds_every_pair_once(spark):
    points, ranges = make_rows()
    p = spark.createDataFrame(points, "pid int, k string, ts timestamp")
    r = spark.createDataFrame(ranges, "rid int, k string, lo timestamp, hi timestamp")
    want = Counter(brute(points, ranges))
    assert (1000 in {rid for _, rid in want}) and want[(5000, 1000)] == 1 and want[(5001, 1000)] == 1
    for width in (HOUR_US, 24 * HOUR_US):
        got = point_in_range_join(p, r, ["k"], "ts", F.col("lo"), F.col("hi"), width_us=width)
        assert Counter((row["pid"], row["rid"]) for row in got.collect()) == want


def test_condition_narrows_the_range_test(spark):
    points, ranges = make_rows(11)
    p = spark.createDataFrame(points, "pid int, k string, ts timestamp")
    r = spark.createDataFrame(ranges, "rid int, k string, lo timestamp, hi timestamp")
    half_open = (F.col("ts") >= F.col("lo")) & (F.col("ts") < F.col("hi"))
    got = point_in_range_join(p, r, ["k"], "ts", F.col("lo"), F.col("hi"), condition=half_open)
    want = [(pid, rid) for pid, rid in brute(points, ranges)
            if next(x for x in points if x[0] == pid)[2] < next(x for x in ranges if x[0] == rid)[3]]
    assert Counter((row["pid"], row["rid"]) for row in got.collect()) == Counter(want)
