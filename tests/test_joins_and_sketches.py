"""Nearest-in-time pairing, top-k, sketches and samples against exact answers."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import analytics
from sensorflow.operators.ranking import top_k_per_group

T0 = dt.datetime(2024, 1, 1)


def test_salted_top_k_is_exact(spark):
    rnd = random.Random(1)
    rows = [("g" + str(i % 3), f"d{i}", rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, d string, n long")
    got = {(r.g, r.rank, r.d) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("d")], 5, "d", salt=8).collect()}
    exp = set()
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        exp |= {(g, i + 1, r[1]) for i, r in enumerate(best)}
    assert got == exp


def _readings(spark, n=3000, seed=2):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        dev = "hot" if i % 3 == 0 else f"d{rnd.randint(0, 120)}"
        rows.append(("temp_stream", "s1", f"{i:08d}", dev, "temperature", T0 + dt.timedelta(seconds=i), float(rnd.randint(1, 500)) / 10))
    return spark.createDataFrame(rows, "stream string, shard string, seq string, device_id string, sensor_type string, arrival_ts timestamp, value float"), rows


def test_approx_distinct_within_bound(spark):
    df, rows = _readings(spark)
    for r in analytics.approx_distinct_devices_hourly(df).collect():
        exact = len({x[3] for x in rows if x[4] == r.sensor_type and x[5].replace(minute=0, second=0) == r.hour_start})
        assert abs(r.approx_devices - exact) <= (0 if exact < 10 else 0.05 * exact)


def test_approx_quantiles_rank_error(spark):
    df, rows = _readings(spark)
    for r in analytics.approx_quantiles_hourly(df).collect():
        vals = sorted(x[6] for x in rows if x[5].replace(minute=0, second=0) == r.hour_start)
        n = len(vals)
        for p, got in ((0.5, r.p50), (0.95, r.p95)):
            k = math.ceil(p * n)
            lo = vals[max(1, math.floor(k - 0.01 * n)) - 1]
            hi = vals[min(n, math.ceil(k + 0.01 * n)) - 1]
            assert lo <= got <= hi


def test_reservoir_sample_sizes_and_repeatability(spark):
    df, rows = _readings(spark)
    a = analytics.reservoir_sample_per_device(df, k=100, seed=7)
    counts = {r.device_id: r["count"] for r in a.groupBy("device_id").count().collect()}
    for dev in {x[3] for x in rows}:
        assert counts[dev] == min(100, sum(1 for x in rows if x[3] == dev))
    b = analytics.reservoir_sample_per_device(df.repartition(5), k=100, seed=7)
    assert sorted(r.seq for r in a.collect()) == sorted(r.seq for r in b.collect())


def test_heavy_hitters(spark):
    df, rows = _readings(spark)
    feed = df.withColumnRenamed("device_id", "partition_key")
    got = {r.partition_key for r in analytics.heavy_hitter_devices(feed).collect()}
    n = len(rows)
    for dev in {x[3] for x in rows}:
        c = sum(1 for x in rows if x[3] == dev)
        if c >= 0.01 * n:
            assert dev in got
        if c < 0.005 * n:
            assert dev not in got
