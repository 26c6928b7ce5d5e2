"""Segmented per-device scans against brute-force per-device loops.

The input has one device holding most rows, and the scans are forced to cut it
into many segments, so carries across segments are exercised.
"""

import datetime as dt
import math
import random

import pytest

from sensorflow.operators import stateful

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    out = []
    for dev, n in (("hot", 900), ("b", 40), ("c", 7), ("Hot", 3)):
        t = T0
        for i in range(n):
            t += dt.timedelta(seconds=rnd.choice([1, 30, 90, 400, 700]))
            v = rnd.choice([1.0, 2.0, 2.0, 3.0, 5.0]) if dev != "b" else float(i % 3 + 1)
            if dev == "hot" and 100 <= i < 130:
                v = 7.0  # a stuck stretch
            out.append(("temp_stream", "s1", f"{dev}-{i:06d}", dev, t if i % 50 else t - dt.timedelta(0), v))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "stream string, shard string, seq string, device_id string, arrival_ts timestamp, value float")


def ordered(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r[3], r[4], r[0], r[1], r[2])):
        by.setdefault(r[3], []).append(r)
    return by


def test_running_stats(df, rows):
    got = {r.seq: (r.running_count, r.running_mean) for r in stateful.running_stats(df, partitions=11).collect()}
    for dev, rs in ordered(rows).items():
        s = 0.0
        for i, r in enumerate(rs, 1):
            s += r[5]
            assert got[r[2]][0] == i
            assert got[r[2]][1] == pytest.approx(s / i)


def test_ewma(df, rows):
    got = {r.seq: r.ewma for r in stateful.ewma(df, alpha=0.2, partitions=11).collect()}
    for dev, rs in ordered(rows).items():
        e = None
        for r in rs:
            e = r[5] if e is None else 0.2 * r[5] + 0.8 * e
            assert got[r[2]] == pytest.approx(e, rel=1e-9)


def test_rising_sequences(df, rows):
    got = {(r.seq, r.end_ts) for r in stateful.rising_sequences(df, within="10 minutes", partitions=11).collect()}
    exp = set()
    for dev, rs in ordered(rows).items():
        for a, b, c in zip(rs, rs[1:], rs[2:]):
            if a[5] < b[5] < c[5] and c[4] - a[4] <= dt.timedelta(minutes=10):
                exp.add((a[2], c[4]))
    assert got == exp and exp


def test_reading_gaps(df, rows):
    got = {(r.device_id, r.gap_start, r.gap_end) for r in stateful.reading_gaps(df, 600.0, partitions=11).collect()}
    exp = set()
    for dev, rs in ordered(rows).items():
        times = sorted({r[4] for r in rs})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 600:
                exp.add((dev, a, b))
    assert got == exp and exp


def test_stuck_runs(df, rows):
    got = {(r.device_id, r.run_start, r.run_length) for r in stateful.stuck_runs(df, 10, partitions=11).collect()}
    exp = set()
    for dev, rs in ordered(rows).items():
        i = 0
        while i < len(rs):
            j = i
            while j + 1 < len(rs) and (rs[j + 1][5] == rs[i][5] or (math.isnan(rs[j + 1][5]) and math.isnan(rs[i][5]))):
                j += 1
            if j - i + 1 >= 10:
                exp.add((dev, rs[i][4], j - i + 1))
            i = j + 1
    assert got == exp and exp


def test_results_do_not_depend_on_partitioning(df):
    a = sorted(stateful.running_stats(df, partitions=3).collect())
    b = sorted(stateful.running_stats(df, partitions=17).collect())
    assert [(r.seq, r.running_count) for r in a] == [(r.seq, r.running_count) for r in b]
