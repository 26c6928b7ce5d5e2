"""Streams in arrival order: the same rows however the feed is cut, also after a restart."""

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import at
from sensorflow.operators import readings
from sensorflow.sources.tables import read_table
from sensorflow.streaming import keyed

PATTERNS = (
    keyed.Pattern("down and up", "sensor_type", (keyed.Step(above=20), keyed.Step(share_of_last=0.6), keyed.Step(above=20, below=60)), 1800),
    keyed.Pattern("halved", "device_id", (keyed.Step(), keyed.Step(share_of_last=0.5)), 7200),
)


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "sensor_feed").persist()


@pytest.fixture(scope="module")
def positive(feed):
    return readings.positive_readings(feed).persist()


def land(feed, folder, parts, of, lagging="humidity_stream"):
    """The given slices of the week as one file each; one stream lands a slice later than the others."""
    seconds = F.unix_timestamp("arrival_ts") - F.unix_timestamp(F.lit("2026-03-02 00:00:00"))
    slot = F.least(F.floor(seconds / (7 * 86400 / (of - 1))), F.lit(of - 2)) + (F.col("stream") == lagging).cast("int")
    for p in parts:
        feed.filter(slot == p).coalesce(1).write.mode("append").parquet(folder)
        feed.limit(20).filter(slot < p).coalesce(1).write.mode("append").parquet(folder)  # delivered again


def same(got, want):
    """Equal rows; floating-point values may differ in the last digits."""
    def plain(df):
        return sorted(tuple(f"{x:.9g}" if isinstance(x, float) else x for x in r) for r in df.collect())

    assert got.columns == want.columns and plain(got) == plain(want)


def ordered(positive):
    return [r.asDict() for r in positive.orderBy("arrival_ts", "stream", "shard", "seq").collect()]


def search(rows, pattern):
    """Every start, every step: the first later row that meets it."""
    groups = {}
    for r in rows:
        if r[pattern.key] is not None:
            groups.setdefault(r[pattern.key], []).append(r)
    for key, group in groups.items():
        for i, first in enumerate(group):
            if not pattern.steps[0].meets(first["sensor_type"], first["value"]):
                continue
            match, j = [first], i + 1
            for step in pattern.steps[1:]:
                limit = np.inf if step.share_of_last is None else step.share_of_last * match[-1]["value"]
                while j < len(group) and not (step.meets(group[j]["sensor_type"], group[j]["value"]) and group[j]["value"] <= limit):
                    j += 1
                if j == len(group):
                    break
                match.append(group[j])
                j += 1
            if len(match) == len(pattern.steps) and match[-1]["arrival_ts"] - first["arrival_ts"] <= dt.timedelta(seconds=pattern.within_s):
                yield (key, *[(m["stream"], m["shard"], m["seq"]) for m in match])


def test_a_busy_device_is_read_in_parts(spark):
    size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    rows = spark.range(3 * size).select(F.lit("s").alias("stream"), F.lit("0").alias("shard"), F.col("id").cast("string").alias("seq"), F.lit("busy").alias("device_id"), F.timestamp_seconds("id").alias("arrival_ts"))

    def advance(key, part, state):
        last = part["arrival_ts"].iloc[-1].timestamp()
        return part.tail(1).assign(many=len(part), later=part["arrival_ts"].iloc[0].timestamp() > (state or -1)), last

    job = keyed.Keyed(rows, ["device_id"], advance)
    before = spark.createDataFrame([("busy", "-1"), ("quiet", "5")], f"device_id string, {keyed.STATE} string")
    got = keyed.advance_all(rows, before, job, T.StructType.fromDDL("many long, later boolean")).collect()
    parts = [r for r in got if r[keyed.STATE] is None]
    assert sum(r.many for r in parts) == 3 * size and max(r.many for r in parts) <= size and all(r.later for r in parts)
    assert {r._device_id: float(r[keyed.STATE]) for r in got if r[keyed.STATE]} == {"busy": 3 * size - 1, "quiet": 5}
