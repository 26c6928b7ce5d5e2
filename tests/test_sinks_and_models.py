"""Outbound sinks and unsupervised models on small built inputs."""

import datetime as dt
import json
import random

import helpers
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sensorflow.operators.models import anomaly_scores, cluster_devices
from sensorflow.session import new_run_dir
from sensorflow.sinks.outbound import bulk_actions, delivery_batches
from sensorflow.sinks.streams import land_records, publish, read_landed

T0 = dt.datetime(2024, 1, 1)


def test_delivery_batches_respect_limits_and_keep_every_record(spark):
    payloads = [("x" * random.Random(i).randint(1, 300)).encode() for i in range(2000)]
    df = spark.createDataFrame([(p,) for p in payloads], "payload binary").repartition(3)
    out = delivery_batches(df, max_records=50, max_bytes=4000).collect()
    assert len({r.batch_id for r in out}) == len(out)
    lines = []
    for r in out:
        assert 0 < r.record_count <= 50 and r.byte_count <= 4000 and r.byte_count == len(r.body)
        parts = bytes(r.body).split(b"\n")
        assert parts[-1] == b""
        lines += parts[:-1]
        assert len(parts) - 1 == r.record_count
    assert sorted(lines) == sorted(payloads)


def test_bulk_actions_have_stable_ids_and_readable_docs(spark):
    rows = [("temp_stream", "s1", "0001", T0, "d1", "2024-01-01T00:00:00+00:00", "temperature", 21.5, None)]
    df = spark.createDataFrame(rows, "stream string, shard string, seq string, arrival_ts timestamp, device_id string, timestamp string, sensor_type string, value float, unit string")
    a = bulk_actions(df).collect()[0]
    assert a["index"] == "sensor-readings-2024.01.01" and a["doc_id"] == "temp_stream/s1/0001"
    doc = json.loads(a.doc)
    assert doc["value"] == 21.5 and doc["unit"] is None and doc["arrival_ts"].startswith("2024-01-01T00:00:00.000000")


@pytest.mark.parametrize("through_client", [True, False])
def test_keyed_publish_keeps_each_device_in_one_shard_in_order(spark, through_client):
    rnd = random.Random(4)
    rows = [("temp_stream", f"dev{rnd.randint(0, 9)}", T0 + dt.timedelta(seconds=rnd.randint(0, 10_000)), f"p{i}") for i in range(1200)]
    rows += rows[:40]  # records sent twice have two positions
    df = spark.createDataFrame(rows, "stream string, partition_key string, event_ts timestamp, payload string")
    root = new_run_dir(spark, "publish_test")
    if through_client:
        cloudpickle.register_pickle_by_value(helpers)  # workers cannot import the tests
        status = publish(df, lambda: helpers.DirectoryStreamClient(root), shards=3)
        assert status.filter(~F.col("ok")).count() == 0
    else:
        land_records(df, root, shards=3)
    back = read_landed(spark, root).collect()
    assert sorted((r.stream, r.partition_key, bytes(r.payload).decode()) for r in back) == sorted((s, k, p) for s, k, _, p in rows)
    assert len({(r.stream, r.shard, r.seq) for r in back}) == len(rows)
    shards = {}
    for r in back:
        shards.setdefault(r.partition_key, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    ts = {p: t for _, _, t, p in rows}
    for key in shards:
        mine = sorted((r for r in back if r.partition_key == key), key=lambda r: r.seq)
        times = [ts[bytes(r.payload).decode()] for r in mine]
        assert times == sorted(times)


def test_anomaly_model_finds_held_out_outliers(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(4000):
        kind = "temperature" if i % 2 else "humidity"
        base = 21.0 if kind == "temperature" else 45.0
        v = base + rnd.gauss(0, 1.0)
        rows.append(("s", "0", f"{i:06d}", "d", kind, v))
    outliers = {f"{i:06d}" for i in range(0, 4000, 97)}
    rows = [(a, b, c, d, k, (v + 25.0 if c in outliers else v)) for a, b, c, d, k, v in rows]
    df = spark.createDataFrame(rows, "stream string, shard string, seq string, device_id string, sensor_type string, value float")
    flagged = {r.seq for r in anomaly_scores(df).filter("is_anomaly").collect()}
    recall = len(flagged & outliers) / len(outliers)
    precision = len(flagged & outliers) / max(1, len(flagged))
    assert recall == 1.0 and precision > 0.8


def test_anomaly_model_scores_types_of_one_reading(spark):
    rows = [("s", "0", f"{i:06d}", "d", f"type{i}", float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "stream string, shard string, seq string, device_id string, sensor_type string, value float")
    got = anomaly_scores(df).collect()
    assert {(r.sensor_type, r.median, r.score) for r in got} == {(f"type{i}", float(i), 0.0) for i in range(50)} and len(got) == 50


def test_clusters_separate_day_and_night_profiles(spark):
    rows = []
    for d in range(12):
        for h in range(24):
            for day in range(3):
                v = 10.0 + (5.0 if (6 <= h < 18) == (d < 6) else 0.0)
                rows.append(("s", "0", f"{d}-{h}-{day}", f"dev{d}", T0 + dt.timedelta(days=day, hours=h), v))
    df = spark.createDataFrame(rows, "stream string, shard string, seq string, device_id string, arrival_ts timestamp, value float")
    devices = spark.createDataFrame([(f"dev{d}", "temperature") for d in range(12)], "device_id string, sensor_type string")
    seen = spark.sparkContext.accumulator(0)
    counted = spark.createDataFrame(df.rdd.map(lambda r: (seen.add(1), r)[1]), df.schema)
    got = {r.device_id: r.cluster for r in cluster_devices(counted, devices, k=2).collect()}
    assert seen.value == len(rows)  # the readings are read once, however often k-means needs the profiles
    assert len({got[f"dev{d}"] for d in range(6)}) == 1
    assert len({got[f"dev{d}"] for d in range(6, 12)}) == 1
    assert got["dev0"] != got["dev11"]
