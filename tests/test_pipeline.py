"""The job's summary on a hand-made case: window edges, filter, last window wins."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import at, reading_rows
from sensorflow.operators import readings, windows
from sensorflow.operators.latest import newest_wins
from sensorflow.session import new_run_dir
from sensorflow.sinks import tables as tb
from sensorflow.streaming import jobs

GOLDEN = [
    ("t1", "temperature", 20, at(0, 0)),
    ("h1", "humidity", 40, at(0, 10)),
    ("e1", "energy", 1.5, at(0, 15)),
    ("h1", "humidity", 0, at(0, 20)),
    ("e1", "energy", -2, at(0, 30)),
    ("h1", "humidity", 50, at(0, 40)),
    ("t1", "temperature", 22, at(0, 59.999999)),
    ("t1", "temperature", 25, at(1, 0)),
    ("e1", "energy", 0, at(1, 5)),
    ("h1", "humidity", 60, at(2, 30)),
]
EXPECTED = {
    ("energy", at(0)): (1.5, 1),
    ("humidity", at(0)): (45.0, 2),
    ("humidity", at(2)): (60.0, 1),
    ("temperature", at(0)): (21.0, 2),
    ("temperature", at(1)): (25.0, 1),
}


def test_minute_summary_golden(spark):
    feed = reading_rows(spark, GOLDEN)
    pos = readings.positive_readings(feed)
    assert pos.count() == 7
    got = {(r.sensor_type, r.window_start): (r.avg_value, r.event_count) for r in windows.minute_summary(pos).collect()}
    assert got == EXPECTED


def test_streaming_windows_equal_batch_and_close_when_idle(spark, tmp_path):
    root = new_run_dir(spark, "golden_stream")
    src = str(tmp_path / "feed")
    feed = reading_rows(spark, GOLDEN)
    # Land the case as three files so the stream reads it in several micro-batches.
    parts = [feed.filter(F.col("arrival_ts") < at(0, 30)), feed.filter((F.col("arrival_ts") >= at(0, 30)) & (F.col("arrival_ts") < at(1, 0))),
             feed.filter(F.col("arrival_ts") >= at(1, 0))]
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", "1").parquet(src)
    jobs.prepare_tables(spark, root)
    jobs.run_minutes(spark, stream, root)
    got = {(r.sensor_type, r.window_start): (r.avg_value, r.event_count) for r in jobs.read_windows(spark, root).collect()}
    assert got == EXPECTED
    latest = {r.sensor_type: (r.window_start, r.avg_value, r.event_count) for r in tb.latest_summary(spark, root).collect()}
    assert latest == {"energy": (at(0), 1.5, 1), "humidity": (at(2), 60.0, 1), "temperature": (at(1), 25.0, 1)}


def test_older_window_never_replaces_newer(spark):
    root = new_run_dir(spark, "older_window")
    tb.ensure_tables(spark, root, (tb.LATEST_AVG, tb.LATEST_COUNT))
    schema = "sensor_type string, avg_value double, event_count long, window_start timestamp"
    newer = spark.createDataFrame([("energy", 2.0, 5, at(2))], schema)
    older = spark.createDataFrame([("energy", 1.0, 9, at(1))], schema)
    tb.upsert_latest(newer, root, 1)
    tb.upsert_latest(older, root, 2)
    row = tb.latest_summary(spark, root).collect()[0]
    assert (row.window_start, row.avg_value, row.event_count) == (at(2), 2.0, 5)


def test_replayed_batch_writes_nothing_twice(spark):
    root = new_run_dir(spark, "replay")
    path = tb.table_dir(root, tb.LOG)
    tb.create_if_absent(spark, path, tb.LOG_SCHEMA)
    rows = readings.project_log_rows(readings.positive_readings(reading_rows(spark, GOLDEN)))
    tb.write_batch(rows, path, 0)
    tb.write_batch(rows, path, 0)
    assert tb.read_rows(spark, path, tb.LOG_SCHEMA).count() == 7
    assert not tb.create_if_absent(spark, path, tb.LOG_SCHEMA)
    assert tb.read_rows(spark, path, tb.LOG_SCHEMA).count() == 7


def test_newest_wins_equal_window_prefers_incoming(spark):
    schema = "sensor_type string, window_start timestamp, avg_value double"
    old = spark.createDataFrame([("energy", at(1), 1.0), ("pressure", at(0), 9.0)], schema)
    new = spark.createDataFrame([("energy", at(1), 3.0)], schema)
    got = {r.sensor_type: r.avg_value for r in newest_wins(old, new, "sensor_type", "window_start", ["avg_value"]).collect()}
    assert got == {"energy": 3.0, "pressure": 9.0}


def test_temperature_key_fits(spark):
    assert len("temperature") == 11
    root = new_run_dir(spark, "keys")
    tb.ensure_tables(spark, root, (tb.LATEST_AVG,))
    tb.write_batch(spark.createDataFrame([("temperature", 1.0, dt.datetime(2024, 1, 1))], tb.LATEST_AVG_SCHEMA),
                   tb.table_dir(root, tb.LATEST_AVG), 1)
    assert tb.latest_view(spark, tb.table_dir(root, tb.LATEST_AVG), tb.LATEST_AVG_SCHEMA).first().sensor_type == "temperature"


def test_batches_hold_only_what_their_tables_store(spark, tmp_path, monkeypatch):
    """Payloads are kept for the quarantine alone."""
    root, src, held, unseen = new_run_dir(spark, "narrow"), str(tmp_path / "feed"), {}, tb.unseen

    def spy(batch, ledger, *more):
        held[ledger.rsplit("_", 1)[1]] = batch.filter("payload is not null").count() if "payload" in batch.columns else 0
        return unseen(batch, ledger, *more)

    monkeypatch.setattr(tb, "unseen", spy)
    feed = reading_rows(spark, GOLDEN)
    broken = feed.limit(1).withColumn("seq", F.lit("broken")).withColumn("payload", F.lit("{").cast("binary"))  # made up
    feed.unionByName(broken).coalesce(1).write.parquet(src)
    jobs.run_fanout(spark, spark.readStream.schema(feed.schema).parquet(src), root)
    assert held == {"log": 1, "minutes": 0}
    assert [bytes(r.payload) for r in jobs.read_quarantine(spark, root).collect()] == [b"{"]
