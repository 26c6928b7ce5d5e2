"""Live windows on wall-clock processing time, emitted when they close.

Rows are stamped with the micro-batch's processing time and aggregated in
one-minute windows in append mode. A ``rate`` source feeds heartbeat rows with
the same clock, so the watermark keeps moving while the sensor streams are
quiet and every window is emitted once, on close, without waiting for more data.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.readings import decode_all, positive
from sensorflow.schemas import RECORD_KEY
from sensorflow.sinks import tables as tb
from sensorflow.streaming.jobs import checkpoint_dir


def live_windows(spark: SparkSession, feed: DataFrame, size: str = "1 minute", dedup_within: str = "1 minute") -> DataFrame:
    """Processing-time windows per sensor type with a rate-source heartbeat."""
    dec = decode_all(feed.select("stream", "shard", "seq", "arrival_ts", "payload"))
    rows = dec.filter(F.col("_reason").isNull() & positive(F.col("_value")) & F.col("_sensor_type").isNotNull())
    rows = rows.select(
        *RECORD_KEY,
        F.col("_sensor_type").alias("sensor_type"),
        F.col("_value").cast("double").alias("value"),
        F.current_timestamp().alias("proc_ts"),
    )
    beat = spark.readStream.format("rate").option("rowsPerSecond", "1").load().select(
        F.lit(None).cast("string").alias("stream"),
        F.lit(None).cast("string").alias("shard"),
        F.col("value").cast("string").alias("seq"),
        F.lit(None).cast("string").alias("sensor_type"),
        F.lit(None).cast("double").alias("value"),
        F.current_timestamp().alias("proc_ts"),
    )
    both = rows.unionByName(beat).withWatermark("proc_ts", dedup_within)
    distinct = both.dropDuplicatesWithinWatermark(list(RECORD_KEY))
    return (
        distinct.groupBy("sensor_type", F.window("proc_ts", size).alias("w"))
        .agg(F.avg("value").alias("avg_value"), F.count("value").alias("event_count"))
        .select("sensor_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "avg_value", "event_count")
    )


def run_live_windows(spark: SparkSession, feed: DataFrame, root: str, size: str = "1 minute", timeout_s: float = 300.0) -> DataFrame:
    """Run the live query until the landed input is used up and its last window is written.

    Raises ``TimeoutError`` if that takes longer than ``timeout_s``.
    """
    tb.ensure_tables(spark, root, (tb.WINDOWS,))
    path = tb.table_dir(root, tb.WINDOWS)

    def write(batch: DataFrame, batch_id: int) -> None:
        tb.write_batch(batch.filter(F.col("event_count") > 0), path, batch_id)

    q = (
        live_windows(spark, feed, size=size)
        .writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir(root, "live"))
        .queryName(f"live_windows_{uuid.uuid4().hex[:8]}")
        .trigger(processingTime="1 second")
        .start()
    )
    deadline, last_input, done = time.time() + timeout_s, None, -1
    try:
        while True:
            if q.exception() is not None:
                raise q.exception()
            for p in (p for p in q.recentProgress if p["batchId"] > done):
                done = p["batchId"]
                read = sum(s["numInputRows"] for s in p["sources"] if "rate" not in s["description"].lower())
                if read or last_input is None:
                    last_input = dt.datetime.fromisoformat(p["timestamp"])
                elif dt.datetime.fromisoformat(p["eventTime"].get("watermark", p["timestamp"])) > last_input + window_length(size):
                    return tb.read_rows(spark, path, tb.WINDOWS_SCHEMA)
            if time.time() > deadline:
                raise TimeoutError(f"live windows still open after {timeout_s} s")
            time.sleep(1.0)
    finally:
        q.stop()


def window_length(size: str) -> dt.timedelta:
    number, unit = size.split()
    return dt.timedelta(**{f"{unit.rstrip('s')}s": int(number)})
