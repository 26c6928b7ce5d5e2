"""Windows that are written once, when they close.

Both kinds take readings in arrival order (:mod:`sensorflow.streaming.arrival`). Arrival
windows need no state: a step holds whole minutes. Windows of the devices' own time stay
open until the watermark, which trails the greatest time seen so far, passes their end.
Whether a reading is late is decided against the readings that arrived before it, not
against earlier micro-batches, so the result does not depend on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.timefmt import parse_event_ts
from sensorflow.schemas import READING
from sensorflow.sinks import tables as tb
from sensorflow.sinks.carried import Carried
from sensorflow.streaming.arrival import instant

DROPPED = "dropped_late"
DROPPED_SCHEMA = T.StructType([
    *[f for f in READING.fields if f.name in ("stream", "shard", "seq", "device_id", "sensor_type", "value", "arrival_ts")],
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
])
OPEN_SCHEMA = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("newest", T.LongType()),
])


def arrival_windows(spark: SparkSession, root: str):
    """Consumer that writes one-minute arrival windows and the latest value per sensor type."""
    tb.ensure_tables(spark, root, (tb.WINDOWS, tb.LATEST_AVG, tb.LATEST_COUNT))

    def consume(rows: DataFrame, step: int, ended: bool) -> None:
        typed = rows.filter(F.col("sensor_type").isNotNull())
        found = typed.groupBy("sensor_type", F.window("arrival_ts", "1 minute").alias("w")).agg(
            F.avg(F.col("value").cast("double")).alias("avg_value"), F.count("*").alias("event_count")
        )
        closed = found.select("sensor_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_value", "event_count").persist()
        try:
            tb.write_batch(closed, tb.table_dir(root, tb.WINDOWS), step)
            tb.upsert_latest(closed.select("sensor_type", "avg_value", "event_count", "window_start"), root, step)
        finally:
            closed.unpersist()

    return consume


def with_newest_before(rows: DataFrame, carried: int) -> DataFrame:
    """Add ``newest``: the greatest ``event_ts`` among rows with a smaller ``arrival_ts``.

    ``carried`` is the greatest one of earlier steps. Rows are compared within each
    second of arrival; between seconds, one value per second is enough.
    """
    second = F.floor(F.unix_micros("arrival_ts") / 1_000_000)
    rows = rows.withColumn("second", second)
    earlier = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("second").agg(F.max("event_ts").alias("most")).select("second", F.max("most").over(earlier).alias("before_second"))
    within = Window.partitionBy("second").orderBy(F.unix_micros("arrival_ts")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("in_second", F.max("event_ts").over(within)).join(seconds, "second")
    return rows.withColumn("newest", F.greatest(instant(carried), "before_second", "in_second")).drop("second", "before_second", "in_second")


def event_windows(spark: SparkSession, root: str, delay_s: int = 7 * 3600, size: str = "1 minute"):
    """Consumer that writes windows of the payload's time and sets late readings apart.

    A reading is late if its time is more than ``delay_s`` before the greatest time among
    the readings that arrived earlier. Open windows are the only state.
    """
    tb.ensure_tables(spark, root, (tb.WINDOWS,))
    tb.create_if_absent(spark, tb.table_dir(root, DROPPED), DROPPED_SCHEMA)
    delay = delay_s * 1_000_000
    held = Carried(spark, tb.table_dir(root, "open_windows"), OPEN_SCHEMA)

    def consume(rows: DataFrame, step: int, ended: bool) -> None:
        before = held.before(step).persist()
        timed = rows.withColumn("event_ts", parse_event_ts(F.col("timestamp"))).filter("sensor_type is not null and event_ts is not null").persist()
        try:
            carried = before.agg(F.max("newest")).first()[0] or 0
            newest = max(carried, timed.agg(F.unix_micros(F.max("event_ts"))).first()[0] or 0)
            judged = with_newest_before(timed, carried).withColumn("watermark", F.timestamp_micros(F.unix_micros("newest") - delay))
            late = F.col("event_ts") < F.col("watermark")
            tb.write_batch(judged.filter(late).select(DROPPED_SCHEMA.names), tb.table_dir(root, DROPPED), step)
            counted = judged.filter(~late).groupBy("sensor_type", F.window("event_ts", size).alias("w"))
            sums = counted.agg(F.sum(F.col("value").cast("double")).alias("total"), F.count("*").alias("event_count"))
            sums = sums.select("sensor_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "event_count")
            both = before.filter("sensor_type is not null").drop("newest").unionByName(sums)
            both = both.groupBy("sensor_type", "window_start", "window_end").agg(F.sum("total").alias("total"), F.sum("event_count").alias("event_count")).persist()
            closes = F.lit(ended) | (F.col("window_end") <= instant(newest - delay))
            closed = both.filter(closes).select("sensor_type", "window_start", "window_end", (F.col("total") / F.col("event_count")).alias("avg_value"), "event_count")
            tb.write_batch(closed, tb.table_dir(root, tb.WINDOWS), step)
            mark = spark.createDataFrame([(None, None, None, None, None, newest)], OPEN_SCHEMA)
            held.write(both.filter(~closes).withColumn("newest", F.lit(newest)).unionByName(mark), step)
            both.unpersist()
        finally:
            timed.unpersist()
            before.unpersist()

    return consume


def read_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Readings that no window counts, with the watermark they missed."""
    return tb.read_rows(spark, tb.table_dir(root, DROPPED), DROPPED_SCHEMA)
