"""Grouping and window aggregations over readings.

Windows are Spark's epoch-aligned, half-open ``window`` buckets, so one operator
serves tumbling and sliding windows on any clock column (arrival time, the
payload's event time, or processing time). Averages and counts are computed in
one aggregation: partial aggregates are combined map-side, so only one row per
group and input partition crosses the shuffle, and a hot sensor type costs no
more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_aggs() -> list:
    return [
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.count(F.col("value")).alias("event_count"),
    ]


def group_by_sensor_type(readings: DataFrame) -> DataFrame:
    """Count and mean of readings per exact payload sensor type (nulls form no group)."""
    return (
        readings.filter(F.col("sensor_type").isNotNull())
        .groupBy("sensor_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.avg(F.col("value").cast("double")).alias("avg_value"),
        )
    )


def window_summary(
    readings: DataFrame,
    clock: str = "arrival_ts",
    size: str = "1 minute",
    slide: str | None = None,
    keys: Sequence[str] = ("sensor_type",),
) -> DataFrame:
    """Mean and count of ``value`` per key and window of ``clock``.

    Rows with a null key or a null clock are left out. Only windows holding at
    least one row appear; gaps are never filled.
    """
    df = readings
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    df = df.filter(F.col(clock).isNotNull())
    win = F.window(clock, size, slide) if slide else F.window(clock, size)
    return (
        df.groupBy(*keys, win.alias("w"))
        .agg(*_value_aggs())
        .select(
            *keys,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "avg_value",
            "event_count",
        )
    )


def minute_summary(readings: DataFrame, clock: str = "arrival_ts") -> DataFrame:
    """The job's summary: average and count per sensor type and one-minute window."""
    return window_summary(readings, clock=clock, size="1 minute").select(
        "sensor_type", "window_start", "avg_value", "event_count"
    )


def window_avg(readings: DataFrame, size: str = "1 hour", clock: str = "arrival_ts") -> DataFrame:
    """Unweighted mean of values per sensor type and window."""
    return window_summary(readings, clock=clock, size=size).select(
        "sensor_type", "window_start", "window_end", "avg_value"
    )


def window_count(readings: DataFrame, size: str = "1 hour", clock: str = "arrival_ts") -> DataFrame:
    """Number of readings per sensor type and window."""
    return window_summary(readings, clock=clock, size=size).select(
        "sensor_type", "window_start", "window_end", "event_count"
    )


def session_summary(
    readings: DataFrame, key: str = "device_id", clock: str = "event_ts", gap: str = "30 minutes"
) -> DataFrame:
    """Bursts of activity per key: sessions that close after ``gap`` without a row.

    A row joins the open session when it is at most ``gap`` after the previous
    row. ``session_end`` is the last row's time plus the gap. Sessions are merged
    within each input partition before the shuffle, so a busy key moves session
    fragments rather than rows.
    """
    df = readings.filter(F.col(key).isNotNull() & F.col(clock).isNotNull())
    return (
        df.groupBy(key, F.session_window(clock, gap).alias("s"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.avg(F.col("value").cast("double")).alias("avg_value"),
        )
        .select(
            key,
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "event_count",
            "avg_value",
        )
    )


def summary_stats(readings: DataFrame, keys: Sequence[str] = ("device_id",)) -> DataFrame:
    """Count, sum, mean, minimum and maximum of values per key."""
    df = readings
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    v = F.col("value").cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(v).alias("sum_value"),
        F.avg(v).alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
