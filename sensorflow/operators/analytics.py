"""Analytics over readings: rollups, percentiles, anomalies, skew and sketches.

Every operator is a grouped aggregation or a join against one, so Spark combines
partial results map-side and shuffles one row per group and input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.ranking import top_k_per_group
from sensorflow.operators.readings import distinct_records

INF = float("inf")


def hour_start(ts: str = "arrival_ts"):
    return F.date_trunc("hour", F.col(ts))


def minute_start(ts: str = "arrival_ts"):
    return F.date_trunc("minute", F.col(ts))


def finite(col: str = "value"):
    c = F.col(col)
    return (c != F.lit(INF)) & (c != F.lit(-INF)) & ~F.isnan(c)


def top_devices_daily(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k devices with most readings per UTC day; ties by device id."""
    counts = (
        readings.filter(F.col("device_id").isNotNull())
        .groupBy(F.to_date("arrival_ts").alias("day"), "device_id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    ranked = top_k_per_group(
        counts,
        ["day"],
        [F.col("readings").desc(), F.col("device_id").asc()],
        k,
        salt_col="device_id",
    )
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "device_id", "readings")


def hourly_percentiles(readings: DataFrame) -> DataFrame:
    """Exact median and 95th percentile per sensor type and arrival hour.

    The p-quantile is the value at 1-based position ceil(p*n) of the sorted
    values, which is ``percentile_disc``. Its buffer holds one count per
    distinct value, merged map-side.
    """
    df = readings.filter(F.col("sensor_type").isNotNull() & finite())
    return (
        df.groupBy("sensor_type", hour_start().alias("hour_start"))
        .agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").alias("p50"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY value)").alias("p95"),
            F.count(F.lit(1)).alias("event_count"),
        )
        .select(
            "sensor_type",
            "hour_start",
            F.col("p50").cast("float").alias("p50"),
            F.col("p95").cast("float").alias("p95"),
            "event_count",
        )
    )


def approx_quantiles_hourly(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile; rank error at most n/accuracy."""
    df = readings.filter(F.col("sensor_type").isNotNull() & finite())
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        df.groupBy("sensor_type", hour_start().alias("hour_start"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("event_count"))
        .select(
            "sensor_type",
            "hour_start",
            F.col("q")[0].cast("float").alias("p50"),
            F.col("q")[1].cast("float").alias("p95"),
            "event_count",
        )
    )


def approx_distinct_devices_hourly(readings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per sensor type and hour."""
    df = readings.filter(F.col("sensor_type").isNotNull() & F.col("device_id").isNotNull())
    return df.groupBy("sensor_type", hour_start().alias("hour_start")).agg(
        F.approx_count_distinct("device_id", rsd).alias("approx_devices"),
        F.count(F.lit(1)).alias("event_count"),
    )


def device_zscore_anomalies(readings: DataFrame, threshold: float = 3.0, min_rows: int = 10) -> DataFrame:
    """Readings more than ``threshold`` population deviations from their device-hour mean."""
    df = readings.filter(F.col("device_id").isNotNull() & finite()).withColumn(
        "hour_start", hour_start()
    )
    stats = (
        df.groupBy("device_id", "hour_start")
        .agg(
            F.avg(F.col("value").cast("double")).alias("mean"),
            F.stddev_pop(F.col("value").cast("double")).alias("sd"),
            F.count(F.lit(1)).alias("n"),
        )
        .filter((F.col("n") >= min_rows) & (F.col("sd") > 0))
    )
    joined = df.join(stats, ["device_id", "hour_start"])
    return joined.filter(
        F.abs(F.col("value").cast("double") - F.col("mean")) > F.lit(threshold) * F.col("sd")
    ).select(
        "stream",
        "shard",
        "seq",
        "device_id",
        "hour_start",
        "value",
        "mean",
        ((F.col("value").cast("double") - F.col("mean")) / F.col("sd")).alias("zscore"),
    )


def stream_key_skew(feed: DataFrame) -> DataFrame:
    """Per stream: records, distinct keys and the heaviest key with its share."""
    records = distinct_records(feed.select("stream", "shard", "seq", "partition_key"))
    per_key = records.groupBy("stream", "partition_key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("partition_key").alias("k")))
    return (
        per_key.groupBy("stream")
        .agg(
            F.sum("n").alias("records"),
            F.count("partition_key").alias("distinct_keys"),
            top.alias("top"),
        )
        .select(
            "stream",
            "records",
            "distinct_keys",
            F.col("top.k").alias("top_key"),
            (-F.col("top.neg_n")).alias("top_records"),
            ((-F.col("top.neg_n")) / F.col("records")).cast("double").alias("top_share"),
        )
    )


def shard_throughput(feed: DataFrame) -> DataFrame:
    """Per shard: records, active minutes, and the busiest minute (earliest on ties)."""
    records = distinct_records(feed.select("stream", "shard", "seq", "arrival_ts"))
    per_minute = records.groupBy("stream", "shard", minute_start().alias("minute")).agg(
        F.count(F.lit(1)).alias("n")
    )
    peak = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("minute").alias("m")))
    return (
        per_minute.groupBy("stream", "shard")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("active_minutes"), peak.alias("p"))
        .select(
            "stream",
            "shard",
            "records",
            "active_minutes",
            F.col("p.m").alias("peak_minute"),
            (-F.col("p.neg_n")).alias("peak_records"),
        )
    )


def heavy_hitter_devices(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Partition keys holding at least ``share`` of their stream's records.

    Counts per key are combined map-side, so the shuffle carries one partial
    count per key and input partition; the counts returned are exact, which
    meets any error bound an estimate would have to meet.
    """
    records = distinct_records(feed.select("stream", "shard", "seq", "partition_key"))
    per_key = records.groupBy("stream", "partition_key").agg(F.count(F.lit(1)).alias("est_records"))
    totals = per_key.groupBy("stream").agg(F.sum("est_records").alias("_n"))
    # One row per stream: a handful of rows, safe to broadcast.
    return (
        per_key.join(F.broadcast(totals), "stream")
        .filter(F.col("est_records") >= F.lit(share) * F.col("_n"))
        .select("stream", "partition_key", "est_records")
    )


def sample_rank_key(seed: int):
    """Pseudo-random, repeatable sort key of a record, independent of partitioning."""
    return F.xxhash64(F.lit(seed), F.col("stream"), F.col("shard"), F.col("seq"))


def reservoir_sample_per_device(readings: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """A uniform sample of min(n, k) readings per device, repeatable for a seed.

    Each record gets a hash of its key and the seed; the k smallest hashes of a
    device are a uniform random subset. Salted top-k keeps a busy device from
    landing in one task.
    """
    df = readings.filter(F.col("device_id").isNotNull()).withColumn("_r", sample_rank_key(seed))
    picked = top_k_per_group(
        df,
        ["device_id"],
        [F.col("_r").asc(), F.col("stream"), F.col("shard"), F.col("seq")],
        k,
        salt_col="seq",
        rank_col="_rank",
    )
    return picked.select("stream", "shard", "seq", "device_id", "arrival_ts", "value")


def device_hourly_trend(readings: DataFrame, origin: str = "2026-01-01 00:00:00", min_hours: int = 3) -> DataFrame:
    """Least-squares line through each device's hourly means; forecast one hour on."""
    df = readings.filter(F.col("device_id").isNotNull() & finite())
    hourly = df.groupBy("device_id", hour_start().alias("h")).agg(
        F.avg(F.col("value").cast("double")).alias("y")
    )
    x = (F.unix_seconds(F.col("h")) - F.unix_seconds(F.lit(origin).cast("timestamp"))) / F.lit(3600.0)
    hourly = hourly.withColumn("x", x.cast("double"))
    fit = hourly.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max("x").alias("last_x"),
    )
    return fit.filter(F.col("hours") >= min_hours).select(
        "device_id",
        "hours",
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * (F.col("last_x") + F.lit(1.0))).alias("forecast"),
    )
