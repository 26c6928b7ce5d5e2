"""Unsupervised models over readings: robust anomaly scores and device clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.analytics import finite
from sensorflow.session import checkpoint_root

MAD_SCALE = 1.4826  # makes the median absolute deviation estimate the standard deviation of normal data


def fit_robust_model(readings: DataFrame, key: str = "sensor_type", accuracy: int = 1000) -> DataFrame:
    """Per key, the median and median absolute deviation of all its values.

    There are no labels to hold out, so every reading counts and every key gets a
    row. Both statistics come from ``percentile_approx`` sketches, which merge map-side.
    """
    df = readings.filter(F.col(key).isNotNull() & finite())
    med = df.groupBy(key).agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    dev = df.join(F.broadcast(med), key).withColumn("_ad", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy(key).agg(F.percentile_approx("_ad", 0.5, accuracy).alias("mad"))
    return med.join(mad, key).select(key, F.col("median").cast("double"), F.col("mad").cast("double"))


def score_readings(readings: DataFrame, model: DataFrame, key: str = "sensor_type", threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each reading against its key's model; flags scores above ``threshold``.

    The model has one row per key and is broadcast.
    """
    df = readings.filter(F.col(key).isNotNull() & finite()).join(F.broadcast(model), key)
    scale = F.col("mad") * F.lit(MAD_SCALE)
    dist = F.abs(F.col("value").cast("double") - F.col("median"))
    score = F.when(scale > 0, dist / scale).when(dist > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    return df.select(
        "stream", "shard", "seq", key, "device_id", "value", "median", "mad",
        score.alias("score"), (score > F.lit(threshold)).alias("is_anomaly"),
    )


def anomaly_scores(readings: DataFrame, threshold: float = 3.5) -> DataFrame:
    return score_readings(readings, fit_robust_model(readings), threshold=threshold)


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Per device, the mean value for each UTC hour of the day, standardised per device.

    Hours without readings take the device mean (0 after standardising), so the
    profile describes the shape of a day rather than the level of the values.
    """
    df = readings.filter(F.col("device_id").isNotNull() & finite())
    per_hour = df.groupBy("device_id", F.hour("arrival_ts").alias("h")).agg(
        F.avg(F.col("value").cast("double")).alias("m")
    )
    stats = per_hour.groupBy("device_id").agg(
        F.avg("m").alias("mu"), F.stddev_pop("m").alias("sd"), F.count(F.lit(1)).alias("hours")
    )
    z = per_hour.join(stats, "device_id").withColumn(
        "z", F.when(F.col("sd") > 0, (F.col("m") - F.col("mu")) / F.col("sd")).otherwise(F.lit(0.0))
    )
    wide = z.groupBy("device_id", "hours").pivot("h", list(range(24))).agg(F.first("z"))
    return wide.fillna(0.0, subset=[str(h) for h in range(24)])


def cluster_devices(readings: DataFrame, devices: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """K-means clusters of devices by daily profile, with the registry type for context."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    checkpoint_root(readings.sparkSession)
    prof = daily_profiles(readings).checkpoint()  # k-means reads it many times, the readings are read once
    assembled = VectorAssembler(inputCols=[str(h) for h in range(24)], outputCol="features").transform(prof)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    clustered = model.transform(assembled)
    reg = devices.select("device_id", F.col("sensor_type").alias("registry_type"))
    return clustered.join(reg, "device_id", "left").select(
        "device_id", "registry_type", F.col("cluster").cast("int"), F.col("hours").cast("long")
    )
