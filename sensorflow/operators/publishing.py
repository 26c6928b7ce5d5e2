"""Publishing raw device measurements as readings on their destination streams.

A measurement ``(device_id, measured_at, raw_value)`` becomes a reading with the
registry's sensor type and unit, an ISO-8601 UTC time text and a value rounded
to two decimals, routed to the stream the registry names for the device and
keyed by device id, so each device's readings stay in order on one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.timefmt import iso_utc_text
from sensorflow.schemas import UNIT_OF_TYPE


def unit_of(sensor_type: Column) -> Column:
    """Celsius for temperature, Percent for humidity, kWh for energy, else null."""
    expr = None
    for kind, unit in UNIT_OF_TYPE.items():
        expr = F.when(sensor_type == kind, F.lit(unit)) if expr is None else expr.when(sensor_type == kind, F.lit(unit))
    return expr


def round2(value: Column) -> Column:
    """Round half to even at two decimals; null stays null, NaN stays NaN."""
    return F.when(F.isnan(value), value).otherwise(F.bround(value, 2))


def normalize_readings(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings shaped from measurements; unknown devices get null type and unit."""
    reg = devices.select("device_id", "sensor_type")
    df = measurements.join(reg, "device_id", "left")
    return df.select(
        "device_id",
        F.col("measured_at").alias("event_ts"),
        iso_utc_text(F.col("measured_at")).alias("timestamp"),
        "sensor_type",
        round2(F.col("raw_value")).alias("value"),
        unit_of(F.col("sensor_type")).alias("unit"),
    )


def route_by_device(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Measurements of registered devices with the registry's type and stream."""
    reg = devices.select("device_id", "sensor_type", "stream")
    return measurements.join(reg, "device_id").select(
        "device_id", "measured_at", "raw_value", "sensor_type", "stream"
    )


def publish_measurements(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered, non-missing measurements as keyed JSON readings for their stream."""
    reg = devices.select("device_id", "sensor_type", "stream", "unit")
    df = measurements.filter(F.col("raw_value").isNotNull() & ~F.isnan("raw_value")).join(reg, "device_id")
    ts_text = iso_utc_text(F.col("measured_at"))
    value = round2(F.col("raw_value"))
    payload = F.to_json(
        F.struct(
            F.col("device_id").alias("device_id"),
            ts_text.alias("timestamp"),
            F.col("sensor_type").alias("sensor_type"),
            value.alias("value"),
            F.col("unit").alias("unit"),
        ),
        {"ignoreNullFields": "false"},
    )
    return df.select(
        "stream",
        F.col("device_id").alias("partition_key"),
        "device_id",
        F.col("measured_at").alias("event_ts"),
        "sensor_type",
        value.alias("value"),
        "unit",
        payload.alias("payload"),
    )
