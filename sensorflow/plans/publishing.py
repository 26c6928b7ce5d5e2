"""Named jobs that shape and send readings to other systems, and model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import publishing, readings
from sensorflow.session import new_run_dir
from sensorflow.sources.tables import read_table, read_table_stream


def _meas(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "measurements"), read_table(spark, data_dir, "devices")


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements shaped into readings: UTC time text, two decimals, unit by type."""
    return publishing.normalize_readings(*_meas(spark, data_dir))


def route_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of registered devices with their registry type and stream."""
    return publishing.route_by_device(*_meas(spark, data_dir))


def publish_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, usable measurements as JSON readings keyed by device and routed."""
    return publishing.publish_measurements(*_meas(spark, data_dir))


def sink_keyed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written to their streams, keyed by device, and read back."""
    from sensorflow.sinks.streams import land_records, read_landed

    root = new_run_dir(spark, "sink_keyed_stream")
    land_records(publishing.publish_measurements(*_meas(spark, data_dir)), root)
    return read_landed(spark, root)


def sink_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus records of published readings: topic, key (device id), value (payload)."""
    from sensorflow.sinks.outbound import to_bus_records

    return to_bus_records(publishing.publish_measurements(*_meas(spark, data_dir)))


def sink_search_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk index actions for positive readings with stable document ids."""
    from sensorflow.sinks.outbound import bulk_actions

    return bulk_actions(readings.positive_readings(read_table(spark, data_dir, "sensor_feed")))


def sink_delivery_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded positive readings packed into bounded newline-delimited batches."""
    from sensorflow.sinks.outbound import delivery_batches

    encoded = readings.encode_readings(readings.positive_readings(read_table(spark, data_dir, "sensor_feed")))
    return delivery_batches(encoded, max_records=500, max_bytes=4_000_000)


def anomaly_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust per-type anomaly model fitted on all readings; every reading scored."""
    from sensorflow.operators.models import anomaly_scores

    return anomaly_scores(readings.positive_readings(read_table(spark, data_dir, "sensor_feed")))


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices clustered by the shape of their daily reading profile."""
    from sensorflow.operators.models import cluster_devices

    return cluster_devices(
        readings.positive_readings(read_table(spark, data_dir, "sensor_feed")),
        read_table(spark, data_dir, "devices"),
    )


def live_processing_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live form: one-minute wall-clock windows, emitted when they close."""
    from sensorflow.streaming.live import run_live_windows

    root = new_run_dir(spark, "live_processing_time_window")
    return run_live_windows(spark, read_table_stream(spark, data_dir, "sensor_feed"), root, size="1 minute")
