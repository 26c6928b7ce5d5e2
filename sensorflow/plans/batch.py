"""Named batch jobs over a folder of landed tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; nothing is
collected. ``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import analytics, cdc, joins, quality, readings, windows
from sensorflow.schemas import SENSOR_STREAMS
from sensorflow.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_feed")


def positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.positive_readings(feed(spark, data_dir))


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.decode_readings(feed(spark, data_dir))


# --- records -----------------------------------------------------------------


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings, one per distinct record whose payload decodes strictly."""
    return decoded(spark, data_dir)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload fails strict decoding, with the reason."""
    return readings.quarantine_records(feed(spark, data_dir))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings with a strictly positive, non-NaN value."""
    return positive(spark, data_dir)


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the three streams decoded separately, then merged."""
    return readings.union_streams(readings.decode_each_stream(feed(spark, data_dir), SENSOR_STREAMS))


def project_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive readings as log rows with a stable 64-bit id."""
    return readings.project_log_rows(positive(spark, data_dir))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings re-encoded as JSON payloads keyed by device id."""
    return readings.encode_readings(decoded(spark, data_dir))


# --- summaries ---------------------------------------------------------------


SUMMARY_COLUMNS = ("arrival_ts", "sensor_type", "value")


def summary_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive readings narrowed to what the type summaries use."""
    return readings.positive_readings(feed(spark, data_dir), columns=SUMMARY_COLUMNS)


def minute_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and count of positive readings per sensor type and arrival minute."""
    return windows.minute_summary(summary_input(spark, data_dir))


def group_by_sensor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of positive readings per payload sensor type."""
    return windows.group_by_sensor_type(summary_input(spark, data_dir))


def window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of positive readings per sensor type and arrival hour."""
    return windows.window_avg(summary_input(spark, data_dir), size="1 hour")


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of positive readings per sensor type and arrival hour."""
    return windows.window_count(summary_input(spark, data_dir), size="1 hour")


def window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour event-time windows sliding every 15 minutes, per sensor type."""
    df = joins.with_event_ts(positive(spark, data_dir))
    return windows.window_summary(df, clock="event_ts", size="1 hour", slide="15 minutes")


def window_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions per device that close after 30 quiet minutes."""
    df = joins.with_event_ts(positive(spark, data_dir))
    return windows.session_summary(df, key="device_id", clock="event_ts", gap="30 minutes")


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, min and max of positive readings per device."""
    return windows.summary_stats(positive(spark, data_dir))


def latest_value_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest positive reading per device (greatest arrival, then record key)."""
    from sensorflow.operators.latest import latest_per_key

    return latest_per_key(positive(spark, data_dir))


def all_sources_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor type and minute, over stream readings and bus readings together."""
    from sensorflow.sources.bus import topic_readings

    streams = positive(spark, data_dir).select(
        "sensor_type", F.col("arrival_ts").alias("clock"), "value", F.lit(0).alias("_topic")
    )
    topics = topic_readings(read_table(spark, data_dir, "topic_records")).select(
        "sensor_type", F.col("record_ts").alias("clock"), "value", F.lit(1).alias("_topic")
    )
    both = streams.unionByName(topics).filter(F.col("sensor_type").isNotNull())
    return (
        both.groupBy("sensor_type", F.window("clock", "1 minute").alias("w"))
        .agg(
            F.avg(F.col("value").cast("double")).alias("avg_value"),
            F.count(F.lit(1)).alias("event_count"),
            F.sum("_topic").cast("long").alias("from_topics"),
        )
        .select("sensor_type", F.col("w.start").alias("window_start"), "avg_value", "event_count", "from_topics")
    )


# --- analytics ---------------------------------------------------------------


def top_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_devices_daily(positive(spark, data_dir))


def hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_percentiles(summary_input(spark, data_dir))


def approx_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_quantiles_hourly(positive(spark, data_dir))


def approx_distinct_devices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_devices_hourly(positive(spark, data_dir))


def device_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.device_zscore_anomalies(positive(spark, data_dir))


def stream_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stream_key_skew(feed(spark, data_dir))


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.shard_throughput(feed(spark, data_dir))


def heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_hitter_devices(feed(spark, data_dir))


def reservoir_sample_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reservoir_sample_per_device(positive(spark, data_dir))


def device_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.device_hourly_trend(positive(spark, data_dir))


# --- enrichment and site rollups ----------------------------------------------


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.enrich_with_registry(
        positive(spark, data_dir),
        read_table(spark, data_dir, "devices"),
        read_table(spark, data_dir, "sites"),
    )


def join_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_stream_table(
        positive(spark, data_dir),
        read_table(spark, data_dir, "devices"),
        read_table(spark, data_dir, "sites"),
    )


def hourly_site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean, min, max, count and distinct devices per site and sensor type."""
    df = _enriched(spark, data_dir).filter(F.col("site_id").isNotNull() & F.col("sensor_type").isNotNull())
    return df.groupBy("site_id", "sensor_type", F.date_trunc("hour", "arrival_ts").alias("hour_start")).agg(
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("device_id").alias("devices"),
    )


def daily_energy_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy summed per site and local calendar day of the site's time zone."""
    df = _enriched(spark, data_dir).filter(
        (F.col("sensor_type") == "energy") & F.col("site_id").isNotNull() & F.col("tz").isNotNull()
    )
    local_date = F.to_date(F.from_utc_timestamp(F.col("arrival_ts"), F.col("tz")))
    return df.groupBy("site_id", local_date.alias("local_date")).agg(
        F.sum(F.col("value").cast("double")).alias("kwh"),
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("device_id").alias("devices"),
    )


def type_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per sensor type and hour of the day in the site's local time."""
    df = _enriched(spark, data_dir).filter(
        F.col("sensor_type").isNotNull() & F.col("tz").isNotNull() & analytics.finite()
    )
    local_hour = F.hour(F.from_utc_timestamp(F.col("arrival_ts"), F.col("tz")))
    return df.groupBy("sensor_type", local_hour.alias("local_hour")).agg(
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("site_id").alias("sites"),
    )


def join_stream_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_stream_stream(positive(spark, data_dir), read_table(spark, data_dir, "devices"))


# --- feed health and quality --------------------------------------------------


def decode_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.decode_error_profile(feed(spark, data_dir))


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivery_dedup(feed(spark, data_dir))


def producer_resend_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.producer_resend_detect(feed(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(decoded(spark, data_dir))


def device_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices' clocks against arrival time, over the plain and the resharded feed."""
    both = feed(spark, data_dir).unionByName(read_table(spark, data_dir, "resharded_feed"))
    return quality.clock_drift(readings.decode_readings(both))


def wrong_stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.wrong_stream_readings(decoded(spark, data_dir))


def registry_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.registry_mismatch(decoded(spark, data_dir), read_table(spark, data_dir, "devices"))


def unknown_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_device_readings(decoded(spark, data_dir), read_table(spark, data_dir, "devices"))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feed(spark, data_dir)
    return quality.silent_devices(
        readings.positive_readings(f), read_table(spark, data_dir, "devices"), quality.latest_arrival(f)
    )


def measurement_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measurement_quality(
        read_table(spark, data_dir, "measurements"), read_table(spark, data_dir, "devices")
    )


def backlog_after_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.backlog_after_checkpoint(feed(spark, data_dir), read_table(spark, data_dir, "feed_offsets"))


# --- registry change data -----------------------------------------------------


def registry_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.apply_changes(read_table(spark, data_dir, "registry_changes"))


def registry_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.scd2_history(read_table(spark, data_dir, "registry_changes"))


def registry_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.change_audit(read_table(spark, data_dir, "registry_changes"))


def site_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    current = cdc.apply_changes(read_table(spark, data_dir, "registry_changes"))
    return cdc.site_device_counts(current, read_table(spark, data_dir, "sites"))


def readings_asof_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    history = cdc.scd2_history(read_table(spark, data_dir, "registry_changes"))
    return joins.readings_asof_registry(positive(spark, data_dir), history)


# --- ordered per-device scans -------------------------------------------------


def stateful_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorflow.operators.stateful import running_stats

    return running_stats(positive(spark, data_dir))


def ewma_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorflow.operators.stateful import ewma

    return ewma(positive(spark, data_dir), alpha=0.2)


def cep_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorflow.operators.stateful import rising_sequences

    return rising_sequences(positive(spark, data_dir), within="10 minutes")


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorflow.operators.stateful import reading_gaps as gaps

    return gaps(decoded(spark, data_dir), min_gap_s=600.0)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorflow.operators.stateful import stuck_runs

    return stuck_runs(decoded(spark, data_dir), min_length=10)


# --- message bus --------------------------------------------------------------


def source_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorflow.sources.bus import to_envelope

    return to_envelope(read_table(spark, data_dir, "topic_records"))


def topic_compacted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorflow.sources.bus import compacted_view

    return compacted_view(read_table(spark, data_dir, "topic_records"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorflow.sources.bus import partition_health

    return partition_health(read_table(spark, data_dir, "topic_records"))
