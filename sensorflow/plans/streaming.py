"""Named streaming and table-writing jobs over a folder of landed tables.

Each function runs its streaming queries over everything available in the
input (``availableNow`` trigger), writes real tables under a fresh folder of
the session's checkpoint root, and returns what it reads back from them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators import readings
from sensorflow.operators.windows import minute_summary
from sensorflow.session import new_run_dir
from sensorflow.sinks import tables as tb
from sensorflow.sources.tables import read_table, read_table_stream
from sensorflow.streaming import arrival, closing, drill, jobs, keyed, pairs, resharding, upserts


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "sensor_feed")


def _in_order(spark: SparkSession, data_dir: str, name: str, *consumers: Callable[[SparkSession, str], arrival.Consumer]) -> str:
    """Release the whole feed in arrival order to the consumers; returns the job's folder."""
    root = new_run_dir(spark, name)
    shards = arrival.known_shards(read_table(spark, data_dir, "sensor_feed"))
    order = arrival.ArrivalOrder(spark, root, [c(spark, root) for c in consumers], shards)
    arrival.run_in_order(_feed_stream(spark, data_dir), order)
    return root


def window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute arrival windows, each written once, when all shards have passed it."""
    root = _in_order(spark, data_dir, "window_tumbling", closing.arrival_windows)
    return tb.read_rows(spark, tb.table_dir(root, tb.WINDOWS), tb.WINDOWS_SCHEMA)


def window_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows on the payload's time; readings more than 7 hours late are left out."""
    root = _in_order(spark, data_dir, "window_event_time", closing.event_windows)
    return tb.read_rows(spark, tb.table_dir(root, tb.WINDOWS), tb.WINDOWS_SCHEMA)


def late_row_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings that windows with an allowed delay of 5 minutes leave out, and why."""
    root = _in_order(spark, data_dir, "late_row_drop", partial(closing.event_windows, delay_s=300))
    return closing.read_dropped(spark, root)


def stateful_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean per device, as of each reading, from state kept per device."""
    root = _in_order(spark, data_dir, "running_stats")
    return keyed.run_with_state(keyed.running_stats(arrival.ordered_stream(spark, root)), root, "running_stats", keyed.RUNNING_STATS)


def ewma_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted moving average per device, from state kept per device."""
    root = _in_order(spark, data_dir, "moving_average")
    return keyed.run_with_state(keyed.moving_average(arrival.ordered_stream(spark, root)), root, "moving_average", keyed.MOVING_AVERAGE)


def cep_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three adjacent readings of a device that rise within ten minutes."""
    root = _in_order(spark, data_dir, "rising_readings")
    return keyed.run_with_state(keyed.rising_readings(arrival.ordered_stream(spark, root)), root, "rising_readings", keyed.RISING_READINGS)


def out_of_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for devices whose readings leave the normal range of their type, open ones included."""
    root = _in_order(spark, data_dir, "alerts")
    events = keyed.run_with_state(keyed.alert_events(arrival.ordered_stream(spark, root)), root, "alert_events", keyed.ALERTS)
    return keyed.current_alerts(events)


def registry_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current device registry, kept as a table that every batch of changes updates."""
    root = new_run_dir(spark, "registry")
    return upserts.keep_registry(read_table_stream(spark, data_dir, "registry_changes"), root)


def latest_value_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest positive reading per device, kept as a table that every batch updates."""
    root = new_run_dir(spark, "latest_readings")
    return upserts.keep_latest_readings(_feed_stream(spark, data_dir), root)


def join_stream_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each temperature reading with the humidity reading nearest in time at its site."""
    root = _in_order(spark, data_dir, "pairs")
    sides = [arrival.ordered_stream(spark, root) for _ in range(2)]
    return pairs.pair_streams(pairs.close_pairs(*sides, read_table(spark, data_dir, "devices")), root)[0]


def replay_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fan-out job killed once per output table and restarted, compared with a clean run."""
    root = new_run_dir(spark, "recovery_drill")
    first = read_table_stream(spark, data_dir, "sensor_feed", max_files_per_trigger=1)
    return drill.recovery_drill(spark, _feed_stream(spark, data_dir), root, read_table(spark, data_dir, "latest_by_type"), first)


HOT_AND_DRY = keyed.Pattern("hot_and_dry", "site_id", (keyed.Step("temperature", above=24), keyed.Step("humidity", below=10), keyed.Step("temperature", above=24)), 3600)
COLLAPSE = keyed.Pattern("collapse", "device_id", (keyed.Step(), keyed.Step(share_of_last=0.5), keyed.Step(share_of_last=0.5)), 3600)


def incident_patterns(spark: SparkSession, data_dir: str, patterns: Sequence[keyed.Pattern] = (HOT_AND_DRY, COLLAPSE)) -> DataFrame:
    """Incidents described as three steps that readings of a site or device meet in turn."""
    root = _in_order(spark, data_dir, "incidents")
    sites = read_table(spark, data_dir, "devices").select("device_id", "site_id")
    found = []
    for p in patterns:
        rows = arrival.ordered_stream(spark, root).join(sites, "device_id", "left")
        found.append(keyed.run_with_state(keyed.find_pattern(rows, p), root, f"matches_{p.name}", keyed.MATCHES))
    part = [F.col("steps")[i] for i in range(3)]
    return reduce(DataFrame.unionByName, found).select(
        "pattern", *[part[0][c].alias(c) for c in ("stream", "shard", "seq")], "match_key",
        *[s["arrival_ts"].alias(f"ts{i}") for i, s in enumerate(part, 1)],
        *[s["value"].alias(f"v{i}") for i, s in enumerate(part, 1)],
    )


def feed_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive reading of the three streams appended once to the log table."""
    root = new_run_dir(spark, "feed_log_ingest")
    jobs.run_log_ingest(spark, _feed_stream(spark, data_dir), root)
    return jobs.read_log(spark, root)


def resume_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows appended by a run resumed after the committed per-shard positions."""
    root = new_run_dir(spark, "resume_feed_ingest")
    offsets = read_table(spark, data_dir, "feed_offsets")
    feed = jobs.after_offsets(_feed_stream(spark, data_dir), offsets)
    jobs.run_log_ingest(spark, feed, root)
    return jobs.read_log(spark, root)


def shard_split_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows appended by a run resumed after its shards were split, in each device's order."""
    root = new_run_dir(spark, "shard_split_resume")
    feed = read_table_stream(spark, data_dir, "resharded_feed", max_files_per_trigger=1000)
    resharding.resume_after_splits(spark, feed, read_table(spark, data_dir, "shard_leases"), root)
    return resharding.read_keyed_log(spark, root)


def sensor_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; returns the latest-value summary once every window has closed."""
    root = new_run_dir(spark, "sensor_fanout_job")
    existing = read_table(spark, data_dir, "latest_by_type")
    jobs.run_fanout(spark, _feed_stream(spark, data_dir), root, existing_latest=existing)
    return tb.latest_summary(spark, root)


def sink_create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the output tables twice over existing latest-value tables; count rows."""
    root = new_run_dir(spark, "sink_create_if_absent")
    existing = read_table(spark, data_dir, "latest_by_type")
    jobs.prepare_tables(spark, root, existing)
    jobs.prepare_tables(spark, root, existing)
    return tb.table_counts(spark, root)


def _upserted(spark: SparkSession, data_dir: str, batches: int = 4) -> str:
    """Seed latest-value tables and upsert the minute windows in several batches.

    Batches are applied newest first, so the table must keep newer windows
    against older ones that arrive later.
    """
    root = new_run_dir(spark, "upsert_latest")
    jobs.prepare_tables(spark, root, read_table(spark, data_dir, "latest_by_type"))
    windows = minute_summary(readings.positive_readings(read_table(spark, data_dir, "sensor_feed")))
    newest_first = Window.partitionBy("sensor_type").orderBy(F.col("window_start").desc())
    ranked = windows.withColumn("_part", F.ntile(batches).over(newest_first))
    ranked = ranked.persist()
    try:
        for i in range(1, batches + 1):
            tb.upsert_latest(ranked.filter(F.col("_part") == i).drop("_part"), root, i)
    finally:
        ranked.unpersist()
    return root


def upsert_latest_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest windowed average per sensor type; an older window never wins."""
    root = _upserted(spark, data_dir)
    return tb.latest_view(spark, tb.table_dir(root, tb.LATEST_AVG), tb.LATEST_AVG_SCHEMA)


def upsert_latest_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest windowed count per sensor type; counts are replaced, not added."""
    root = _upserted(spark, data_dir)
    return tb.latest_view(spark, tb.table_dir(root, tb.LATEST_COUNT), tb.LATEST_COUNT_SCHEMA)


def sink_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows appended as one recorded batch; writing it again, as a retry does, adds nothing."""
    root = new_run_dir(spark, "sink_jdbc_append")
    rows = readings.project_log_rows(readings.positive_readings(read_table(spark, data_dir, "sensor_feed")))
    path = tb.table_dir(root, tb.LOG)
    tb.create_if_absent(spark, path, tb.LOG_SCHEMA)
    for _ in range(2):
        tb.write_batch(rows, path, 0)
    return tb.read_rows(spark, path, tb.LOG_SCHEMA)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive readings archived as Parquet partitioned by arrival date and type."""
    from sensorflow.sinks.files import archive_parquet, read_parquet_archive

    root = new_run_dir(spark, "sink_parquet")
    archive_parquet(_feed_stream(spark, data_dir), root)
    return read_parquet_archive(spark, root)


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive readings written as newline-delimited JSON and read back."""
    from sensorflow.sinks.files import read_json_archive, write_json_lines

    root = new_run_dir(spark, "sink_json")
    write_json_lines(_feed_stream(spark, data_dir), root)
    return read_json_archive(spark, root)


def source_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the bus topics as envelope rows, with offsets committed per partition."""
    from sensorflow.streaming.bus_ingest import read_records, run_record_ingest

    root = new_run_dir(spark, "source_kafka")
    run_record_ingest(spark, read_table_stream(spark, data_dir, "topic_records"), root)
    return read_records(spark, root)


def topic_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive readings from both bus topics appended to a log keyed by offset."""
    from sensorflow.streaming.bus_ingest import read_topic_log, run_topic_ingest

    root = new_run_dir(spark, "topic_log_ingest")
    run_topic_ingest(spark, read_table_stream(spark, data_dir, "topic_records"), root)
    return read_topic_log(spark, root)


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a run of the job, compare log rows and windowed counts per sensor type."""
    from sensorflow.operators.reconcile import reconcile

    root = new_run_dir(spark, "summary_reconciliation")
    feed = _feed_stream(spark, data_dir)
    jobs.prepare_tables(spark, root)
    jobs.start_log_query(feed, root).awaitTermination()
    jobs.run_minutes(spark, feed, root)
    return reconcile(jobs.read_log(spark, root), jobs.read_windows(spark, root), fail=True)
