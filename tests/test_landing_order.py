"""Streams give the batch result whatever order files land in, also after a restart."""

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import readings, windows
from sensorflow.session import new_run_dir
from sensorflow.sinks import files
from sensorflow.sinks import tables as tb
from sensorflow.sources.tables import read_table
from sensorflow.streaming import bus_ingest, jobs


def land(df, clock, folder, parts):
    """Six slices by time, landed out of order; copies of a record may lie in two files."""
    cut = F.pmod(F.unix_micros(clock) / 36_000_000_000, F.lit(6)).cast("int")
    for p in parts:
        df.filter(cut == p).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "sensor_feed").persist()


def stream(spark, df, folder):
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_log_windows_and_archives(spark, tmp_path, feed):
    root, folder = new_run_dir(spark, "landing"), str(tmp_path / "feed")
    jobs.prepare_tables(spark, root)
    for parts in ([5, 2, 0], [4, 1, 3]):  # the second run is a restart with later files
        land(feed, "arrival_ts", folder, parts)
        feed.limit(40).coalesce(1).write.mode("append").parquet(folder)
        source = stream(spark, feed, folder)
        jobs.start_log_query(source, root).awaitTermination()
        jobs.run_minutes(spark, source, root)
        files.archive_parquet(source, root)
        files.write_json_lines(source, root)
    positive = readings.positive_readings(feed)
    keys = {(r.stream, r.shard, r.seq) for r in positive.collect()}
    for rows in (jobs.read_log(spark, root), files.read_parquet_archive(spark, root), files.read_json_archive(spark, root)):
        found = [(r.stream, r.shard, r.seq) for r in rows.collect()]
        assert len(found) == len(keys) and set(found) == keys
    want = {(r.sensor_type, r.window_start): (round(r.avg_value, 9), r.event_count) for r in windows.minute_summary(positive).collect()}
    got = {(r.sensor_type, r.window_start): (round(r.avg_value, 9), r.event_count) for r in jobs.read_windows(spark, root).collect()}
    assert got == want
    newest = {t: max(w for k, w in want if k == t) for t, _ in want}
    latest = {r.sensor_type: (r.window_start, r.event_count) for r in tb.latest_summary(spark, root).collect()}
    assert latest == {t: (w, want[t, w][1]) for t, w in newest.items()}


def test_topic_log(spark, tmp_path, data_root):
    records = read_table(spark, f"{data_root}/sf0.001", "topic_records").persist()
    root, folder = new_run_dir(spark, "topic"), str(tmp_path / "topic")
    for parts in ([3, 0, 5], [4, 2, 1]):
        land(records, "timestamp", folder, parts)
        bus_ingest.run_topic_ingest(spark, stream(spark, records, folder), root)
    whole = new_run_dir(spark, "topic")
    records.coalesce(1).write.parquet(str(tmp_path / "whole"))
    bus_ingest.run_topic_ingest(spark, stream(spark, records, str(tmp_path / "whole")), whole)
    got, want = (sorted((r.topic, r.partition, r.offset) for r in bus_ingest.read_topic_log(spark, x).collect()) for x in (root, whole))
    assert got == want and len(set(got)) == len(got) > 0
