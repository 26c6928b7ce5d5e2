"""The streaming join against the batch join, and tables that survive a killed run."""

import pytest

from sensorflow.operators import readings
from sensorflow.session import new_run_dir
from sensorflow.sources.tables import read_table
from sensorflow.streaming import drill


def test_killed_run_leaves_the_tables_of_a_clean_run(spark, data_root, tmp_path):
    feed = read_table(spark, f"{data_root}/sf0.001", "sensor_feed")
    feed.repartition(3, "seq").write.parquet(str(tmp_path / "feed"))
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "feed"))
    existing = read_table(spark, f"{data_root}/sf0.001", "latest_by_type")
    rows = {r.table_name: r for r in drill.recovery_drill(spark, stream, new_run_dir(spark, "drill"), existing).collect()}
    assert set(rows) == set(drill.TABLES)
    for r in rows.values():
        assert r.clean_rows == r.recovered_rows > 0 and r.missing == r.extra == 0 and r.replayed > 0
    assert rows["reading_log"].clean_rows == readings.positive_readings(feed).count()
    assert rows["quarantine"].clean_rows == readings.quarantine_records(feed).count()


def test_killed_run_writes_only_its_first_files_again(spark, data_root, tmp_path):
    feed = read_table(spark, f"{data_root}/sf0.001", "sensor_feed")
    feed.repartition(4, "seq").write.parquet(str(tmp_path / "feed"))
    whole = spark.readStream.schema(feed.schema)
    found = drill.recovery_drill(spark, whole.parquet(str(tmp_path / "feed")), new_run_dir(spark, "first"), first=whole.option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "feed")))
    rows = {r.table_name: r for r in found.collect()}
    for r in rows.values():
        assert r.clean_rows == r.recovered_rows > 0 and r.missing == r.extra == 0 < r.replayed
    assert rows["reading_log"].replayed < rows["reading_log"].clean_rows / 2


def test_tables_are_compared_row_by_row(spark):
    a, b = (spark.createDataFrame([(x,) for x in rows], "x string") for rows in (["p", "p", "q", None], ["p", "q", "r", "r", None]))
    assert drill.compare(a, b) == (4, 5, 1, 2)
    assert drill.compare(a.limit(0), b.limit(0)) == (0, 0, 0, 0)
