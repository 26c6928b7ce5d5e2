"""Tables with one row per key: any order of batches, replays, and readers in between."""

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import cdc, readings
from sensorflow.operators.latest import latest_per_key
from sensorflow.session import new_run_dir
from sensorflow.sinks import tables as tb
from sensorflow.sinks.keyed_table import KeyedTable
from sensorflow.sources.tables import read_table
from sensorflow.streaming import upserts

SCHEMA = "name string, at long, value string"


def changes(spark, *rows):
    return spark.createDataFrame(rows, f"{SCHEMA}, _deleted boolean")


def test_updates_deletes_and_replays(spark):
    table = KeyedTable(spark, new_run_dir(spark, "keyed"), SCHEMA, "name", ["at"], buckets=4)
    assert table.read().count() == 0
    table.merge(changes(spark, ("a", 5, "new", False), ("b", 5, None, True), ("c", 1, "c", False), (None, 9, "x", False)), 0)
    table.merge(changes(spark, ("a", 3, "old", False), ("b", 4, "late", False), ("c", 2, None, False)), 1)
    want = {("a", 5, "new"), ("c", 2, None)}
    assert {tuple(r) for r in table.read().collect()} == want
    table.merge(changes(spark, ("a", 99, "replayed with other rows", False)), 1)
    table.merge(changes(spark).limit(0), 2)
    assert {tuple(r) for r in table.read().collect()} == want and table.versions() == [0, 1, 2]


def test_readers_see_whole_batches_only(spark, monkeypatch):
    table = KeyedTable(spark, new_run_dir(spark, "keyed"), SCHEMA, "name", ["at"], buckets=4)
    table.merge(changes(spark, *[(f"k{i}", 1, "1", False) for i in range(20)]), 0)
    batch = changes(spark, *[(f"k{i}", 2, "2", False) for i in range(20)])

    def lost(*args):
        raise OSError("the driver is lost before the version is published")

    with monkeypatch.context() as m:
        m.setattr(tb, "publish", lost)
        with pytest.raises(OSError):
            table.merge(batch, 1)
    assert {r.value for r in table.read().collect()} == {"1"}
    table.merge(batch, 1)
    assert [r.value for r in table.read().collect()] == ["2"] * 20


@pytest.mark.parametrize("name", ["registry_changes", "sensor_feed"])
def test_batches_in_any_order_give_the_batch_result(spark, data_root, tmp_path, name):
    source = read_table(spark, f"{data_root}/odd", name)
    keep = upserts.keep_registry if name == "registry_changes" else upserts.keep_latest_readings
    want = cdc.apply_changes(source) if name == "registry_changes" else latest_per_key(readings.positive_readings(source))
    root, folder = new_run_dir(spark, name), str(tmp_path / "in")
    for parts in ([3, 1], [0, 2]):  # the second run goes on after a restart
        for p in parts:
            source.filter(F.pmod(F.xxhash64(*[c for c in source.columns if c != "before"]), F.lit(4)) == p).coalesce(1).write.mode("append").parquet(folder)
        got = keep(spark.readStream.schema(source.schema).option("maxFilesPerTrigger", "1").parquet(folder), root)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
