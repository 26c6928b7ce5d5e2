import pytest
from helpers import at, envelope, payload
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from support import data_root, duckdb_rows

from sensorflow.plans.reference_sql import SHARD_SPLIT_RESUME_SQL
from sensorflow.plans.streaming import shard_split_resume
from sensorflow.session import new_run_dir
from sensorflow.streaming.resharding import generations, read_keyed_log, resume_after_splits

LEASE = "stream string, shard string, parent_shard string, last_seq string"


def lease(shard, parent=None):
    return Row(stream="t", shard=shard, parent_shard=parent)


def test_generations_follow_splits():
    rows = [lease("e", "c"), lease("a"), lease("b", "a"), lease("c", "a"), lease("x", "gone")]
    assert {k[1]: n for k, n in generations(rows).items()} == {"a": 0, "b": 1, "c": 1, "e": 2, "x": 0}
    with pytest.raises(ValueError):
        generations([lease("a", "b"), lease("b", "a")])


def land(spark, folder, rows):
    """rows: (shard, place, device); the value of a reading is its place. Device "bad" sends made-up broken text."""
    env = [
        ("t", shard, f"{n:056d}", device, payload(device_id=device, timestamp="t", sensor_type="temperature", value=n, unit="C") if device != "bad" else b"{", at(n))
        for shard, n, device in rows
    ]
    envelope(spark, env).coalesce(1).write.mode("append").parquet(folder)


def test_parents_come_first_and_a_killed_run_goes_on(spark):
    root = new_run_dir(spark, "resharding")
    # The child's file lands first, a record comes twice, and one shard has no lease.
    land(spark, f"{root}/feed", [("child", 7, "d"), ("child", 8, "d"), ("child", 8, "d"), ("unlisted", 9, "d")])
    land(spark, f"{root}/feed", [("parent", n, "d") for n in range(1, 6)] + [("parent", 6, "bad")])
    leases = spark.createDataFrame([("t", "parent", None, f"{2:056d}"), ("t", "child", "parent", None)], LEASE)
    feed = spark.readStream.schema(spark.read.parquet(f"{root}/feed").schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/feed")
    left = ["stop"] * 3

    def kill(table, batch_id):
        if left:
            left.pop()
            raise RuntimeError("killed by the test")

    while True:
        try:
            resume_after_splits(spark, feed, leases, f"{root}/out", kill)
            break
        except StreamingQueryException:
            pass
    assert not left
    resume_after_splits(spark, feed, leases, f"{root}/out")  # nothing new: nothing is added
    rows = read_keyed_log(spark, f"{root}/out").orderBy("device_order").collect()
    assert [(r.device_order, r.value, r.shard) for r in rows] == [
        (1, 3, "parent"), (2, 4, "parent"), (3, 5, "parent"), (4, 7, "child"), (5, 8, "child"), (6, 9, "unlisted"),
    ]
    assert len({r.id for r in rows}) == 6
    bad = spark.read.parquet(f"{root}/out/generation=0/quarantine")
    assert bad.count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resumed_rows_match_the_statement(spark, folder):
    path = f"{data_root()}/{folder}"
    got = shard_split_resume(spark, path)
    names, expected = duckdb_rows(SHARD_SPLIT_RESUME_SQL, path)
    assert sorted(map(tuple, got.select(*names).collect())) == sorted(expected)
    assert got.select("id").distinct().count() == got.count()
