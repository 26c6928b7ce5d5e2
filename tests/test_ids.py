"""Ids of log rows: unique, stable for a repeated batch, counting on in later ones."""

from pyspark.sql import functions as F

from sensorflow.operators import readings
from sensorflow.operators.ids import PLACE_BITS, with_ids
from sensorflow.session import new_run_dir
from sensorflow.sources.tables import read_table
from sensorflow.streaming import jobs


def test_ids_count_on_per_shard(spark):
    rows = spark.range(3000).select(F.lit("s").alias("stream"), F.when(F.col("id") % 100 == 0, "b").otherwise("a").alias("shard"), F.lpad(F.col("id").cast("string"), 9, "0").alias("seq"))
    first, given = with_ids(rows)
    ids = {(r.shard, r.seq): r.id for r in first.collect()}
    places = sorted(i for (shard, _), i in ids.items() if shard == "a")
    assert places == list(range(1, 2971)) and min(i for (s, _), i in ids.items() if s == "b") == (1 << PLACE_BITS) + 1
    assert [ids[k] for k in sorted(ids)] == sorted(ids.values())
    assert {(r.shard, r.seq): r.id for r in with_ids(rows.repartition(5))[0].collect()} == ids
    later = rows.limit(10).withColumn("shard", F.when(F.col("seq") < "000000005", "a").otherwise("c"))
    more = [r.id for r in with_ids(later, given)[0].collect()]
    assert not set(more) & set(ids.values()) and len(set(more)) == 10
    assert with_ids(rows.limit(0), given)[1].count() == 2


def test_log_of_a_stream_in_parts(spark, data_root, tmp_path):
    feed = read_table(spark, f"{data_root}/odd", "sensor_feed")
    feed.repartition(4).write.parquet(str(tmp_path / "feed"))
    root = new_run_dir(spark, "ids")
    jobs.run_log_ingest(spark, spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "feed")), root)
    log = jobs.read_log(spark, root)
    want = readings.project_log_rows(readings.positive_readings(feed))
    assert log.columns == want.columns
    assert log.count() == want.count() == log.select("id").distinct().count() == want.select("id").distinct().count()
