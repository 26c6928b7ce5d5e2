from helpers import at

from sensorflow.session import new_run_dir
from sensorflow.streaming.bus_ingest import committed_offsets, read_records, run_record_ingest

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_records_are_stored_once_and_offsets_kept_per_partition(spark):
    root = new_run_dir(spark, "bus_records")
    a, b, c = ((b"k", b"v", "t", 0, 7, at(1), 0), (None, None, "t", 1, 12, at(2), 0), (b"k", b"w", "t", 0, 9, at(0), 0))
    for rows in ([a, a, b], [a, c]):  # the second landing repeats a record of the first
        spark.createDataFrame(rows, RECORDS).write.mode("append").parquet(f"{root}/topic")
        stream = spark.readStream.schema(RECORDS).parquet(f"{root}/topic")
        run_record_ingest(spark, stream, f"{root}/out")
    got = sorted((r.shard, int(r.seq), r.partition_key, r.payload and bytes(r.payload)) for r in read_records(spark, f"{root}/out").collect())
    assert got == [("0", 7, "k", b"v"), ("0", 9, "k", b"w"), ("1", 12, None, None)]
    assert sorted((r.shard, int(r.last_seq)) for r in committed_offsets(spark, f"{root}/out").collect()) == [("0", 9), ("1", 12)]
