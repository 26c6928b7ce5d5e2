from helpers import at, envelope

from sensorflow.session import new_run_dir
from sensorflow.sources.sharded import overlapping, read_sharded_stream


def test_files_with_shared_positions_are_read_together():
    files = [("c", "5", "6"), ("a", "1", "3"), ("b", "3", "4"), ("d", "7", "9"), ("e", "8", "8")]
    assert list(overlapping(files)) == [["a", "b"], ["c"], ["d", "e"]]
    assert list(overlapping([])) == []


def test_each_shard_goes_on_after_its_own_position(spark):
    root = new_run_dir(spark, "sharded_source")

    def land(*rows):
        env = [(stream, shard, f"{n:056d}", f"d{n}", b"" if n % 2 else b"{}", at(n)) for stream, shard, n in rows]
        envelope(spark, env).write.mode("append").partitionBy("stream", "shard").parquet(f"{root}/streams")

    def read():
        stream = read_sharded_stream(spark, f"{root}/streams", ["t", "h", "absent"])
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint").start(f"{root}/out")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return sorted((r.stream, r.shard, int(r.seq), r.partition_key, bytes(r.payload), r.arrival_ts) for r in spark.read.parquet(f"{root}/out").collect())

    def expected(*rows):
        return [(stream, shard, n, f"d{n}", b"" if n % 2 else b"{}", at(n)) for stream, shard, n in sorted(rows)]

    first = [("t", "s1", 1), ("t", "s1", 2), ("t", "s2", 50), ("h", "s1", 9)]
    land(*first, first[1], first[1], ("other", "s1", 3))  # a record comes three times, a stream is not read
    assert read() == expected(*first)
    # s1 goes on below the position of s2, a new shard starts from its first record, a copy comes late.
    later = [("t", "s1", 3), ("t", "s3", 1)]
    land(*later, first[0])
    assert read() == expected(*first, *later)
