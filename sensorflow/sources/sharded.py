"""Sharded stream source: one input partition per shard, positions tracked per shard.

``ShardedStreamDataSource`` is a Python streaming data source. Its offsets map
``"<stream>/<shard>"`` to the last sequence number read, so a restarted query
resumes every shard after its own position and a shard with no position starts
from its earliest record. Each micro-batch reads each shard's new records in one
partition, in sequence order, and collapses identical repeated deliveries (which
share a sequence number).

It reads Parquet files in one folder per stream and shard (``stream=<s>/shard=<id>/``)
with ``seq, partition_key, payload, arrival_ts``, on any file system that Arrow can
open by its address. Sequence numbers are fixed-width digit strings, so text order is
delivery order. Only files whose sequence numbers overlap are in memory together, so a
shard's backlog may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sensorflow.schemas import SENSOR_STREAMS
from sensorflow.session import ship_package

ENVELOPE_DDL = "stream string, shard string, seq string, partition_key string, payload binary, arrival_ts timestamp"
STORED = ["seq", "partition_key", "payload", "arrival_ts"]

# A file's path with its first and last sequence number.
Landed = tuple[str, str, str]


class ShardRange(InputPartition):
    def __init__(self, stream: str, shard: str, files: list[Landed], after: str, upto: str):
        self.stream, self.shard, self.files, self.after, self.upto = stream, shard, files, after, upto


def overlapping(files: list[Landed]) -> Iterator[list[str]]:
    """Paths in sequence order, those that share a range of sequence numbers together."""
    group, end = [], ""
    for path, first, last in sorted(files, key=lambda f: f[1]):
        if group and first > end:
            yield group
            group = []
        group.append(path)
        end = max(end, last)
    if group:
        yield group


class ShardedStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        from pyarrow import fs

        self.fs, self.root = fs.FileSystem.from_uri(options["path"])
        self.streams = options.get("streams", ",".join(SENSOR_STREAMS)).split(",")
        self.ranges: dict[str, tuple[str, str] | None] = {}  # of the files seen so far

    def landed(self) -> dict[str, list[Landed]]:
        """The files of every shard; only those that are new since the last call are opened."""
        from pyarrow import fs

        out: dict[str, list[Landed]] = {}
        for stream in self.streams:
            folder = fs.FileSelector(f"{self.root}/stream={stream}", allow_not_found=True, recursive=True)
            for info in self.fs.get_file_info(folder):
                if info.extension != "parquet" or info.base_name.startswith((".", "_")):
                    continue
                if info.path not in self.ranges:
                    self.ranges[info.path] = self.range_of(info.path)
                if self.ranges[info.path]:
                    shard = info.path.split("/shard=", 1)[1].split("/")[0]
                    out.setdefault(f"{stream}/{shard}", []).append((info.path, *self.ranges[info.path]))
        return out

    def range_of(self, path: str) -> tuple[str, str] | None:
        """First and last sequence number of a file, None if it has no rows."""
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        with self.fs.open_input_file(path) as source:
            file = pq.ParquetFile(source)
            column = file.schema_arrow.names.index("seq")
            groups = [file.metadata.row_group(i).column(column).statistics for i in range(file.num_row_groups)]
            if groups and all(g is not None and g.has_min_max for g in groups):
                return min(g.min for g in groups), max(g.max for g in groups)
            seq = file.read(columns=["seq"])["seq"]
        return tuple(pc.min_max(seq).as_py().values()) if len(seq) else None

    def initialOffset(self) -> dict:
        return {key: "" for key in self.landed()}

    def latestOffset(self) -> dict:
        return {key: max(last for _, _, last in files) for key, files in self.landed().items()}

    def partitions(self, start: dict, end: dict):
        landed, parts = self.landed(), []
        for key, upto in end.items():
            after = start.get(key, "")
            files = [f for f in landed.get(key, []) if f[2] > after and f[1] <= upto]
            if files and upto > after:
                parts.append(ShardRange(*key.split("/", 1), files, after, upto))
        return parts

    def read(self, partition: ShardRange):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        types = [pa.string(), pa.string(), pa.binary(), pa.timestamp("us", "UTC")]
        for paths in overlapping(partition.files):
            parts = []
            for path in paths:
                with self.fs.open_input_file(path) as source:
                    table = pq.ParquetFile(source).read(columns=STORED).select(STORED)
                new = (pc.field("seq") > partition.after) & (pc.field("seq") <= partition.upto)
                parts.append(table.cast(pa.schema(list(zip(STORED, types)))).filter(new))
            table = pa.concat_tables(parts).sort_by("seq").combine_chunks()
            if len(table) > 1:  # copies of a record are neighbours now
                seq = table["seq"]
                first = pc.not_equal(seq.slice(1), seq.slice(0, len(seq) - 1))
                table = table.filter(pa.chunked_array([[True], *first.chunks]))
            for i, name in enumerate(("stream", "shard")):
                table = table.add_column(i, name, pa.array([getattr(partition, name)] * len(table), pa.string()))
            yield from table.to_batches(max_chunksize=10_000)

    def commit(self, end: dict) -> None:
        return None


class ShardedStreamDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sharded_stream"

    def schema(self) -> str:
        return ENVELOPE_DDL

    def streamReader(self, schema):
        return ShardedStreamReader(self.options)


def read_sharded_stream(spark: SparkSession, root: str, streams: list[str] | None = None) -> DataFrame:
    """Streaming envelope rows of all shards of the named streams, from the earliest record."""
    ship_package(spark)
    spark.dataSource.register(ShardedStreamDataSource)
    reader = spark.readStream.format("sharded_stream").option("path", root)
    if streams:
        reader = reader.option("streams", ",".join(streams))
    return reader.load()
