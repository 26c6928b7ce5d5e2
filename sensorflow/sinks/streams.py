"""Keyed streams: records by device, each with its position in a shard.

The shard of a record follows from its partition key, and positions follow event time,
so a device's records lie in one shard in order. :func:`land_records` lets Spark write
the shards as folders, in the layout that the sharded stream source reads.
:func:`publish` sends them to a stream service instead: each task sends its records
through a client in batches (at most 500 records per request, the usual limit of stream
services) and yields one status row per record, so a failed send is reported as a row
instead of being lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.operators.ordered import numbered
from sensorflow.schemas import ENVELOPE
from sensorflow.session import ship_package

MAX_BATCH_RECORDS = 500

SEND_STATUS = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("seq", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def shard_of(partition_key: F.Column, shards: int) -> F.Column:
    """Shard id chosen by a hash of the partition key: ``shardId-`` and 12 digits."""
    n = F.pmod(F.xxhash64(partition_key), F.lit(shards))
    return F.concat(F.lit("shardId-"), F.lpad(n.cast("string"), 12, "0"))


def in_shards(records: DataFrame, shards: int | None = None) -> DataFrame:
    """Envelope rows of ``(stream, partition_key, payload, event_ts)`` rows.

    ``seq`` counts the records of a shard in 20 digits, so no two share a position and
    text order is event-time order. There are as many ``shards`` per stream as shuffle
    partitions unless stated.
    """
    n = shards or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = records.select(
        "stream",
        shard_of(F.col("partition_key"), n).alias("shard"),
        "partition_key",
        F.col("payload").cast("binary").alias("payload"),
        F.col("event_ts").alias("arrival_ts"),
    )
    placed = numbered(keyed, ("stream", "shard"), ("arrival_ts",), "place")
    seq = F.lpad(F.col("place").cast("string"), 20, "0")
    return placed.select("stream", "shard", seq.alias("seq"), "partition_key", "payload", "arrival_ts")


def land_records(records: DataFrame, root: str, shards: int | None = None) -> None:
    """Write the records as one folder of files per stream and shard; a failed write fails the job."""
    in_shards(records, shards).write.partitionBy("stream", "shard").parquet(root)


def publish(
    records: DataFrame,
    client_factory: Callable[[], object],
    shards: int | None = None,
) -> DataFrame:
    """Send ``(stream, partition_key, payload, event_ts)`` rows; return send statuses.

    The send runs inside tasks (``mapInPandas``) after a shuffle that co-locates
    each shard's records in event-time order.
    """
    ship_package(records.sparkSession)
    ordered = in_shards(records, shards).repartition("stream", "shard").sortWithinPartitions("stream", "shard", "seq")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            for (stream, shard), group in pdf.groupby(["stream", "shard"], sort=False):
                for start in range(0, len(group), MAX_BATCH_RECORDS):
                    chunk = group.iloc[start:start + MAX_BATCH_RECORDS]
                    try:
                        errors = client.put_records(stream, shard, chunk)
                    except Exception as exc:
                        errors = [repr(exc)] * len(chunk)
                    yield pd.DataFrame({
                        "stream": chunk["stream"].to_numpy(),
                        "shard": chunk["shard"].to_numpy(),
                        "seq": chunk["seq"].to_numpy(),
                        "partition_key": chunk["partition_key"].to_numpy(),
                        "ok": [e is None for e in errors],
                        "error": errors,
                    })

    return ordered.mapInPandas(send, SEND_STATUS)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """What a reader of the landed streams gets back."""
    return spark.read.schema(ENVELOPE).parquet(root).select("stream", "shard", "seq", "partition_key", "payload")
