"""Log ingest of streams whose shards are split while the job runs or stands still.

When a shard is split, it takes no more records and each of its devices goes on in one of
the children. A job that reads all shards at once could log a device's new readings before
the old ones. Here shards are read by generation: those without a parent first, then their
children, and so on. Every generation is a streaming query with its own checkpoint and
positions, and starts when the one before it has written all there is. Splits double the
shards, so there are few generations.

If the job stops anywhere, the same call goes on: finished generations find nothing new,
and the interrupted one writes its last batch again in place of the first attempt.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.operators.ordered import numbered
from sensorflow.sinks import tables as tb
from sensorflow.streaming import jobs

LEASES = "stream string, shard string, last_seq string, generation int"
KEY = "partition_key"
KEYED_LOG = T.StructType([*tb.LOG_SCHEMA.fields, T.StructField(KEY, T.StringType())])
SHARD_NUMBERS = 1 << 18  # numbers for the shards of one generation; ids have room for 32


def generations(leases: list[Row]) -> dict[tuple[str, str], int]:
    """How many splits lie between each shard and a shard that has no known parent."""
    parent = {(r.stream, r.shard): (r.stream, r.parent_shard) for r in leases}
    depth: dict[tuple[str, str], int] = {}
    for shard in parent:
        line = []
        while shard in parent and shard not in depth:
            if shard in line:
                raise ValueError(f"shard {shard} descends from itself")
            line.append(shard)
            shard = parent[shard]
        above = depth.get(shard, -1)
        for i, descendant in enumerate(reversed(line), 1):
            depth[descendant] = above + i
    return depth


def of_generation(feed: DataFrame, leases: DataFrame, generation: int, last: int) -> DataFrame:
    """Records of one generation's shards after their committed positions.

    Shards without a lease are newer than the leases, so they belong to the ``last`` generation.
    """
    if generation < last:  # lets the scan skip the files of other shards
        feed = feed.filter(F.col("shard").isin([r.shard for r in leases.filter(F.col("generation") == generation).collect()]))
    known = feed.join(F.broadcast(leases), ["stream", "shard"], "left")  # one row per shard
    mine = F.coalesce("generation", F.lit(last)) == generation
    return known.filter(mine & (F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))).select(*jobs.ENVELOPE_COLUMNS)


def resume_after_splits(spark: SparkSession, feed: DataFrame, leases: DataFrame, root: str, on_written: jobs.OnWritten | None = None) -> None:
    """Log every reading after the committed positions, parents before their children.

    ``leases`` has a row per shard with ``parent_shard`` and ``last_seq``, either may be
    null. Files of the feed must land in the order of their records. Limit the files per
    trigger of the feed to bound what one batch takes in.
    """
    rows = leases.select("stream", "shard", "parent_shard", "last_seq").dropDuplicates(["stream", "shard"]).collect()
    depth = generations(rows)
    last = max(depth.values(), default=-1) + 1
    if last >= 32:
        raise ValueError(f"ids have no room for {last + 1} generations of shards")
    known = spark.createDataFrame([(r.stream, r.shard, r.last_seq, depth[r.stream, r.shard]) for r in rows], LEASES)
    for generation in range(last + 1):
        place = f"{root}/generation={generation}"
        tb.ensure_tables(spark, place, (tb.LOG, tb.QUARANTINE, tb.OFFSETS))
        jobs.start_log_query(
            of_generation(feed, known, generation, last), place,
            on_written=on_written, keep=(KEY,), first_shard=generation * SHARD_NUMBERS,
        ).awaitTermination()


def read_keyed_log(spark: SparkSession, root: str) -> DataFrame:
    """The log rows of all generations, each with its place among the readings of its device."""
    logs = takewhile(lambda path: tb.table_exists(spark, path), (f"{root}/generation={n}/{tb.LOG}" for n in count()))
    rows = reduce(DataFrame.unionByName, [tb.read_rows(spark, path, KEYED_LOG) for path in logs])
    return numbered(rows, ("stream", KEY), ("seq", "shard"), "device_order").select(
        "id", "stream", "shard", "seq", KEY, "device_id", "timestamp", "sensor_type", "value", "unit", "device_order"
    )
