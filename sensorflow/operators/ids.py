"""Unique 64-bit ids of log rows: the number of the shard, then the place of the record in it.

Two rows can only share an id if they share both, so ids are unique by construction. The
numbers given so far are kept in a table with one row per shard. A later batch counts on
from there, and a repeated batch starts from the same counts and gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.ordered import numbered

PLACE_BITS = 40  # a trillion rows for each of eight million shards
NUMBERS = "stream string, shard string, number long, used long"


def with_ids(rows: DataFrame, given: DataFrame | None = None, first: int = 0) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``id`` in front, and the numbers given afterwards.

    ``rows`` has one row per record, ``given`` the numbers before. Places follow the
    sequence numbers; a busy shard is counted by many tasks. Shards are numbered from
    ``first``, so that jobs which share a table can keep apart.
    """
    spark = rows.sparkSession
    placed = numbered(rows, ("stream", "shard"), ("seq",), "_place")
    known = {(r.stream, r.shard): (r.number, r.used) for r in given.collect()} if given is not None else {}
    sizes = {(r.stream, r.shard): r["count"] for r in placed.groupBy("stream", "shard").count().collect()}
    for key in sorted(sizes.keys() - known.keys()):
        known[key] = (first + len(known), 0)
    base = [(*key, (number << PLACE_BITS) + used) for key, (number, used) in known.items()]
    bases = spark.createDataFrame(base, "stream string, shard string, _base long")
    based = placed.join(F.broadcast(bases), ["stream", "shard"])  # one row per shard
    after = [(*key, number, used + sizes.get(key, 0)) for key, (number, used) in known.items()]
    return based.select((F.col("_base") + F.col("_place")).alias("id"), *rows.columns), spark.createDataFrame(after, NUMBERS)
