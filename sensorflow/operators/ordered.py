"""Ordered per-key scans that stay balanced when one key holds most rows.

Running aggregates, recurrences and neighbour comparisons need each key's rows
in order. ``Window.partitionBy(key)`` would put all rows of a key in one task,
so a device sending a third of all records would make one task do a third of
the work. Instead:

1. Rows are range-partitioned on ``(key, order...)``. Range bounds come from a
   sample, so a busy key is cut into several contiguous *segments*, each in its
   own partition. The segment number is stored with the rows (a reliable
   checkpoint), so every later step sees the same cut.
2. Each ``(key, segment)`` is processed on its own: window functions or a
   vectorised pandas function over a group whose size is bounded by the
   partition size.
3. A key that spans segments needs a *carry* from its earlier segments (a running
   total, the last rows, the current run). Only keys crossing a partition edge
   have more than one segment, so at most about two segments per partition are
   involved: their summaries are folded in segment order on the driver and the
   resulting carries, a table of O(partitions) rows, are broadcast back.

The result is exact and independent of how the rows were cut.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.session import checkpoint_root

SEG = "_seg"
GROUP = "_group"


def segment(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Range-partition by key and order, number the segments, and checkpoint.

    ``partitions`` defaults to ``spark.sql.shuffle.partitions``, which a cluster
    sizes to its data.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
    return ranged.withColumn(SEG, F.spark_partition_id()).checkpoint(eager=True)


def segment_window(key: str, order: Sequence[str]) -> Window:
    """Window over one (key, segment) in scan order."""
    return Window.partitionBy(key, SEG).orderBy(*[F.col(c) for c in order])


def spanning_summaries(seg: DataFrame, key: str, aggs: Sequence) -> list[Row]:
    """Per-segment summaries of the keys that span several segments, in order.

    There are at most about two such segments per partition, so the list is
    bounded by the partition count, not by the data.
    """
    per_seg = seg.groupBy(key, SEG).agg(*aggs)
    spanning = per_seg.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    rows = per_seg.join(spanning.select(key), key).orderBy(key, SEG).collect()
    return rows


def carries(
    seg: DataFrame,
    key: str,
    aggs: Sequence,
    fold: Callable[[object, Row], object],
    to_row: Callable[[object], tuple],
    carry_schema: T.StructType,
) -> DataFrame:
    """Fold segment summaries of each spanning key into per-segment carries.

    ``fold(state, summary)`` returns the state after a segment (state is None
    before the first); the carry of a segment is the state after all earlier
    segments of its key. Returns a small DataFrame ``(key, _seg, carry fields)``.
    """
    rows = spanning_summaries(seg, key, aggs)
    out = []
    prev_key = object()
    state = None
    for r in rows:
        if r[key] != prev_key:
            prev_key = r[key]
            state = None
        if state is not None:
            out.append((r[key], r[SEG], *to_row(state)))
        state = fold(state, r)
    schema = T.StructType(
        [T.StructField(key, seg.schema[key].dataType), T.StructField(SEG, T.IntegerType())]
        + list(carry_schema.fields)
    )
    return seg.sparkSession.createDataFrame(out, schema)


def with_carries(seg: DataFrame, key: str, carry_df: DataFrame) -> DataFrame:
    """Attach carries to rows; the carry table has O(partitions) rows, so it is broadcast."""
    return seg.join(F.broadcast(carry_df), [key, SEG], "left")


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``df`` with the place of each row among those with the same ``keys``, from 1.

    A busy key is counted by many tasks. Rows equal in ``order`` take any of their places.
    The result is read from a checkpoint, so it stays the same when it is read again.
    """
    seg = segment(df.withColumn(GROUP, F.struct(*keys)), GROUP, order)
    row = seg.withColumn("_row", F.row_number().over(segment_window(GROUP, order)))
    before = carries(
        seg, GROUP, [F.count("*").alias("n")],
        fold=lambda n, r: (n or 0) + r["n"], to_row=lambda n: (n,),
        carry_schema=T.StructType([T.StructField("_before", T.LongType())]),
    )
    place = F.coalesce("_before", F.lit(0)) + F.col("_row")
    return with_carries(row, GROUP, before).select(*df.columns, place.cast("long").alias(name))
