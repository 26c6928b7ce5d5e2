"""Latest-value selection: one row per key, the newest by an ordering.

Implemented with ``max_by`` over a struct ordering, which is an ordinary
aggregate: partial maxima are combined map-side, so a key with many rows is as
cheap as one with few, and applying batches in any order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    readings: DataFrame,
    key: str = "device_id",
    order: Sequence[str] = ("arrival_ts", "stream", "shard", "seq"),
    columns: Sequence[str] = (
        "stream", "shard", "seq", "arrival_ts", "sensor_type", "value", "unit", "timestamp",
    ),
) -> DataFrame:
    """The row with the greatest ``order`` per non-null ``key``."""
    df = readings.filter(F.col(key).isNotNull())
    best = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(key).agg(best.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def newest_wins(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    order: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Merge new rows into a latest-value table: per key keep the greatest ``order``.

    On equal ``order`` the incoming row wins. Values are replaced, never combined.
    """
    cols = [key, order, *value_cols]
    old = existing.select(*cols, F.lit(0).alias("_new"))
    new = incoming.select(*cols, F.lit(1).alias("_new"))
    both = old.unionByName(new)
    best = F.max_by(F.struct(*value_cols, F.col(order).alias("_o")), F.struct(order, "_new"))
    return both.groupBy(key).agg(best.alias("_b")).select(
        key, *[F.col(f"_b.{c}").alias(c) for c in value_cols], F.col("_b._o").alias(order)
    )
