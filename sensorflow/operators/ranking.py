"""Top-k per group that stays balanced when one group holds most of the rows.

A plain ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a
group to one task. Here rows are first spread over ``salt`` sub-groups by a hash
of a column that differs within the group; each sub-group keeps its own top k,
and only those ``k * salt`` candidates per group meet in the final ranking.
The result is exact: the global top k of a group is contained in the union of
its sub-groups' top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_col: str,
    salt: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order)."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (
        salted.withColumn("_local_rank", F.row_number().over(local))
        .filter(F.col("_local_rank") <= k)
        .drop("_local_rank", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).filter(
        F.col(rank_col) <= k
    )
