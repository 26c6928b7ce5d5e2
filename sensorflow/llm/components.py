"""Connected components of a link table, computed by contraction.

Each round every node points to its smallest neighbour (or itself), pointers are
followed to their ends by doubling, and links are renamed to those ends. Links inside
one merged group vanish, so the table shrinks geometrically; a star or a rising chain
collapses in one round. Only aggregates and equi-joins are used, so a node with very many links is
combined before the shuffle, and no list of links or members reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.scratch import Scratch


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every node that has a link; component is the smallest id.

    Rows with a null end and links of a node to itself are ignored. Repeated and
    mirrored links count once. An empty table gives an empty result.
    """
    keep = Scratch(links.sparkSession, "components").keep
    edges = keep(
        links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
        .filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    members = None
    while not edges.isEmpty():
        nearest = edges.select(ends.alias("e")).groupBy(F.col("e.a").alias("id")).agg(F.min("e.b").alias("near"))
        up, moved = keep(nearest.select("id", F.least("id", "near").alias("up"))), True
        while moved:
            to = up.select(F.col("id").alias("up"), F.col("up").alias("next"))
            further = keep(up.join(to, "up").select("id", F.col("next").alias("up"), (F.col("next") < F.col("up")).alias("moved")))
            up, moved = further.select("id", "up"), not further.filter("moved").isEmpty()
        if members is None:
            members = up.select("id", F.col("up").alias("component"))
        else:
            renamed = up.select(F.col("id").alias("component"), "up")
            members = keep(members.join(renamed, "component", "left").select("id", F.coalesce("up", "component").alias("component")))
        left = up.select(F.col("id").alias("a"), F.col("up").alias("ua"))
        right = up.select(F.col("id").alias("b"), F.col("up").alias("ub"))
        edges = keep(
            edges.join(left, "a").join(right, "b").filter("ua <> ub")
            .select(F.least("ua", "ub").alias("a"), F.greatest("ua", "ub").alias("b"))
            .distinct()
        )
    if members is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members
