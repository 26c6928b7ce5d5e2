"""A manifest that proves, row by row, that a dataset is the one it was made from.

Every row is a leaf. The leaves of a group, ordered by key, are hashed two by two up to
the group's root, and the groups' roots likewise up to one root. Whoever trusts the root
can check any row with the few hashes on its way up.

Proofs are made for many rows at a time. Each block of leaves works out the smallest set
of nodes that its rows need and cannot compute themselves, fetches every one of them
once, derives the nodes in between, and spells out the proof of each row from those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.scratch import Scratch
from sensorflow.session import ship_package

RISE = 12  # levels built in one pass; a block holds 2 ** RISE leaves
TOP = -1  # number of the tree above the groups' trees

NODE = "tree long, level int, place long, hash string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(columns: Iterable[str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and itself; ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return max(leaves - 1, 0).bit_length()


def nodes_at(leaves: int, level: int) -> int:
    return -(-leaves // 2**level)


def missing_nodes(leaves: int, places: Iterable[int]) -> list[tuple[int, int]]:
    """``(level, place)`` of the fewest nodes that, with the leaves at ``places``, give the root."""
    known, out = set(places), []
    for level in range(height(leaves)):
        beside = {p ^ 1 for p in known} - known
        out += [(level, p) for p in sorted(beside) if p < nodes_at(leaves, level)]
        known = {p // 2 for p in known}
    return out


class PartialTree:
    """The part of a tree that some leaves and their missing nodes determine."""

    def __init__(self, leaves: int, known: dict[tuple[int, int], str], places: Iterable[int]):
        self.leaves, self.nodes = leaves, known
        places = set(places)
        for level in range(height(leaves)):
            places = {p // 2 for p in places}
            for p in places:
                below = (known.get((level, 2 * p)), known.get((level, 2 * p + 1)))
                known[level + 1, p] = digest(*[h for h in below if h])
        self.root = known[height(leaves), 0]

    def siblings(self, place: int) -> list[tuple[bool, str | None]]:
        """From the leaf up: whether the sibling stands on the left, and its hash, if there is one."""
        return [((place >> level) & 1 == 1, self.nodes.get((level, (place >> level) ^ 1))) for level in range(height(self.leaves))]


def fold(leaf: str, way: Sequence[tuple[bool, str | None]]) -> str:
    """The root that a leaf and its siblings give."""
    for on_left, other in way:
        leaf = digest(leaf) if other is None else digest(other, leaf) if on_left else digest(leaf, other)
    return leaf


def numbered(rows: DataFrame, order: Sequence[str], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with ``place``, which counts the rows of each ``tree`` from 0 in the given order.

    Rows are sorted in ranges; only one count per range and tree goes into the offsets.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = keep(ranges.withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    starts = starts.select("tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranges.join(starts, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("range", "row", "shift")


def built(leaves: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All nodes above ``tree, leaves, place, hash``, where ``leaves`` is the size of the tree."""

    def rise(level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def run(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values("place")
            tree, size, at = (int(block[c].iloc[0]) for c in ("tree", "leaves", "place"))
            hashes, out = block["hash"].tolist(), []
            for above in range(level + 1, min(level + RISE, height(size)) + 1):
                hashes = [digest(*hashes[i : i + 2]) for i in range(0, len(hashes), 2)]
                at //= 2
                out += [(tree, size, above, at + i, h) for i, h in enumerate(hashes)]
            return pd.DataFrame(out, columns=["tree", "leaves", "level", "place", "hash"])

        return run

    schema = "tree long, leaves long, level int, place long, hash string"
    below, level, nodes = leaves, 0, leaves.sparkSession.createDataFrame([], schema)
    highest = height(leaves.agg(F.max("leaves")).first()[0] or 0)
    while level < highest:
        blocks = below.filter("leaves > 1").groupBy("tree", F.shiftright("place", RISE))
        new = keep(blocks.applyInPandas(rise(level), schema))
        level += RISE
        nodes, below = nodes.unionByName(new), new.filter(F.col("level") == level)
    return nodes.drop("leaves")


@dataclass
class Manifest:
    """``leaves`` has one row per row of the dataset: id, ``copy``, ``tree, leaves, place, leaf``.

    ``nodes`` has ``tree, level, place, hash`` of all nodes, leaves included; ``groups``
    is the number of trees below the top one. Rows that share an id are told apart by
    ``copy``, which counts them in the order of their hashes.
    """

    columns: tuple[str, ...]
    id_col: str
    groups: int
    leaves: DataFrame
    nodes: DataFrame


def row_hashes(rows: DataFrame, columns: Sequence[str], id_col: str, *also: Column) -> DataFrame:
    copy = F.row_number().over(Window.partitionBy("id").orderBy("leaf"))
    return rows.select(F.col(id_col).alias("id"), *also, leaf_hash(columns).alias("leaf")).withColumn("copy", copy)


def manifest(rows: DataFrame, columns: Sequence[str], id_col: str, group_col: str) -> Manifest:
    """Hash ``columns`` of every row into one tree per value of ``group_col``, null included.

    Within a group, rows follow each other by id, nulls first, and rows that share an id
    by their hashes. Other columns are ignored. An empty table has no nodes.
    """
    spark = rows.sparkSession
    ship_package(spark)
    keep = Scratch(spark, "manifest").keep
    hashed = keep(row_hashes(rows, columns, id_col, F.col(group_col).alias("group")))
    groups = numbered(hashed.select(F.lit(TOP).cast("long").alias("tree"), "group").distinct(), ["group"], keep)
    groups = keep(groups.select("group", F.col("place").alias("tree")).join(hashed.groupBy("group").agg(F.count("*").alias("leaves")).withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g"))).drop("g"))
    placed = hashed.withColumnRenamed("group", "g").join(groups, F.col("group").eqNullSafe(F.col("g"))).drop("g", "group")
    leaves = keep(numbered(placed, ["id", "leaf"], keep))
    level0 = leaves.select("tree", "leaves", "place", F.col("leaf").alias("hash"))
    nodes = level0.select("tree", F.lit(0).alias("level"), "place", "hash").unionByName(built(level0, keep))
    count = groups.count()
    root_level = F.ceil(F.log2("leaves") - 1e-12).cast("int")
    roots = nodes.filter("place = 0").join(groups.select("tree", root_level.alias("level")), ["tree", "level"])
    top = keep(roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("leaves"), F.col("tree").alias("place"), "hash"))
    nodes = nodes.unionByName(top.select("tree", F.lit(0).alias("level"), "place", "hash")).unionByName(built(top, keep))
    return Manifest(tuple(columns), id_col, count, leaves, nodes)


def verify(received: DataFrame, known: Manifest) -> DataFrame:
    """Check every received row against the manifest.

    Returns the id; ``leaf, subroot, root`` as the manifest has them; ``proof``, the
    siblings from the leaf to the root; ``proof_sha256``, their hash; ``folded_root``,
    the root that the received row and the proof give; and ``verified``, whether that is
    the manifest's. Rows that the manifest does not know are not verified, their hashes
    are null. Received rows may be any part of the dataset.
    """
    spark = received.sparkSession
    ship_package(spark)
    groups, keep = known.groups, Scratch(spark, "proofs").keep
    got = row_hashes(received, known.columns, known.id_col).withColumnRenamed("leaf", "received")
    stored = known.leaves.withColumnsRenamed({"id": "stored_id", "copy": "stored_copy"})
    same = F.col("id").eqNullSafe(F.col("stored_id")) & (F.col("copy") == F.col("stored_copy"))
    wanted = keep(got.join(stored, same, "left").select("id", "received", "leaf", "tree", "leaves", "place", F.shiftright("place", RISE).alias("block")))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        tree, leaves, block = (int(rows[c].iloc[0]) for c in ("tree", "leaves", "block"))
        need = [(tree, block, tree, *at) for at in missing_nodes(leaves, rows["place"])]
        need += [(tree, block, TOP, *at) for at in missing_nodes(groups, [tree])]
        return pd.DataFrame(need, columns=["tree", "block", "of", "level", "place"])

    def prove(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=columns)
        tree, leaves = int(rows["tree"].iloc[0]), int(rows["leaves"].iloc[0])
        got: dict[int, dict[tuple[int, int], str]] = {tree: {}, TOP: {}}
        for of, level, place, node in fetched[["of", "level", "place", "hash"]].itertuples(index=False):
            got[of][level, place] = node
        got[tree].update(((0, p), h) for p, h in zip(rows["place"], rows["leaf"], strict=True))
        below = PartialTree(leaves, got[tree], rows["place"])
        got[TOP][0, tree] = below.root
        above = PartialTree(groups, got[TOP], [tree])
        upper, out = above.siblings(tree), []
        for key, received_leaf, leaf, place in rows[["id", "received", "leaf", "place"]].itertuples(index=False):
            way = below.siblings(int(place)) + upper
            proof = [h for _, h in way if h is not None]
            root = fold(received_leaf, way)
            out.append((key, leaf, below.root, above.root, proof, digest(*proof), root, root == above.root))
        return pd.DataFrame(out, columns=columns)

    kind = received.schema[known.id_col].dataType.simpleString()
    columns = ["id", "leaf", "subroot", "root", "proof", "proof_sha256", "folded_root", "verified"]
    schema = f"id {kind}, leaf string, subroot string, root string, proof array<string>, proof_sha256 string, folded_root string, verified boolean"
    found = wanted.filter("place is not null")
    asked = found.select("tree", "leaves", "block", "place").groupBy("tree", "block").applyInPandas(ask, "tree long, block long, of long, level int, place long")
    fetched = asked.join(known.nodes.withColumnRenamed("tree", "of"), ["of", "level", "place"])
    proven = found.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(prove, schema)
    nulls = [F.lit(None).alias(c) for c in columns[1:-1]]
    unknown = wanted.filter("place is null").select("id", *nulls, F.lit(False).alias("verified"))
    return proven.unionByName(unknown).withColumnRenamed("id", known.id_col)
