"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors are dealt to cells around pivots and cells to blocks of bounded size. Each
block gets a cover tree: nested levels of nodes whose radii halve. Two blocks meet
in one task, which walks both trees together: a pair of nodes whose centres are
further apart than their covering radii and the threshold allow cannot hold a link,
and neither can a pair of cells. What is left is compared exactly, in double
precision. A task returns link counts and one path to a common member, never the
pairs themselves, so a large group of near copies stays small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.components import connected_components
from sensorflow.session import checkpoint_root, ship_package
from sensorflow.sources.tables import read_table

BLOCK = 4096  # vectors of a block, about
PIVOTS = 256  # cells at most
RADII = (1.0, 0.5, 0.25)
SLACK = 1e-4  # beyond the rounding of single precision


def apart(cosine: np.ndarray) -> np.ndarray:
    """Distance of unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def choose_pivots(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` vectors, each the furthest from those before it."""
    chosen, near = [0], apart(vectors @ vectors[0])
    while len(chosen) < most and near.max() > SLACK:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, apart(vectors @ vectors[chosen[-1]]))
    return vectors[chosen]


def cover(vectors: np.ndarray) -> np.ndarray:
    """For each vector its node (a row number) at every level; nodes are nested."""
    x = vectors.astype(np.float32)
    centres: list[int] = []
    levels = []
    for radius in RADII:
        node, best = np.full(len(x), -1), np.full(len(x), np.inf, np.float32)
        queue = [*centres, *np.setdiff1d(np.arange(len(x)), centres).tolist()]
        known, centres = len(centres), []
        for at, i in enumerate(queue):
            if at >= known and node[i] >= 0:
                continue
            centres.append(i)
            distance = apart(x @ x[i])
            closer = (distance <= radius) & (distance < best)
            closer[i] = True
            node[closer], best[closer] = i, distance[closer]
            best[i] = -1
        levels.append(node)
    return np.stack(levels, 1)


class Roots:
    """Connected groups of rows, kept while links arrive in parts."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            self.flatten()
            x, y = self.up[a], self.up[b]
            if not (differ := x != y).any():
                return
            x, y = x[differ], y[differ]
            np.minimum.at(self.up, np.maximum(x, y), np.minimum(x, y))

    def flatten(self) -> np.ndarray:
        while (self.up != self.up[self.up]).any():
            self.up = self.up[self.up]
        return self.up


def meet(a: np.ndarray, b: np.ndarray, tree_a: np.ndarray, tree_b: np.ndarray, least: float):
    """Yields ``(rows of a, rows of b)`` of all pairs with a cosine of ``least`` or more.

    Goes down both trees level by level. A node without a partner in reach drops
    out with all its members; a level that hardly groups its members is skipped.
    """
    rows, cols = np.arange(len(a)), np.arange(len(b))
    a32, b32 = a.astype(np.float32), b.astype(np.float32)
    limit = float(apart(np.float64(least))) + SLACK
    for level in range(len(RADII)):
        if not (len(rows) and len(cols)):
            return
        (nodes_a, in_a), (nodes_b, in_b) = np.unique(tree_a[rows, level], return_inverse=True), np.unique(tree_b[cols, level], return_inverse=True)
        if level < len(RADII) - 1 and len(nodes_a) + len(nodes_b) > 0.5 * (len(rows) + len(cols)):
            continue
        # In single precision the distance of near copies would be off by more than the slack.
        reach_a, reach_b = np.zeros(len(nodes_a)), np.zeros(len(nodes_b))
        np.maximum.at(reach_a, in_a, apart(np.einsum("ij,ij->i", a[rows], a[nodes_a[in_a]])))
        np.maximum.at(reach_b, in_b, apart(np.einsum("ij,ij->i", b[cols], b[nodes_b[in_b]])))
        keep_a, keep_b = np.zeros(len(nodes_a), bool), np.zeros(len(nodes_b), bool)
        for at in range(0, len(nodes_a), 512):
            part = slice(at, at + 512)
            bound = (reach_a[part, None] + (reach_b + limit)[None, :]).astype(np.float32)
            close = a32[nodes_a[part]] @ b32[nodes_b].T >= 1 - bound * bound / 2
            if a is b:
                own = nodes_a[part, None] == nodes_b[None, :]
                close &= ~own | (np.bincount(in_a, minlength=len(nodes_a))[part] > 1)[:, None]
            keep_a[part] = close.any(1)
            keep_b |= close.any(0)
        rows, cols = rows[keep_a[in_a]], cols[keep_b[in_b]]
    for at in range(0, len(rows), 512):
        part = rows[at : at + 512]
        i, j = np.nonzero(a[part] @ b[cols].T >= least)
        yield part[i], cols[j]


def deal(vectors: DataFrame, least: float, dtype: str) -> DataFrame:
    """``id, n, vector, at, tree, pair, second``: every vector once for each pair of blocks it takes part in.

    ``at`` is its row number in its block, ``tree`` its node at every level of the
    block's cover tree, which is built once. Pivots come from a sample of at most 4,096 vectors. Per cell only its size and
    radius reach the driver, for at most ``PIVOTS`` cells.
    """
    spark = vectors.sparkSession
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id")).limit(4096).select("vector").collect()
    pivots = choose_pivots(unit(np.stack([np.frombuffer(r.vector, dtype) for r in sample])), max(1, min(PIVOTS, total // (2 * BLOCK))))

    def assign(batches):
        for b in batches:
            if b.num_rows:
                near = unit(stack(b.column("vector"), dtype)) @ pivots.T
                cell = near.argmax(1)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell, pa.int32()), pa.array(apart(near.max(1)))], [*b.schema.names, "cell", "away"])

    placed = vectors.mapInArrow(assign, "id long, n long, vector binary, cell int, away double").checkpoint()
    cells = placed.groupBy("cell").agg(F.count("*").alias("size"), F.max("away").alias("radius")).orderBy("cell").collect()
    parts, first, at = {}, {}, 0
    for c in cells:
        parts[c.cell], first[c.cell] = -(-c.size // BLOCK), at
        at += parts[c.cell]
    limit = float(apart(np.float64(least))) + SLACK
    distance = apart(pivots @ pivots.T)
    partners = [(c.cell, first[c.cell], parts[c.cell], [(first[d.cell], parts[d.cell]) for d in cells if distance[c.cell, d.cell] <= c.radius + d.radius + limit]) for c in cells]
    table = F.broadcast(spark.createDataFrame(partners, "cell int, first int, parts int, near array<struct<f: int, k: int>>").coalesce(1))

    def grow(block: pa.Table) -> pa.Table:
        nodes = cover(unit(stack(block.column("vector").combine_chunks(), dtype)))
        tree = pa.FixedSizeListArray.from_arrays(pa.array(nodes.ravel(), pa.int32()), len(RADII)).cast(pa.list_(pa.int32()))
        return block.append_column("at", pa.array(np.arange(len(nodes)), pa.int32())).append_column("tree", tree)

    mine = F.col("first") + F.pmod(F.xxhash64("id", F.lit("block")), F.col("parts")).cast("int")
    blocks = placed.join(table, "cell").select("id", "n", "vector", "cell", mine.alias("block"))
    trees = blocks.groupBy("block").applyInArrow(grow, "id long, n long, vector binary, cell int, block int, at int, tree array<int>")
    others = F.explode(F.flatten(F.transform("near", lambda x: F.sequence(x["f"], x["f"] + x["k"] - 1)))).alias("other")
    pair = F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).alias("pair")
    row = ["id", "n", "vector", "at", "tree"]
    return trees.join(table, "cell").select(*row, "block", others).select(*row, pair, (F.col("block") > F.col("other")).alias("second"))


def stack(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component_id, kept`` for every id.

    Two vectors link when their cosine is ``least`` or more. ``component_id`` is
    the smallest id reachable by links, ``kept`` marks the one to keep. Vectors that
    are null, empty or zero, or hold a null or non-finite component, link with
    nothing; so do vectors of different lengths. Of rows that repeat an id the
    greatest vector is used. Equal vectors are compared once. Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    dtype = "<f4" if vectors.schema[vector_col].dataType.elementType.simpleString() == "float" else "<f8"
    rows = vectors.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(vector_col).alias("v"))
    big = F.array_max(F.transform("v", F.abs))
    valid = (F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x)) & (big > 0) & (big < float("inf"))
    key = F.when(valid, F.struct(F.size("v").alias("size"), F.xxhash64("v").alias("h"), F.xxhash64(F.lit("second"), "v").alias("h2")))
    rows = rows.withColumn("key", key).checkpoint()

    def pack(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array([np.array(v, dtype).tobytes() for v in b.column(3).to_pylist()], pa.binary())], ["id", "n", "size", "vector"])

    single = rows.filter("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v"))
    single = single.select("id", "n", "key.size", "v", "key").checkpoint()
    found = []
    for r in single.select("size").distinct().collect():
        same = single.filter(F.col("size") == r.size).select("id", "n", "size", "v").mapInArrow(pack, "id long, n long, size int, vector binary")
        found.append(block_links(deal(same.select("id", "n", "vector"), least, dtype), least, dtype))
    if not found:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = links.checkpoint()
    groups = connected_components(links, "id", "peer").withColumnRenamed("component", "group")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    single = single.join(counts, "id", "left").join(groups, "id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("group", "id").alias("group")
    )
    out = rows.select("id", "key").join(single, "key", "left")
    group = F.coalesce("group", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), (group == F.col("id")).alias("kept"))


def block_links(dealt: DataFrame, least: float, dtype: str) -> DataFrame:
    """``id, links, peer`` of every vector with a link in a pair of blocks; peers connect what is linked."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("at").combine_chunks()
        second = table.column("second").to_numpy(zero_copy_only=False)
        ids, n = table.column("id").to_numpy(), table.column("n").to_numpy()
        x = unit(stack(table.column("vector").combine_chunks(), dtype))
        tree = table.column("tree").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        pair = table.column("pair")[0].as_py()
        a = np.flatnonzero(~second)
        b = a if pair["a"] == pair["b"] else np.flatnonzero(second)
        links, roots = np.zeros(len(ids), np.int64), Roots(len(ids))
        if len(a) and len(b):
            xa = x[a]
            xb = xa if a is b else x[b]
            for i, j in meet(xa, xb, tree[a], tree[b], least):
                i, j = a[i], b[j]
                if a is b:
                    i, j = i[i != j], j[i != j]
                links += np.bincount(i, n[j], len(ids)).astype(np.int64)
                if a is not b:
                    links += np.bincount(j, n[i], len(ids)).astype(np.int64)
                roots.join(i, j)
        at = np.flatnonzero(links)
        return pa.table({"id": ids[at], "links": links[at], "peer": ids[roots.flatten()[at]]})

    return dealt.groupBy("pair").applyInArrow(compare, "id long, links long, peer long")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings over the whole table."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
