"""Vectors here are made up for the tests."""

import numpy as np
import pytest

from sensorflow.llm import vector_links as vl
from sensorflow.llm.components import connected_components


def brute_force(rows, least):
    def cosine(a, b):
        if any(v is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v) for v in (a, b)) or len(a) != len(b):
            return -2
        return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))

    ids = [i for i, *_ in rows]
    near = {i: {j for j, b, *_ in rows if i != j and cosine(a, b) >= least} for i, a, *_ in rows}
    out = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vl, "BLOCK", 40)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6))
    x = np.concatenate([rng.normal(size=(150, 6)), *[c + rng.normal(size=(20, 6)) * s for c, s in zip(centres, np.linspace(0.05, 0.5, 12), strict=True)]])
    rows = [(i, [float(v) for v in np.float32(a)], 1) for i, a in enumerate(x)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(30)]
    rows += [(2000, None, 1), (2001, [], 1), (2002, [0.0] * 6, 1), (2003, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2004, [float("nan")] * 6, 1), (2005, [float("inf")] * 6, 1), (2006, [1.0, 2.0], 1), (2007, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vl.linked_vectors(df).collect()}
    assert got == brute_force(rows, 0.9)
    assert vl.linked_vectors(df.limit(0)).count() == 0


def test_traversal_finds_every_pair():
    rng = np.random.default_rng(9)
    x = vl.unit(np.repeat(rng.normal(size=(60, 8)), 5, 0) + rng.normal(size=(300, 8)) * 0.2)
    tree = vl.cover(x)
    for level, radius in enumerate(vl.RADII):
        assert (vl.apart(np.einsum("ij,ij->i", x, x[tree[:, level]])) <= radius + 1e-3).all()
    assert all(set(tree[:, i]) <= set(tree[:, i + 1]) for i in range(len(vl.RADII) - 1))
    for least in (0.5, 0.9):
        pairs = {(i, j) for a, b in vl.meet(x[:150], x[150:], vl.cover(x[:150]), vl.cover(x[150:]), least) for i, j in zip(a, b, strict=True)}
        assert pairs == set(zip(*np.nonzero(x[:150] @ x[150:].T >= least), strict=True))


@pytest.mark.parametrize("cosine", [0.9000001, 0.900001, 0.9002])
def test_links_just_above_the_threshold(cosine):
    """Two near copies on either side, of which only the nearer ones link."""
    rng = np.random.default_rng(10)
    x = vl.unit(rng.normal(size=(300, 64)))
    side = rng.normal(size=x.shape)
    side = vl.unit(side - np.einsum("ij,ij->i", side, x)[:, None] * x)

    def turned(angle):
        return np.cos(angle) * x + np.sin(angle) * side

    angle, little = np.arccos(cosine), 3e-4
    a, b = np.concatenate([turned(-little), x]), np.concatenate([turned(angle + little), turned(angle)])
    found = [np.stack(p, 1) for p in vl.meet(a, b, vl.cover(a), vl.cover(b), 0.9)]
    pairs = set(map(tuple, np.concatenate(found).tolist())) if found else set()
    assert pairs == set(zip(*map(np.ndarray.tolist, np.nonzero(a @ b.T >= 0.9)), strict=True)) and len(pairs) >= 300


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 150)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(51)} | {i: 100 for i in range(100, 150)} | {150: 150, 200: 150}
    assert got == want
