"""Manifests and proofs against a plain recomputation of all trees."""

from hashlib import sha256

from pyspark.sql import functions as F

from sensorflow.llm import merkle_manifest as mm
from sensorflow.sources.tables import read_table

COLUMNS = ["doc_id", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, lang string, n_chars int, text string, leaf string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def levels_of(hashes):
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        out += [level[at ^ 1]] if at ^ 1 < len(level) else []
        at //= 2
    return out


def expected(rows):
    """Per row: its id, leaf, subroot, root and the hash of its proof."""
    groups = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"], leaf_of(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([x[2] for x in sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2]))]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])
    out = []
    for k, g in enumerate(names):
        for at, (_, key, leaf) in enumerate(sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2]))):
            out.append((key, leaf, trees[g][-1][0], top[-1][0], h(*siblings(trees[g], at), *siblings(top, k))))
    return out


def test_odd_rows(spark):
    rows = [(i, "en", i, "tëxt" * (i % 5), "x") for i in range(11)]
    rows += [(20, None, None, None, "x"), (21, "", 0, "", "x"), (22, "zz", 1, "one", "x"), (23, "é", 1, "1:a-", "x"), (5, "en", 7, "same id", "x")]
    rows += [(30, "de", 1, "copy", "x")] * 2 + [(None, "de", 1, "no id", "x")] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    known = mm.manifest(docs, COLUMNS, "doc_id", "lang")
    found = mm.verify(docs, known).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found]
    assert sorted(got, key=str) == sorted(expected([r.asDict() for r in docs.collect()]), key=str)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_a_part_of_the_rows_some_changed_or_unknown(spark):
    docs = spark.createDataFrame([(i, "en" if i % 3 else "fr", i, f"text {i}", "") for i in range(50)], SCHEMA)
    known = mm.manifest(docs, COLUMNS, "doc_id", "lang")
    part = docs.filter("doc_id % 7 = 0").withColumn("text", F.when(F.col("doc_id") == 14, "text 15").otherwise(F.col("text")))
    found = {r.doc_id: r for r in mm.verify(part.unionByName(docs.limit(1).withColumn("doc_id", F.lit(99).cast("long"))), known).collect()}
    assert {k for k, r in found.items() if not r.verified} == {14, 99}
    assert found[99].root is None and found[14].folded_root != found[14].root == found[7].root


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, "en", 1, "a", "")], SCHEMA)
    row = mm.verify(one, mm.manifest(one, COLUMNS, "doc_id", "lang")).collect()[0]
    assert row.root == row.subroot == row.leaf and row.proof == [] and row.proof_sha256 == h("") and row.verified
    none = mm.manifest(one.limit(0), COLUMNS, "doc_id", "lang")
    assert none.nodes.count() == 0 and mm.verify(one.limit(0), none).count() == 0
    assert [r.verified for r in mm.verify(one, none).collect()] == [False]


def test_trees_of_several_blocks(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents")
    found = mm.verify(docs, mm.manifest(docs, COLUMNS, "doc_id", "lang")).collect()
    assert all(r.verified for r in found)
    got = sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found)
    assert got == sorted(expected([r.asDict() for r in docs.collect()]))


def test_fewest_missing_nodes():
    assert mm.missing_nodes(8, [0, 1, 2]) == [(0, 3), (2, 1)]
    assert mm.missing_nodes(5, [4]) == [(2, 0)]
    assert mm.missing_nodes(1, [0]) == [] and mm.missing_nodes(4, range(4)) == []
