"""Texts here are made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from sensorflow.llm import repeated_passages as rp


def brute_force(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - rp.LEAST + 1):
            w = raw[i : i + rp.LEAST]
            if w in seen:
                gone[i : i + rp.LEAST] = True
            seen.add(w)
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        out[doc] = (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def digests(df):
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"])
    rows = rp.without_repeats(df).select("doc_id", "n_bytes", removed, F.size("removed"), F.sha2("kept", 256)).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    letters = list("abcdé ")
    shared = ["".join(rng.choice(letters, n)) for n in (60, 99, 100, 130, 400, 900)]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(rng.integers(1, 6)):
            p = shared[rng.integers(6)] if rng.random() < 0.6 else "".join(rng.choice(letters, rng.integers(1, 200)))
            cut = rng.integers(0, 30)
            parts.append(p[cut:] if rng.random() < 0.5 else p[: len(p) - cut])
        rows.append((i, "".join(parts)))
    rows += [(200, None), (201, ""), (202, "x" * 99), (203, "x" * 5000), (204, "xy" * 400), (205, "y" + "x" * 150), (206, rows[5][1]), (207, rows[5][1])]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, removed string").repartition(5)
    assert digests(df) == brute_force(rows)
    assert rp.without_repeats(df.limit(0)).count() == 0


def test_ids_of_64_bits(spark):
    rng = np.random.default_rng(13)
    text = "".join(rng.choice(list("abcdefgh"), 500))
    rows = [(i, text) for i in (-(2**63), -5, 4 * 10**18, 4 * 10**18 + 1, 2**63 - 1)]
    assert digests(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)) == brute_force(rows)


def test_repeats_are_maximal_groups_with_all_occurrences(spark):
    rng = np.random.default_rng(12)
    passage = "".join(rng.choice(list("abcdefgh"), 120))
    rows = [(i, "<" + str(i) * 3 + passage + str(i) * 3 + ">") for i in range(3)]
    found = rp.repeats(spark.createDataFrame(rows, "id long, text string")).collect()
    longest = {(r.id, r["from"], r.to, r.first) for r in found if r.to - r["from"] == 120}
    assert longest == {(i, 4, 124, i == 0) for i in range(3)}


def test_prefix_intervals():
    assert sorted(rp.prefix_intervals([b"a", b"ab", b"abc", b"abd", b"b"])) == [(0, 0, 5), (1, 0, 4), (2, 1, 4)]
