"""Texts and domains here are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from sensorflow.llm import source_mixing as sm


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(6)
    p = rng.dirichlet([0.3, 0.3, 0.3], 2000)
    tokens = rng.integers(0, 500, 2000)
    df = spark.createDataFrame([(i, int(n), x.tolist()) for i, (n, x) in enumerate(zip(tokens, p, strict=True))], "doc_id long, tokens long, p array<double>")
    total = float(tokens.sum())
    targets = [0.6 * total, 0.3 * total, 0.1 * total]
    rows = sm.rates(df, targets).orderBy("doc_id").collect()
    rate = np.array([r.rate for r in rows])
    assert rate.min() >= 0
    assert np.allclose((tokens * rate) @ p, targets, rtol=2e-3)
    assert sm.rates(df.limit(0), targets).count() == 0


def test_mix_learns_domains_and_keeps_documents(spark):
    rng = np.random.default_rng(7)
    words = {"a": ["ant", "ape", "asp"], "b": ["bat", "bee", "boa"]}
    rows = [(i, " ".join(rng.choice(words["b" if i % 5 == 0 else "a"], 30)), "x") for i in range(500)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "bee " * 30_000, "x"), (902, "bee " * 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labelled = docs.filter("doc_id % 3 = 0 and doc_id < 500").withColumn("domain", F.when(F.col("doc_id") % 5 == 0, "b").otherwise("a"))
    got = sm.mix(docs, labelled, least=1.0).collect()
    assert len(got) == len(rows)
    assert all(r.domain == ("b" if r.doc_id % 5 == 0 else "a") for r in got if r.doc_id < 500)
    assert all(r.copies >= 1 for r in got)
    even = sm.mix(docs.filter("doc_id < 900"), labelled, weights={"a": 0.5, "b": 0.5}).groupBy("domain").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t")).collect()
    assert np.allclose([r.t for r in even], 7500, rtol=0.02)
    assert sm.mix(docs, labelled.limit(0)).filter("rate = 1").count() == len(rows)


def test_rates_meet_targets_of_domains_hard_to_tell_apart(spark):
    rows = [(i, 100, [0.55, 0.45] if i % 2 else [0.45, 0.55]) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, tokens long, p array<double>")
    got = sm.rates(df, [10_500.0, 9_500.0]).collect()
    assert np.allclose(sum(r.tokens * r.rate * np.array(r.p) for r in got), [10_500, 9_500], rtol=1e-3)
    far = sm.rates(df, [20_000.0, 0.0]).collect()  # no rates reach this
    assert all(np.isfinite(r.rate) and r.rate >= 0 for r in far)


def test_rare_domains_are_known(spark):
    rows = [(i, "bee boa" if i == 7 else "ant ape", "b" if i == 7 else "a") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = sm.fit_domains(docs, docs.select("doc_id", "domain"), examples=20)
    assert model.domains == ["a", "b"]
    assert np.argmax(model.soften(model.evidence(sm.hashed("bee boa")), 30.0)) == 1


def test_rates_equal_brute_force_least_squares(spark):
    rng = np.random.default_rng(8)
    p, tokens = rng.dirichlet([0.5, 0.5, 0.5], 60), rng.integers(1, 500, 60)
    df = spark.createDataFrame([(int(n), x.tolist()) for n, x in zip(tokens, p, strict=True)], "tokens long, p array<double>")
    targets = np.array([2.0, 0.9, 0.2]) * (tokens @ p)  # out of reach when no document may go

    def value(rate):
        return float((((tokens * rate) @ p - targets) ** 2 / targets).sum())

    rate, held = np.ones(60), tokens[:, None] * p
    for _ in range(3000):  # best rate of one document after the other
        for i, row in enumerate(held):
            miss = rate @ held - targets
            rate[i] = max(1.0, rate[i] - (row * miss / targets).sum() / (row**2 / targets).sum())
    got = np.array([r.rate for r in sm.rates(df, targets.tolist(), least=1.0).collect()])
    assert got.min() >= 1
    assert value(got) <= 1.02 * value(rate)
