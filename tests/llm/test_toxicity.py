"""Texts and labels here are made up for the tests."""

import pickle
import tracemalloc
import weakref

import numpy as np
from pyspark.sql import functions as F
from sensorflow.llm import toxicity as tx


def unit_cosine(a, b, idf):
    def vector(c):
        v = np.zeros(len(idf))
        for t, n in c.items():
            v[t] = (1 + np.log(n)) * idf[t]
        return v / np.linalg.norm(v)

    return float(vector(a) @ vector(b))


def test_search_equals_brute_force():
    rng = np.random.default_rng(5)
    idf = rng.uniform(0.5, 3, 30)
    vectors = [{int(t): int(rng.integers(1, 4)) for t in rng.choice(30, rng.integers(1, 5), replace=False)} for _ in range(700)]
    flat = np.array([(i, t, n) for i, v in enumerate(vectors) for t, n in v.items()]).T
    index = tx.ExampleIndex(*flat, np.zeros(700), list(range(700)), idf, near=10)
    assert 0 < len(index.most) < 30
    for q, found in zip(vectors[:60], index.nearest(vectors[:60]), strict=True):
        got = [round(s, 9) for s, _ in found]
        want = sorted((round(unit_cosine(q, v, idf), 9) for v in vectors), reverse=True)[:10]
        assert got == [w for w in want if w > 0]


def test_index_is_built_in_little_memory():
    rng = np.random.default_rng(8)
    size = np.full(20_000, 50, np.int32)
    example = rng.integers(0, 5000, size.sum()).astype(np.int32)
    held = pickle.dumps(tx.LabelledExamples(np.arange(20_000), size, example, np.ones(len(example), np.int32), np.arange(5000) % 2.0, list(range(5000))))
    tracemalloc.start()
    try:
        kept = pickle.loads(held)
        now, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(kept.index.example) == len(example)
    assert most - now < 32 * len(example)


def test_index_keeps_a_few_bytes_for_each_word_of_an_example():
    rng = np.random.default_rng(8)
    size = np.full(20_000, 50, np.int32)
    example = rng.integers(0, 5000, size.sum()).astype(np.int32)
    held = tx.LabelledExamples(np.arange(20_000), size, example, rng.integers(1, 200, len(example)).astype(np.int32), np.arange(5000) % 2.0, list(range(5000)))
    index = pickle.loads(pickle.dumps(held)).index
    assert len(pickle.dumps(held)) < 5 * len(example)
    assert sum(x.nbytes for x in vars(index).values() if isinstance(x, np.ndarray)) < 5 * len(example)


def test_blocks_that_cannot_hold_a_near_example_are_passed_over():
    rng = np.random.default_rng(6)
    own = [{int(t): 1 for t in rng.choice(8, 6, replace=False) + 8 * (i // 512)} for i in range(4096)]
    flat = np.array([(i, t, n) for i, v in enumerate(own) for t, n in v.items()]).T
    idf = rng.uniform(0.5, 3, 64)
    index = tx.ExampleIndex(*flat, np.zeros(4096), list(range(4096)), idf, near=10)
    index.blocks[8:] = np.nan  # reading one of them would spoil the scores
    for i, found in zip(range(0, 512, 8), index.nearest(own[:512:8], skip=list(range(0, 512, 8))), strict=True):
        want = sorted((round(unit_cosine(own[i], v, idf), 9) for j, v in enumerate(own[:512]) if j != i), reverse=True)[:10]
        assert [round(s, 9) for s, _ in found] == want


def test_looking_up_words_keeps_none_of_them():
    held = pickle.loads(pickle.dumps(tx.LabelledExamples(np.arange(10), np.ones(10, np.int32), np.arange(10, dtype=np.int32), np.ones(10, np.int32), np.arange(10) % 2.0, list(range(10)))))
    tracemalloc.start()
    try:
        for i in range(100):
            held.terms([" ".join(f"w{i}x{k}" for k in range(1000))])
        assert tracemalloc.get_traced_memory()[0] < 2e6
    finally:
        tracemalloc.stop()


def test_scores_held_out_documents(spark):
    rng = np.random.default_rng(1)
    plain, bad = [f"w{i}" for i in range(300)], ["nasty", "vile", "rotten"]
    rows, labels = [], []
    for i in range(400):
        words = list(rng.choice(plain, 40)) + (list(rng.choice(bad, 3)) if i % 4 == 0 else [])
        rows.append((i, " ".join(rng.permutation(words)), "x", 0.5))
        labels.append((i, int(i % 4 == 0) if i % 50 else None))
    rows += [(1000, None, "x", 0.5), (1001, "", "x", 0.5), (1002, "Vile " * 50_000, "x", 0.5), (1002, "Vile " * 50_000, "x", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string, score double")
    marked = spark.createDataFrame(labels, "doc_id long, toxic int").filter(~tx.held_out())
    model = tx.fit(docs, marked)
    assert model.examples.value.vocabulary.hashes.tolist() == sorted(map(tx.word_hash, [*plain, *bad]))
    got = [(r.doc_id, r.score) for r in tx.score(docs, model).collect()]
    assert len(got) == len(rows)
    assert all((s >= 0.5) == (i % 4 == 0) for i, s in got if i < 1000)
    found = dict(got)
    assert found[1000] == found[1001] < 0.5 < found[1002]
    assert tx.score(docs, tx.fit(docs, marked.limit(0))).filter("score is null").count() == 0
    assert tx.score(docs.limit(0), tx.fit(docs.limit(0), marked)).count() == 0


def test_finds_toxic_documents_of_a_small_language(spark):
    rng = np.random.default_rng(3)
    insults = [f"malo{i}" for i in range(24)]
    rows, labels = [], []
    for i in range(3000):
        small = i % 10 == 0
        toxic = i % 100 == 0 if small else i % 10 == 1
        words = list(rng.choice([f"{'es' if small else 'en'}{k}" for k in range(300)], 40))
        rows.append((i, " ".join(words + (list(rng.choice(insults if small else ["nasty", "vile"], 5)) if toxic else []))))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = tx.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int").filter(~tx.held_out()))
    small = docs.filter(tx.held_out() & (F.col("doc_id") % 10 == 0))
    got = {r.doc_id: r.score >= 0.5 for r in tx.score(small, model).collect()}
    assert len(got) > 40 and got == {i: i % 100 == 0 for i in got}
