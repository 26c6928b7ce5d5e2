"""Quality scores: held-out accuracy, odd texts, and tables without examples."""

import random

import pytest

from sensorflow.llm import compression_quality as cq
from sensorflow.sources.tables import read_table


def made_up(seed, bad):
    rng = random.Random(seed)
    words = [rng.choice(["river", "stone", "market", "quiet", "garden", "window", "letter", "morning"]) + rng.choice(["", "s", "ly"]) for _ in range(rng.randint(20, 200))]
    return " ".join(w.upper() + "$$" for w in words) if bad else " ".join(words) + "."


def test_learns_from_few_examples_and_handles_odd_texts(spark):
    rows = [(i, made_up(i, i % 4 == 0), "x") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(3, 1), (205, None), (9999, 1)], "doc_id long, quality int")
    model = cq.fit(docs, labels)
    odd = spark.createDataFrame([(-1, None, ""), (-2, "", ""), (-3, "ok", ""), (None, "$$ " * 200_000, ""), (-3, "ok", "")], docs.schema)
    found = {}
    for r in cq.score(docs.unionByName(odd), model).collect():
        assert 0 <= r.score <= 1
        assert found.setdefault(r.doc_id, r.score) == r.score
    assert len(found) == 244
    assert all((found[i] >= 0.5) == (i % 4 != 0) for i in range(200, 240))
    assert found[-1] == found[-2]


@pytest.mark.parametrize("labelled", [[], [(1, 1)], [(1, None)]])
def test_without_examples_of_both_labels(spark, labelled):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = cq.fit(docs, spark.createDataFrame(labelled, "doc_id long, quality int"))
    share = 0.75 if labelled == [(1, 1)] else 0.5
    assert [r.score for r in cq.score(docs, model).collect()] == [share, share]
    assert cq.score(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels").filter("quality is not null").select("doc_id", "quality")
    rows = cq.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 100 and sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.04
