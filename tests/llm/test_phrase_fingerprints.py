"""Texts here are made up for the tests."""

import numpy as np

from sensorflow.llm import phrase_fingerprints as pf


def plain_phrases(text):
    known, out, at = set(), [], 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end] in known:
            end += 1
        known.add(text[at:end])
        out.append(text[at:end])
        at = end
    return out


def test_phrases_equal_the_plain_parse():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 300, 3000):
        text = "".join(rng.choice(list("abé "), n))
        ends = pf.phrase_ends(text)
        assert [text[a:b] for a, b in zip([0, *ends], ends, strict=False)] == plain_phrases(text)
        head = [e for e in ends if e <= n // 2]
        assert pf.phrase_ends(text[: n // 2] + "bba", head) == pf.phrase_ends(text[: n // 2] + "bba")


def test_likeness_is_exact_for_small_sets_and_orders_others(spark):
    a, b = "abcabcd", "abxabcd"
    pa, pb = set(plain_phrases(a)), set(plain_phrases(b))
    assert pf.likeness(pf.signature(a), pf.signature(b)) == len(pa & pb) / len(pa | pb)
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(400)]
    one, two = " ".join(rng.choice(words, 500)), " ".join(rng.choice(words, 500))
    half = one[: len(one) // 2] + two[: len(two) // 2]
    s = pf.signature
    assert pf.likeness(s(one), s(half)) > pf.likeness(s(one), s(two)) + 0.1
    df = spark.createDataFrame([(1, one, "x"), (2, one, "x"), (2, one, "x"), (3, None, "x"), (4, "", "x"), (5, "z" * 200_000, "x")], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r.fingerprint for r in pf.fingerprints(df).collect()}
    assert got[1] == got[2] and got[3] == got[4] == "" and pf.likeness(pf.decode(got[1]), s(one)) == 1
    assert pf.fingerprints(df.limit(0)).count() == 0
