"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter
from itertools import product

from sensorflow.llm import spelling_variants as sv


def apart(a, b):
    """One letter inserted, deleted or replaced, by trying all places."""
    short, long = sorted((a, b), key=len)
    if len(long) == len(short):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts, least, dominance, shortest):
    lower = str.maketrans(sv.UPPER, sv.LOWER)
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    n = {w: k for w, k in n.items() if k >= least}
    near = {w: [v for v in n if apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= dominance * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def rows(df):
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeté") for _ in range(rng.randint(3, 6))) for _ in range(150)]
    texts = [" ".join(w.upper() if rng.random() < 0.2 else w for w in rng.choices(words, [1 / (i + 1) for i in range(150)], k=80)) for _ in range(60)]
    texts += [None, "", "9 % ×", "x" * 50_000 + "1" + "x" * 50_001, *["lonely-words"] * 6]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = rows(sv.spelling_variants(docs, least=1, dominance=2, shortest=3))
    want = brute_force(texts, 1, 2, 3)
    assert got == want and any(r[1] and r[1] != r[2] for r in want)


def test_thresholds_ties_and_chains(spark):
    said = {"letters": 125, "lettres": 5, "letterz": 25, "lettersz": 5, "planes": 25, "planet": 25, "plane": 9, "planex": 5, "planez": 4, "ANTÉNNA": 5, "anténna": 20, "anténn": 5}
    docs = spark.createDataFrame([(" ".join([w] * k),) for w, k in said.items()], "text string")
    found = {r.word: r for r in sv.spelling_variants(docs).collect()}
    assert (found["lettersz"].form, found["letterz"].form, found["letterz"].root) == ("letters", "letters", "letters")
    assert (found["planex"].form, found["planex"].n_near) == ("planes", 2)
    assert "planez" not in found and "plane" not in found
    assert (found["antÉnna"].form, found["anténn"].form, found["anténn"].form_n) == (None, None, None)
    assert sv.spelling_variants(docs.limit(0)).count() == 0


def test_each_pair_is_found_once_from_one_side():
    words = ["".join(w) for size in (2, 3, 4) for w in product("eéx", repeat=size)]
    trie = sv.CountTrie()
    for w in words:
        trie.add(w, 1)
    found = Counter(frozenset((w, v)) for w in words for v, _ in trie.near(w))
    assert found == Counter(frozenset((a, b)) for a in words for b in words if a < b and apart(a, b))
    for w in words:
        reach = set(sv.within_allowance(sv.letter_counts(w)))
        assert all(sv.letter_counts(v) in reach for v, _ in trie.near(w))
