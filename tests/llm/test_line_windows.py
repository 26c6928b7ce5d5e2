"""Texts here are made up for the tests."""

import numpy as np

from sensorflow.llm import line_windows as lw


def brute_force(rows):
    """doc -> text after removal; ids are distinct."""
    seen, out = {}, {}
    for doc, text in sorted(rows):
        lines = (text or "").split("\n")
        for i in range(len(lines) - 2):
            key = tuple(s.strip(" ") for s in lines[i : i + 3])
            if any(key):
                seen.setdefault(key, (doc, i))
    for doc, text in rows:
        if text is None:
            out[doc] = None
            continue
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            key = tuple(s.strip(" ") for s in lines[i : i + 3])
            if any(key) and seen[key] < (doc, i):
                gone |= {i, i + 1, i + 2}
        out[doc] = "\n".join(s for i, s in enumerate(lines) if i not in gone)
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "\n".join(rng.choice(list("abc") + ["", " a"], rng.integers(1, 12)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n\n\n\n"), (103, "one\ntwo"), (104, "q\nr\ns\n" * 3000)]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, runs int, removed_runs string").repartition(5)
    got = {r.doc_id: r.text for r in lw.without_repeated_lines(df).collect()}
    assert got == brute_force(rows)
    assert got[104] == "q\nr\ns\n"


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "x\na\nb\nc")], "doc_id long, text string")
    assert sorted(r.text for r in lw.without_repeated_lines(df).collect()) == ["a\nb\nc", "a\nb\nc", "x"]
    assert lw.without_repeated_lines(df.limit(0)).count() == 0
