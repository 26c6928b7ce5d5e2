"""Conversations and trees here are made up for the tests."""

import hashlib

from sensorflow.llm import chat_trees as ct


def sha(s):
    return hashlib.sha256(s.encode()).hexdigest()


def test_round_trip_of_odd_conversations(spark):
    tricky = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "a\\\\<\\\\|b", "", None, "é<", "|x\n\ny"]
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(tricky)]
    rows += [(2, None, None, "b", "x"), (2, 1, "as\\n\nsis", "t", "x"), (2, 1, "as\\n\nsis", "t", "x"), (3, 1, "assistant", "z" * 100_000, "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step string")
    got = {r.conv_id: r for r in ct.conversation_digests(df).collect()}
    want = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        want.setdefault(c, []).append((role or "", text or ""))
    assert set(got) == set(want)
    for c, turns in want.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))
    assert ct.conversation_digests(df.limit(0)).count() == 0


def test_best_branches_of_a_tree(spark):
    # 1 -> 2 -> 4, 1 -> 3 -> 5 -> 6; 7 answers a missing message; 8 and 9 answer each other
    rows = [(1, 1, None, 1.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 2, 1.0), (1, 5, 3, 1.0), (1, 6, 5, None), (1, 7, 99, 0.5), (1, 8, 9, 9.0), (1, 9, 8, 9.0)]
    df = spark.createDataFrame(rows, "tree long, node long, parent long, score double")
    got = sorted((r.branch, r.step, r.node, r.branch_score) for r in ct.best_branches(df, None).collect())
    assert got == [(1, 0, 1, 7.0), (1, 1, 2, 7.0), (1, 2, 4, 7.0), (2, 0, 1, 3.0), (2, 1, 3, 3.0), (2, 2, 5, 3.0), (2, 3, 6, 3.0), (3, 0, 7, 0.5)]
    assert {r.branch for r in ct.best_branches(df, 1).collect()} == {1}
