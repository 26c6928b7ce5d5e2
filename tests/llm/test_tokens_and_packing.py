"""Texts here are made up for the tests."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from sensorflow.llm import retrieval_packing as rp
from sensorflow.llm import token_counts as tc
from sensorflow.llm.word_ids import WordIds

ODD = ["It's a don't  x\ty\r\n", "ΣΑΣ İstanbul ﬁn", "<|endoftext|> a<|startoftext|>b", "日本語 テキスト。", "a\x1cb é ́x", "x" * 5000, "", None, "  ", "12 3,4 5.6.", "é,è. naïve;", "𓀀𓀀 ₿", "word. word, word"]


def test_word_ids_equal_plain_encoding():
    encoder = WordIds(rp.default_tokenizer())
    texts = [t or "" for t in ODD]
    for text, ids in zip(texts * 2, encoder.encode(texts) + encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_counts_equal_the_unigram_tokenizer(spark):
    import sentencepiece
    from tokenizers import Tokenizer, models

    sp = sentencepiece.SentencePieceProcessor(model_file=tc.default_vocabulary())
    vocabulary = [(sp.id_to_piece(i), sp.get_score(i)) for i in range(sp.get_piece_size())]
    whole = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    texts = [t for t in ODD if t is None or "<|" not in t] + ["the tokenizer splits unbelievably long-winded words  again"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    got = {r.doc_id: r.n_tokens for r in tc.token_counts(df, tc.default_vocabulary()).collect()}
    want = {i: len(whole.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}
    assert got == want


def test_ties_take_the_longest_last_piece():
    counter = tc.PieceCounter({"a": -1.0, "aa": -2.0, "aaa": -3.0, "▁": 0.0})
    assert counter.count("aaa") == 2  # the space mark, then one piece
    assert counter.count("b") == 2  # an unknown character counts its bytes


def test_packing_loses_no_token(spark):
    texts = [*ODD, *[f"copy of one text {i % 3} " * (40 * i) for i in range(60)]]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)
    rows = rp.pack(df, rp.default_tokenizer(), window=256, block_tokens=5000).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    encoder = WordIds(rp.default_tokenizer())
    assert set(docs) == set(range(len(texts)))
    for i, ids in enumerate(encoder.encode([t or "" for t in texts])):
        parts = sorted(docs[i], key=lambda r: r.start)
        assert b"".join(bytes(p.ids) for p in parts) == ids + rp.SEPARATOR
        assert all(p.doc_tokens == len(ids) // 4 + 1 and p.length == len(p.ids) // 4 for p in parts)
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        ends = np.cumsum([0] + [p.length for p in parts])
        assert [p.offset for p in parts] == ends[:-1].tolist()
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert rp.pack(df.limit(0), rp.default_tokenizer()).count() == 0


def test_neighbours_share_rare_terms():
    pieces = [np.array(p, "<u4") for p in ([5, 6, 7, 1], [9, 9, 8, 1], [5, 6, 8, 1], [3, 4, 1])]
    found = rp.ShardIndex(pieces).neighbours(0, np.array([False, True, True, True]))
    assert found[0] == 2
