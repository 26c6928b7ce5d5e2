"""Exact token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts a text into vocabulary pieces of the greatest summed
score. Only the number of pieces is wanted here: an Aho-Corasick automaton names
every piece that ends at a position, and dynamic programming keeps the best score
and its piece count. Ties go to the longest last piece; a character without a piece
of its own scores ten less than the worst piece and counts as its UTF-8 bytes. These
are the tokenizer's own rules.

No piece holds a space mark after another character, so a text falls apart at its
spaces and each distinct word is solved once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import ship_package
from sensorflow.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def load_pieces(path: str) -> dict[str, float]:
    """The text pieces of a SentencePiece file with their scores."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=path)
    return {
        sp.id_to_piece(i): sp.get_score(i)
        for i in range(sp.get_piece_size())
        if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
    }


class PieceCounter(dict):
    """Maps a word, with its leading space marks, to its piece count."""

    def __init__(self, pieces: dict[str, float], stored: int = 500_000):
        import ahocorasick

        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        whole = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.words = re.compile(r"(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.stored = stored

    def solve(self, word: str) -> int:
        n = len(word)
        best, count = [0.0] + [None] * n, [0] * (n + 1)
        single = [False] * n
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.matches.iter(word):
            ends[end].append(match)
            single[end] |= match[0] == 1
        for end in range(n):
            top, pieces = None, 0
            for length, score in sorted(ends[end], reverse=True):
                total = best[end + 1 - length] + score
                if top is None or total > top:
                    top, pieces = total, count[end + 1 - length] + 1
            if not single[end] and (top is None or best[end] + self.unknown > top):
                top, pieces = best[end] + self.unknown, count[end] + len(word[end].encode("utf-8", "replace"))
            best[end + 1], count[end + 1] = top, pieces
        return count[n]

    def __missing__(self, word: str) -> int:
        n = self.solve(word)
        if len(word) < 64:
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > self.stored:
            self.clear()
        return sum(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))


_counters: dict[str, PieceCounter] = {}


def piece_counter(path: str) -> PieceCounter:
    """One counter per Python worker and vocabulary file."""
    if path not in _counters:
        _counters[path] = PieceCounter(load_pieces(path))
    return _counters[path]


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens`` for every row; null and empty texts have 0 tokens.

    ``vocabulary`` is the path of a SentencePiece file that every executor can
    read. Repeated rows and ids stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([counter.count(t) for t in b.column(1).to_pylist()], pa.int64())], ["id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(count, f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long")
    return out.withColumnRenamed("id", id_col)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, for planning token budgets."""
    return token_counts(read_table(spark, data_dir, "documents"), default_vocabulary())
