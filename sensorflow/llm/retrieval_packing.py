"""Packing documents into training windows with their lexical neighbours.

Each task works through its documents in blocks of bounded size; a block is one
shard of the inverted index. Documents longer than a window fill whole windows on
their own. What is left of each becomes a BM25 index over token ids: a seed piece
asks for its best unused neighbours, which fill its window in order of score. The
last one is cut, and its rest is the next seed, so every window is full. The open
window of a block moves on to the next block; that of a task is cut into lengths
that are powers of two. No document is shuffled, and nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.word_ids import word_ids
from sensorflow.session import ship_package
from sensorflow.sources.tables import read_table

WINDOW = 2048
SEPARATOR = np.array([1], "<u4").tobytes()
K1, B = 1.2, 0.75


class ShardIndex:
    """BM25 over the pieces of one block; terms are token ids."""

    def __init__(self, pieces: list[np.ndarray], query_terms: int = 16):
        n = self.n = len(pieces)
        length = np.array([len(p) for p in pieces])
        key, tf = np.unique(np.concatenate(pieces).astype(np.int64) * n + np.repeat(np.arange(n), length), return_counts=True)
        term, self.piece = key // n, (key % n).astype(np.int32)
        df = np.bincount(term)
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        self.weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[self.piece] / length.mean()))
        self.start = np.concatenate([[0], np.cumsum(df)])
        shared = np.flatnonzero(df[term] > 1)  # a term of one piece finds no neighbour
        shared = shared[np.lexsort((df[term[shared]], self.piece[shared]))]
        self.terms, self.first = term[shared], np.searchsorted(self.piece[shared], np.arange(n + 1))
        self.query_terms = query_terms

    def neighbours(self, seed: int, unused: np.ndarray, most: int = 64) -> np.ndarray:
        """Unused pieces that share the seed's rarest terms, best first."""
        score = np.zeros(self.n)
        first = self.first[seed]
        for t in self.terms[first : min(self.first[seed + 1], first + self.query_terms)].tolist():
            a, b = self.start[t], self.start[t + 1]
            score[self.piece[a:b]] += self.weight[a:b]
        score *= unused
        best = np.argpartition(-score, most)[:most] if self.n > most else np.arange(self.n)
        best = best[score[best] > 0]
        return best[np.lexsort((best, -score[best]))]


class Packer:
    """Fills windows from pieces ``(doc id, start, ids, document's tokens)``."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.rows: list[tuple] = []
        self.open: list[tuple] = []  # of the window being filled
        self.room = window

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def put(self, piece: tuple) -> tuple | None:
        """Adds a piece to the open window; returns what did not fit."""
        doc, start, ids, total = piece
        self.open.append((doc, start, ids[: self.room], total))
        rest = (doc, start + self.room, ids[self.room :], total) if len(ids) > self.room else None
        self.room -= min(self.room, len(ids))
        if not self.room:
            self.close(self.open)
            self.open, self.room = [], self.window
        return rest

    def block(self, documents: list[tuple]) -> None:
        pieces = []
        for doc, start, ids, total in documents:
            whole = len(ids) - len(ids) % self.window
            for at in range(0, whole, self.window):
                self.close([(doc, start + at, ids[at : at + self.window], total)])
            if whole < len(ids):
                pieces.append((doc, start + whole, ids[whole:], total))
        if not pieces:
            return
        index, unused = ShardIndex([p[2] for p in pieces]), np.ones(len(pieces), bool)
        for seed in range(len(pieces)):
            if not unused[seed]:
                continue
            unused[seed] = False
            rest, at = self.put(pieces[seed]), seed
            while rest or self.open:
                if rest:
                    rest = self.put(rest)
                found = index.neighbours(at, unused)
                for at in found.tolist():
                    unused[at] = False
                    rest = self.put(pieces[at])
                    if rest or not self.open:
                        break
                if not rest and (not len(found) or not self.open):
                    break

    def finish(self) -> None:
        """Cuts the open window into sequences whose lengths are powers of two."""
        pieces, self.open = self.open[::-1], []
        left = sum(len(p[2]) for p in pieces)
        while left:
            size = 1 << (left.bit_length() - 1)
            left, part = left - size, []
            while size:
                doc, start, ids, total = pieces.pop()
                part.append((doc, start, ids[:size], total))
                if len(ids) > size:
                    pieces.append((doc, start + size, ids[size:], total))
                size -= len(part[-1][2])
            self.close(part)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, block_tokens: int = 3_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all sequences: ``id, start, length, doc_tokens, sequence_id, offset, ids``.

    A document is the ids of its text (null: empty) and the separator 1; each id
    lies in exactly one piece. ``start`` counts the document's ids before the
    piece, ``offset`` those of the sequence; ``ids`` holds unsigned little-endian
    32-bit integers. ``tokenizer`` is a file that every executor can read. Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        waiting, size, id_type = [], 0, None

        def rows() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(packer.rows), 4096):
                columns = zip(*packer.rows[at : at + 4096], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, *[pa.int64()] * 5, pa.binary()], strict=True)], names)
            packer.rows = []

        for b in batches:
            id_type = b.schema.field(0).type
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    ids = np.frombuffer(ids + SEPARATOR, "<u4")
                    waiting.append((doc, 0, ids, len(ids)))
                    size += len(ids)
                if size >= block_tokens:
                    packer.block(waiting)
                    waiting, size = [], 0
                    yield from rows()
        packer.block(waiting)
        packer.finish()
        yield from rows()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary").withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of all packed documents, with a checksum in place of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
