"""Fingerprints of documents from their Lempel-Ziv phrases.

A text is parsed into dictionary phrases: each is the longest known phrase with one
more character. Texts that compress well together have many phrases in common, so
the least hashes of a text's phrase set form its signature, and two signatures
estimate the shared part of both sets.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import ship_package

SIZE = 64  # least hashes kept
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def phrase_ends(text: str, head: Sequence[int] = ()) -> list[int]:
    """End positions of the phrases of ``text``, in order.

    Every prefix of a known phrase is known, so the search starts at the last
    phrase's length and moves up or down from there. ``head`` may give the first
    ends, known from a text that begins alike.
    """
    ends = list(head)
    known = {text[a:b] for a, b in zip([0, *ends], ends, strict=False)}
    start, size, n = ends[-1] if ends else 0, 1, len(text)
    add, done = known.add, ends.append
    while start < n:
        end = start + size
        phrase = text[start:end]
        if phrase in known:
            while phrase in known and end < n:
                end += 1
                phrase = text[start:end]
        else:
            shorter = phrase[:-1]
            while shorter and shorter not in known:
                phrase = shorter
                shorter = phrase[:-1]
        add(phrase)
        size = len(phrase)
        start += size
        done(start)
    return ends


class Powers:
    """Powers of the hash base and its inverse modulo 2**64, as long as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x)])) for x in (BASE, INVERSE))
        return self.up[:n], self.down[:n]


_powers = Powers()


def signature(text: str | None, ends: list[int] | None = None, size: int = SIZE) -> np.ndarray:
    """The ``size`` least 32-bit hashes of the text's phrase set, ascending."""
    if not text:
        return np.zeros(0, "<u4")
    ends = np.array(phrase_ends(text) if ends is None else ends)
    starts = np.concatenate([[0], ends[:-1]])
    up, down = _powers.upto(len(text))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up)])
    h = (total[ends] - total[starts]) * down[starts]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((h >> np.uint64(32)).astype("<u4"))[:size]


def likeness(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated shared part of two phrase sets; 1 for two empty texts."""
    least = np.union1d(a, b)[:size]
    return float(np.isin(least, np.intersect1d(a, b, True)).mean()) if len(least) else 1.0


def encode(sig: np.ndarray) -> str:
    return base64.b64encode(sig.astype("<u4").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` for every row; a null text counts as empty.

    Equal texts have equal fingerprints. Repeated rows stay; other columns are
    ignored. Compare two fingerprints with ``likeness(decode(a), decode(b))``.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([encode(signature(t)) for t in b.column(1).to_pylist()], pa.string())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint string").withColumnRenamed("id", id_col)
