"""Quality scores from how well a text compresses with good and with bad writing.

One zstandard dictionary is trained on labelled good text and one on bad text. A text
is compressed piece by piece with each of them: good writing shrinks more with the
good dictionary. The difference in size per byte is the only input of the score; a
logistic curve, fitted on labelled documents that no dictionary has seen, turns it into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.scratch import Scratch
from sensorflow.session import ship_package
from sensorflow.sources.tables import read_table

EXAMPLES = 12_000  # labelled documents used at most
PIECES = 10_000  # pieces of text that a dictionary is trained on at most
PIECE = 1_000  # bytes compressed at a time
DICTIONARY = 64_000  # bytes of a dictionary
TYPICAL = 60  # bytes of typical text added to each text, which steady short ones


def pieces(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "replace")
    return [raw[at : at + PIECE] for at in range(0, len(raw), PIECE)]


def train_dictionary(samples: Sequence[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY]


class SizeDifference:
    """Compressed sizes of texts with the bad dictionary less those with the good one."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries = good, bad
        self.good, self.bad = map(self.compressor, self.dictionaries)

    def __reduce__(self) -> tuple:
        return SizeDifference, self.dictionaries

    @staticmethod
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(content)
        held.precompute_compress(level=3)
        return zstandard.ZstdCompressor(level=3, dict_data=held, write_content_size=False, write_dict_id=False)

    def of(self, text: str | None) -> tuple[int, int]:
        """The difference in bytes, and the size of the text."""
        cut = pieces(text)
        return sum(len(self.bad.compress(p)) - len(self.good.compress(p)) for p in cut), sum(map(len, cut))


class QualityModel:
    """Probability that a text is good; without examples of both labels, their share of good ones."""

    def __init__(self, difference: SizeDifference | None, share: float, found: Sequence[tuple[int, int, int]] = ()):
        self.difference, self.share, self.typical = difference, share, 0.0
        if difference is None:
            return
        label, gain, size = np.array(found, float).reshape(-1, 3).T
        if len(label):
            self.typical = float(np.median(gain / np.maximum(size, 1)))
        self.curve = logistic_curve(self.per_byte(gain, size), label)

    def per_byte(self, gain: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (gain + TYPICAL * self.typical) / (size + TYPICAL)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        if self.difference is None:
            return np.full(len(texts), self.share)
        gain, size = np.array([self.difference.of(t) for t in texts], float).reshape(-1, 2).T
        slope, start = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * self.per_byte(gain, size) + start, -30, 30)))


def logistic_curve(x: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and start of the logistic curve nearest to the labels, by Newton steps.

    A small penalty on the slope keeps it finite where the labels part cleanly.
    """
    middle, width = (x.mean(), x.std() or 1.0) if len(x) else (0.0, 1.0)
    inputs = np.stack([(x - middle) / width, np.ones(len(x))], axis=1)
    weights, penalty = np.zeros(2), np.diag([0.01, 1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - label) + penalty @ weights
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + penalty, slope)
        weights = weights - step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
    return float(weights[0] / width), float(weights[1] - weights[0] * middle / width)


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """Fit on at most ``examples`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad); rows with a null label or without
    a document are left out, and repeated ids count once. Half of the examples train the
    dictionaries in tasks, the other half fits the curve. The driver receives the two
    dictionaries and three numbers per example.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = Scratch(spark, "quality").keep(sample.withColumn("trains", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for label, text in zip(*(c.to_pylist() for c in b.columns), strict=True):
                found = pieces(text)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.int32()), pa.array(found, pa.binary())], ["label", "piece"])

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"label": [rows["label"].iloc[0]], "dictionary": [train_dictionary(sorted(rows["piece"]))]})

    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("piece"), "piece")
    cut_up = sample.filter("trains").select("label", "text").mapInArrow(cut, "label int, piece binary")
    few = cut_up.withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= PIECES)
    trained = dict(few.select("label", "piece").groupBy("label").applyInPandas(train, "label int, dictionary binary").collect())
    good, total = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    share = (good + 0.5) / (total + 1)
    if len(trained) < 2:
        return QualityModel(None, share)
    difference = SizeDifference(bytes(trained[1]), bytes(trained[0]))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            gain, size = np.array([difference.of(t) for t in b.column(1).to_pylist()], np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(gain), pa.array(size)], ["label", "gain", "size"])

    found = sample.filter("not trains").select("label", "text").mapInArrow(measure, "label int, gain long, size long")
    return QualityModel(difference, share, [tuple(r) for r in found.collect()])


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for every row, from its whole text alone.

    Null and empty texts score like typical text. Repeated rows stay; other columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(held.value.score(b.column(1).to_pylist()))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by checksum of the id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; those held out show how well the model does."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score(docs, fit(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
