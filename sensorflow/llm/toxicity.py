"""Toxicity scores from the nearest labelled examples.

A document is compared with a bounded sample of labelled documents by exact cosine
over all of its words. A word weighs its TF-IDF, raised by how far its spread over the
two labels departs from chance, so insults of a small language count although few
documents hold them. Rare words are looked up in an inverted index. For common words
the index keeps their greatest weight in each block of examples; only blocks that can
still hold one of the nearest examples are compared in full. The votes of the nearest
examples count by their similarity, and a calibration fitted on the sample turns the
vote into a probability.

Tasks build the index and cast the votes of the calibration. Words are known by 63-bit
hashes, so what passes through the driver is small integers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.remembered import forget
from sensorflow.llm.scratch import Scratch
from sensorflow.session import ship_package
from sensorflow.sources.tables import read_table

EXAMPLES = 20_000  # labelled documents used at most
COMMON = 0.08  # share of the examples from which on a term is bounded by block
BLOCK = 256  # examples in a block
BATCH = 128  # texts compared at a time
PART = 1 << 18  # postings weighed at a time
WORDS = re.compile(r"\w+").findall


def word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) >> 1


class Vocabulary:
    """The words of the examples, by their hashes. No word is remembered, so a process stays small."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes

    def terms(self, words: Collection[str]) -> np.ndarray:
        """Number of the term of each word, -1 if no example holds it."""
        found = np.fromiter(map(word_hash, words), np.int64, len(words))
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[at] == found, at, -1)


class ExampleIndex:
    """Unit TF-IDF vectors of examples: posting lists for rare terms, blocks with upper bounds for common ones.

    Built from the ``count`` of each ``term`` in each ``example``. The bounds are close
    if examples that follow each other are alike. Posting lists keep counts in few bytes,
    since every Python worker holds an index; weights follow from them when they are needed.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, count: np.ndarray, labels: np.ndarray, ids: list, idf: np.ndarray, near: int = 25):
        self.labels, self.ids, self.idf, self.near = labels, ids, idf, near
        if (term[1:] < term[:-1]).any():
            order = np.argsort(term, kind="stable")
            example, term, count = example[order], term[order], count[order]
        n, size = len(ids), np.bincount(term, minlength=len(idf))
        common = size > COMMON * n
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.blocks = np.zeros((-(-n // BLOCK), int(common.sum()), BLOCK))
        rare = int(size[~common].sum())
        counts = np.unique(count)
        self.frequency = 1 + np.log(counts.astype(float))
        self.example, self.count = np.zeros(rare, np.min_scalar_type(n)), np.zeros(rare, np.min_scalar_type(len(counts)))
        # Every task that asks for neighbours builds this index, so it goes in parts that need little memory.
        parts = [slice(at, at + PART) for at in range(0, len(term), PART)]

        length, done = np.zeros(len(self.blocks) * BLOCK), 0
        for part in parts:
            np.add.at(length, example[part], (self.frequency[np.searchsorted(counts, count[part])] * idf[term[part]]) ** 2)
        self.scale = 1 / np.sqrt(np.where(length > 0, length, 1))
        for part in parts:
            e, t, c = example[part].astype(np.intp), term[part], np.searchsorted(counts, count[part])
            at = self.column[t]
            known = at >= 0
            self.blocks[e[known] // BLOCK, at[known], e[known] % BLOCK] = self.frequency[c[known]] * idf[t[known]] * self.scale[e[known]]
            end = done + len(e) - int(known.sum())
            self.example[done:end], self.count[done:end], done = e[~known], c[~known], end
        self.most = self.blocks.max(2, initial=0).T
        self.start = np.concatenate([[0], np.cumsum(np.where(common, 0, size))])

    def unit(self, counts: dict[int, int], unseen: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text; ``unseen`` is the squared length of its words without a term."""
        terms = np.fromiter(counts, np.int32, len(counts))
        w = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[terms]
        return terms, w / np.sqrt(w @ w + unseen) if len(w) else w

    def scores(self, units: list[tuple[np.ndarray, np.ndarray]], near: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarity of each text to each example, and the least that one of its ``near`` best can have.

        Exact from that value on, never too high below it.
        """
        q = np.zeros((len(units), self.blocks.shape[1]))
        out = np.zeros((len(units), len(self.blocks), BLOCK))
        for k, (terms, weights) in enumerate(units):
            at = self.column[terms]
            q[k, at[at >= 0]] = weights[at >= 0]
            a, size = self.start[terms], self.start[terms + 1] - self.start[terms]
            if total := int(size.sum()):
                at = np.arange(total) + np.repeat(a - np.cumsum(size) + size, size)
                found = np.bincount(self.example[at], self.frequency[self.count[at]] * np.repeat(weights * self.idf[terms], size), out[k].size)
                out[k] = (found * self.scale).reshape(-1, BLOCK)
        bound = out.max(2) + q @ self.most

        def complete(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(0)):
                rows = np.flatnonzero(wanted[:, block])
                out[rows, block] += q[rows] @ self.blocks[block]

        first = np.argsort(-bound, 1)[:, :4]
        wanted = np.zeros(bound.shape, bool)
        np.put_along_axis(wanted, first, True, 1)
        complete(wanted)
        found = np.take_along_axis(out, first[:, :, None], 1).reshape(len(units), -1)
        least = np.partition(found, -near)[:, -near] if found.shape[1] > near else np.zeros(len(units))
        least = least - 1e-9
        complete(~wanted & (bound >= least[:, None]))
        return out.reshape(len(units), -1), least

    def nearest(self, texts: Sequence[dict[int, int]], skip: Sequence[int] | None = None, unseen: Sequence[float] | None = None) -> list[list[tuple[float, int]]]:
        """``(similarity, example)`` of the examples nearest to each text, best first, ties by position.

        ``skip`` names one example per text that is left out.
        """
        units = [self.unit(c, u) for c, u in zip(texts, unseen or [0.0] * len(texts), strict=True)]
        out = []
        for k, (score, least) in enumerate(zip(*self.scores(units, self.near + (skip is not None)), strict=True)):
            if skip is not None:
                score[skip[k]] = 0
            best = np.flatnonzero(score >= max(least, np.finfo(float).tiny))
            best = best[np.lexsort((best, -score[best]))][: self.near]
            out.append(list(zip(score[best].tolist(), best.tolist(), strict=True)))
        return out


def term_weights(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """IDF of each term, times 1 plus the likelihood ratio statistic of its counts per label."""
    df, n = toxic + clean, n_toxic + n_clean

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    share = df / n
    ratio = part(toxic, n_toxic * share) + part(clean, n_clean * share) + part(n_toxic - toxic, n_toxic * (1 - share)) + part(n_clean - clean, n_clean * (1 - share))
    return np.log1p(n / df) * (1 + 2 * np.maximum(ratio, 0))


class LabelledExamples:
    """What tasks need to find and ask the nearest examples; sent as small integers, indexed on arrival."""

    def __init__(self, hashes: np.ndarray, size: np.ndarray, example: np.ndarray, count: np.ndarray, labels: np.ndarray, ids: list):
        """``hashes`` of the words, ascending; each is in ``size`` of the examples, ``count`` times."""
        example, count = (x.astype(np.min_scalar_type(x.max(initial=0))) for x in (example, count))
        self.state = hashes, size, example, count, labels, ids

    def __getstate__(self) -> tuple:
        return self.state

    def __setstate__(self, state: tuple) -> None:
        forget()  # the index needs the room that words of earlier steps take
        hashes, size, example, count, labels, ids = state
        term = np.repeat(np.arange(len(hashes), dtype=np.int32), size)
        toxic = np.zeros(len(hashes))
        for at in range(0, len(term), PART):
            np.add.at(toxic, term[at : at + PART], labels[example[at : at + PART]])
        weights = term_weights(toxic, size - toxic, int(labels.sum()), int(len(labels) - labels.sum()))
        self.unseen = float(weights[size == size.min()].mean())  # a new word weighs as much as the rarest known ones
        self.vocabulary, self.prior = Vocabulary(hashes), prior(labels)
        self.index = ExampleIndex(example, term, count, labels, ids, weights)

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Similarity-weighted share of toxic neighbours; the prior votes as one distant example."""
        total = sum(s for s, _ in near)
        return (0.25 * self.prior + sum(s * self.index.labels[i] for s, i in near)) / (0.25 + total) if near else self.prior

    def terms(self, texts: Sequence[str | None]) -> tuple[list[dict[int, int]], list[float]]:
        """For each text the counts of its known words, and the squared length of the others."""
        counts = [Counter(WORDS((t or "").lower())) for t in texts]
        words = list(set().union(*counts))
        term = dict(zip(words, self.vocabulary.terms(words).tolist(), strict=True))
        known, unseen = [], []
        for c in counts:
            found = dict(zip(map(term.__getitem__, c), c.values(), strict=True))
            new = np.array([n for w, n in c.items() if term[w] < 0]) if found.pop(-1, 0) else np.zeros(0)
            known.append(found)
            unseen.append(float(np.sum((1 + np.log(new)) ** 2)) * self.unseen**2)
        return known, unseen


def prior(labels: np.ndarray) -> float:
    return float((labels.sum() + 0.5) / (len(labels) + 2))


class ToxicityModel:
    """Scores texts in tasks; holds the calibration and a handle to the examples, if there are any."""

    def __init__(self, examples: Broadcast | None, share: float, votes: Iterable[tuple[float, int, int]] = ()):
        """``votes`` lists each leave-one-out vote with how many examples got it and how many of them are toxic.

        The calibration is a monotone regression of the labels on the votes, in groups of like votes.
        """
        self.examples, self.prior = examples, share
        pools: list[list[float]] = []
        for vote, many, toxic in sorted(votes):
            pools.append([vote * many, toxic, many])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                v, y, n = pools.pop()
                pools[-1] = [pools[-1][0] + v, pools[-1][1] + y, pools[-1][2] + n]
        self.knots = np.array([[v / n, (y + 0.5) / (n + 1)] for v, y, n in pools] or [[0.0, 0.0], [1.0, 1.0]])

    def score(self, texts: pa.Array) -> list[tuple[float, list[tuple]]]:
        """For each text a score from 0 to 1, and the nearest examples as ``(id, similarity, label)``."""
        if self.examples is None:
            return [(self.prior, [])] * len(texts)
        held, out = self.examples.value, []
        for at in range(0, len(texts), BATCH):
            known, unseen = held.terms(texts[at : at + BATCH].to_pylist())
            for near in held.index.nearest(known, unseen=unseen):
                score = float(np.interp(held.vote(near), *self.knots.T)) if near else self.prior
                out.append((score, [(held.index.ids[i], s, int(held.index.labels[i])) for s, i in near[:3]]))
        return out


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Fit on at most ``examples`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, toxic``; rows with a null label or without a text are
    left out. Examples with the same most frequent words lie next to each other in the
    index, which mostly means those of one language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sample = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sorted((-n, word_hash(w)) for w, n in Counter(WORDS((t or "").lower())).items()) for t in b.column(2).to_pylist()]
            lists = [pa.array([[w for _, w in f[:2]] for f in found], pa.list_(pa.int64())), pa.array([[w for _, w in f] for f in found], pa.list_(pa.int64())), pa.array([[-n for n, _ in f] for f in found], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *lists], ["doc_id", "toxic", "lead", "word", "n"])

    keep = Scratch(spark, "toxicity").keep
    counted = keep(sample.mapInArrow(words, f"doc_id {kind}, toxic int, lead array<long>, word array<long>, n array<int>"))
    known = counted.select("doc_id", "toxic").orderBy("lead", "doc_id").toArrow()
    ids, marks = known["doc_id"].to_pylist(), known["toxic"].to_numpy().astype(float)
    places = spark.createDataFrame(list(zip(ids, range(len(ids)), strict=True)), f"doc_id {kind}, example int")
    placed = counted.join(F.broadcast(places), "doc_id")

    def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
        if parts:
            word, example, n = map(np.concatenate, zip(*parts, strict=True))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            arrays = word[first], np.diff(np.append(first, len(word))).astype(np.int32), example, n
            yield pa.RecordBatch.from_arrays([pa.array([int(word[0])]), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)], ["first", "word", "size", "example", "n"])

    pairs = placed.select("example", F.explode(F.arrays_zip("word", "n")).alias("w")).select("w.word", "example", "w.n")
    ordered = pairs.repartitionByRange("word").sortWithinPartitions("word", "example")
    parts = sorted(ordered.mapInArrow(postings, "first long, word binary, size binary, example binary, n binary").collect())
    if not parts:
        return ToxicityModel(None, prior(marks))
    arrays = [np.concatenate([np.frombuffer(p[k], t) for p in parts]) for k, t in ((1, np.int64), (2, np.int32), (3, np.int32), (4, np.int32))]
    held = spark.sparkContext.broadcast(LabelledExamples(*arrays, marks, ids))

    def votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        for b in batches:
            for at in range(0, b.num_rows, BATCH):
                example, toxic, word, n = (c.to_pylist() for c in b.slice(at, BATCH).columns)
                texts = [dict(zip(np.searchsorted(m.vocabulary.hashes, w).tolist(), k, strict=True)) for w, k in zip(word, n, strict=True)]
                found = [m.vote(near) for near in m.index.nearest(texts, skip=example)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), pa.array(toxic, pa.int32())], ["vote", "toxic"])

    cast = placed.filter("size(word) > 0").select("example", "toxic", "word", "n").repartition("example").mapInArrow(votes, "vote double, toxic int")
    sums = cast.groupBy("vote").agg(F.count("*").alias("many"), F.sum("toxic").alias("toxic")).collect()
    return ToxicityModel(held, prior(marks), map(tuple, sums))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, evidence`` for every row, from its text alone.

    Null and empty texts, and texts that share no word with an example, get the toxic
    share of the examples, a quarter without any example. The examples are bounded by
    the fit, so each task may hold them. Repeated rows stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    near = f"array<struct<doc_id: {kind}, similarity: double, label: int>>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = model.score(b.column(1))
            ids = b.schema.field(0).type
            evidence = pa.array([[dict(zip(("doc_id", "similarity", "label"), x, strict=True)) for x in e] for _, e in out], pa.list_(pa.struct([("doc_id", ids), ("similarity", pa.float64()), ("label", pa.int32())])))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([s for s, _ in out], pa.float64()), evidence], ["id", "score", "evidence"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, score double, evidence {near}").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``least`` or more; columns stay as they are."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        return pa.array([s for s, _ in model.score(text)], pa.float64())

    return docs.filter(scored(F.col(text_col)) < least)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; those held out show how well the model does."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score(docs, fit(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
