"""Mixing documents to target weights of domains they belong to only in part.

A classifier learned from a labelled table gives every document a probability for
each domain. Each document then gets a rate, its expected number of copies, so that
the domains' expected token totals meet their targets in the least-squares sense.
Projected gradient steps find the rates. A step is one number per domain, so each task
works out its rates from the steps taken so far, and only the domains' totals reach the
driver.
"""

from __future__ import annotations

import logging
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.remembered import remembered
from sensorflow.session import checkpoint_root, ship_package
from sensorflow.sources.tables import read_table

EXAMPLES = 8_000  # labelled documents learned from, about
RARE = 200  # of them for each domain, if it has as many
BUCKETS = 1 << 15  # hashed words
TOKENS = re.compile(r"\w+|[^\w\s]").findall


class Buckets(dict):
    """Word to hash bucket; a bounded store of words already hashed."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word.lower().encode("utf-8", "replace")) % BUCKETS
        return bucket


def hashed(text: str | None) -> np.ndarray:
    words = TOKENS(text or "")
    return np.fromiter(map(remembered(Buckets).__getitem__, words), np.int32, len(words))


class DomainModel:
    """Naive Bayes over hashed words, softened to be right about its own certainty."""

    def __init__(self, domains: list[str], examples: Sequence[tuple[str, np.ndarray]], sizes: Sequence[int]):
        """``sizes`` counts all labelled documents of each domain, of which ``examples`` are a part."""
        self.domains = domains
        at = {d: i for i, d in enumerate(domains)}
        counts, seen, tests = np.full((BUCKETS, len(domains)), 0.1), np.zeros(len(domains), int), []
        for d, words in examples:
            k = at[d]
            if seen[k] % 2:
                tests.append((k, words))
            else:
                np.add.at(counts[:, k], words, 1)
            seen[k] += 1
        self.logs = np.log(counts / counts.sum(0)).astype(np.float32)
        size = np.array(sizes) + 1.0
        self.prior, self.sharpness = np.log(size / size.sum()), 1.0
        share = size / np.maximum(seen, 1)  # examples of a rare domain stand for fewer documents
        tests = [(k, self.evidence(words)) for k, words in tests]

        def loss(sharpness: float) -> float:
            return -sum(share[k] * np.log(self.soften(e, sharpness)[k]) for k, e in tests)

        if tests:
            self.sharpness = min((0.0, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0), key=loss)

    def evidence(self, words: np.ndarray) -> np.ndarray:
        return self.logs[words].mean(0, dtype=float) if len(words) else np.zeros(len(self.domains))

    def soften(self, evidence: np.ndarray, sharpness: float) -> np.ndarray:
        z = self.prior + sharpness * evidence
        p = np.exp(z - z.max()) + 1e-9
        return p / p.sum()


def fit_domains(docs: DataFrame, labelled: DataFrame, examples: int = EXAMPLES) -> DomainModel:
    """Learn from the ``text`` of ``docs`` whose ``doc_id`` has a ``domain`` in ``labelled``.

    About ``examples`` documents are chosen by a hash of the id, and more of the domains
    that would have fewer than ``RARE``; only the chosen ids go to the texts. Every domain
    of ``labelled`` is known. Rows with a null domain are left out; without any row there
    is one domain, "all".
    """

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = [hashed(t).astype("<i4").tobytes() for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(packed, pa.binary())], ["domain", "words"])

    ship_package(docs.sparkSession)
    rows = labelled.filter("domain is not null").select("doc_id", "domain")
    sizes = {r.domain: r.n for r in rows.groupBy("domain").agg(F.count("*").alias("n")).orderBy("domain").collect()}
    if not sizes:
        return DomainModel(["all"], [], [0])
    total = sum(sizes.values())
    share = F.create_map(*[F.lit(x) for d, n in sizes.items() for x in (d, max(examples / total, RARE / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.filter(chance < share[F.col("domain")]).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text")
    found = texts.mapInArrow(shorten, "domain string, words binary").collect()
    return DomainModel(list(sizes), [(r.domain, np.frombuffer(r.words, "<i4")) for r in found], list(sizes.values()))


def memberships(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, tokens, p``: the number of words and marks of each text, and a probability per domain."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        for b in batches:
            words = [hashed(t) for t in b.column(1).to_pylist()]
            p = [m.soften(m.evidence(w), m.sharpness) for w in words]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([len(w) for w in words], pa.int64()), pa.array(p, pa.list_(pa.float64()))], ["id", "tokens", "p"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, tokens long, p array<double>").withColumnRenamed("id", id_col)


class RateSteps:
    """The steps taken so far, from which the rate of any document follows."""

    def __init__(self, start: np.ndarray, least: float):
        self.start, self.least = start, least
        self.moves: list[np.ndarray] = []
        self.momentum: list[float] = []

    def rates(self, p: np.ndarray, momentum: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Rates of documents with the probabilities ``p``, and where the next step starts from."""
        rate = before = np.maximum(self.least, 1 + p @ self.start)
        if self.moves:
            for move, m in zip((p @ np.array(self.moves).T).T, self.momentum, strict=True):
                before, rate = rate, np.maximum(self.least, rate + m * (rate - before) + move)
        return rate, rate + momentum * (rate - before)


def rates(members: DataFrame, targets: Sequence[float], least: float = 0.0, steps: int = 200, near: float = 1e-3) -> DataFrame:
    """``members`` with the column ``rate``, at least ``least``.

    Minimises the sum of squared misses of the domains' totals, each divided by its
    target. It starts from the smallest change of all rates that would meet the targets
    if rates had no lower bound; then each accelerated gradient step, projected onto that
    bound, takes one pass over the table. Stops when every total is within ``near`` of its
    target or the misses shrink no further; the greatest miss left is logged. A table
    without tokens keeps rate 1.
    """
    members = members.drop("rate")
    targets = np.array(targets, float)
    n = len(targets)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def summed(part: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """Sum over all documents of what ``part`` makes of their tokens and probabilities."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for b in batches:
                if b.num_rows:
                    total += part(b.column(0).to_numpy().astype(float), matrix(b.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["k", "total"])

        out = np.zeros(size)
        for r in members.select("tokens", "p").mapInArrow(run, "k int, total double").groupBy("k").agg(F.sum("total").alias("t")).collect():
            out[r.k] = r.t
        return out

    found = summed(lambda tokens, p: np.concatenate([tokens @ p, ((p * tokens[:, None]).T @ p).ravel()]), n + n * n)
    now, shared = found[:n], found[n:].reshape(n, n)
    if not now.any():
        return members.withColumn("rate", F.lit(1.0))
    weight = 1 / np.maximum(targets, 1e-3 * max(targets.sum(), 1) / n)
    pace = 1 / np.linalg.eigvalsh(np.sqrt(weight)[:, None] * shared * np.sqrt(weight)).max()
    taken = RateSteps(np.linalg.lstsq(shared, targets - now, rcond=1e-9)[0], least)
    values, age = [], 0

    while True:
        momentum = age / (age + 3)

        def totals(tokens: np.ndarray, p: np.ndarray, momentum: float = momentum) -> np.ndarray:
            return np.concatenate([(tokens * r) @ p for r in taken.rates(p, momentum)])

        found = summed(totals, 2 * n)
        now, ahead = found[:n], found[n:]
        missed = float(np.max(np.abs(now - targets) / np.maximum(targets, 1)))
        values.append(float(weight @ (now - targets) ** 2))
        if missed <= near or len(values) > steps or (len(values) > 10 and values[-1] > 0.999 * values[-10]):
            break
        if len(values) > 1 and values[-1] > values[-2]:  # momentum carried it too far
            age, momentum, ahead = 0, 0.0, now
        taken.moves.append(pace * weight * (targets - ahead))
        taken.momentum.append(momentum)
        age += 1
    if missed > near:
        logging.getLogger(__name__).warning("token totals miss their targets by up to %.2g of the target", missed)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = matrix(b.column("p")) if b.num_rows else np.zeros((0, n))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(taken.rates(p)[0])], [*b.schema.names, "rate"])

    return members.mapInArrow(finish, T.StructType([*members.schema, T.StructField("rate", T.DoubleType())]))


def smoothed_targets(members: DataFrame, domains: int, power: float = 0.7) -> list[float]:
    """Targets in proportion to the domains' sizes to a power below 1, none below its size.

    Small domains gain weight, and meeting the targets never takes a document out.
    """
    found = members.select("tokens", F.posexplode("p").alias("k", "p")).groupBy("k").agg(F.sum(F.col("tokens") * F.col("p")).alias("n")).collect()
    sizes = np.zeros(domains)
    for r in found:
        sizes[r.k] = r.n
    shares = np.maximum(sizes, 1) ** power
    return (shares * np.max(sizes / shares)).tolist()


def mix(docs: DataFrame, labelled: DataFrame, power: float = 0.7, least: float = 0.0, weights: dict[str, float] | None = None) -> DataFrame:
    """``doc_id, tokens, domain, rate, copies`` for every row of ``docs``.

    ``labelled`` has ``doc_id, domain``. ``weights`` gives target shares by
    domain name, of as many tokens as there are (a domain not named: 0); without it
    the targets are :func:`smoothed_targets`. ``domain`` is the likeliest one;
    ``copies`` rounds the rate up or down by a hash of the id, so that it is right
    on average. Null and empty texts have no tokens and the prior's probabilities.
    """
    checkpoint_root(docs.sparkSession)
    model = fit_domains(docs, labelled)
    members = memberships(docs, model).checkpoint()
    if weights is None:
        targets = smoothed_targets(members, len(model.domains), power)
    else:
        total = members.agg(F.sum("tokens")).first()[0] or 0
        targets = [total * weights.get(d, 0.0) / sum(weights.values()) for d in model.domains]
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    best = F.element_at(F.array(*[F.lit(d) for d in model.domains]), F.array_position("p", F.array_max("p")).cast("int"))
    return rates(members, targets, least).select("doc_id", "tokens", best.alias("domain"), "rate", F.floor(F.col("rate") + chance).alias("copies"))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` of labelled documents: language and quality, such as ``en-1``."""
    marked = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    domain = F.concat_ws("-", F.coalesce("lang", F.lit("?")), F.col("quality").cast("string"))
    return docs.select("doc_id", "lang").join(marked, "doc_id").groupBy("doc_id").agg(F.min(domain).alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that even out languages and quality classes over all documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return mix(docs, labelled_domains(docs, labels))
