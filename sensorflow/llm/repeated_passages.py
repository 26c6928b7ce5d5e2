"""Repeated passages by a sparse suffix array with its common-prefix interval tree.

A repeat is a string of at least ``LEAST`` bytes that occurs twice. Every window of
that length has an anchor: the place of its least-hashed ``SEED`` bytes. Equal windows
have their anchors in the same place, so only suffixes that start at an anchor are
needed, about one in forty.

1. Anchors whose seed bytes occur once anywhere are left out.
2. The others are dealt by seed, each with the text around it that its windows cover.
   Copies of the same surroundings are repeats as a whole, and are settled first.
3. The suffixes of a seed are sorted. A scan with a stack over the common prefix
   lengths of neighbours gives the intervals of suffixes that share a prefix. Within an
   interval the texts to the left are treated alike; a group is kept if it can be
   extended neither to the right nor to the left without losing an occurrence. These
   are the maximal repeats around the seed, with all their occurrences.

Occurrences after the first are then cut out of the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import ship_package
from sensorflow.sources.tables import read_table

LEAST = 100
SEED = 20
SEGMENT = 1 << 23  # bytes searched for anchors at once
PLACE = np.uint64((1 << 24) - 1)


def _segment_anchors(b: np.ndarray) -> tuple[np.ndarray, ...]:
    with np.errstate(over="ignore"):
        base, hashes = np.uint64(0x9E3779B97F4A7C15), {1: b.astype(np.uint64) + np.uint64(1)}
        power = base
        for m in (1, 2, 4, 8):
            hashes[2 * m] = hashes[m][:-m] * power + hashes[m][m:]
            power = power * power
            if m == 2:
                shift = power  # base ** 4
        h = hashes[16][: len(b) - SEED + 1] * shift + hashes[4][16 : 16 + len(b) - SEED + 1]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
    least = (h & ~PLACE) | np.arange(len(h), dtype=np.uint64)
    width, span = 1, LEAST - SEED + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    anchor = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return h[anchor[first]].view(np.int64), anchor[first], first, last + LEAST


def anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """``seed, place, from, to`` of each anchor; its windows cover the bytes from ``from`` to ``to``."""
    found = []
    for at in range(0, max(len(text) - LEAST + 1, 0), SEGMENT):
        part = np.frombuffer(text, np.uint8, min(len(text) - at, SEGMENT + LEAST - 1), at)
        seed, *places = _segment_anchors(part)
        found.append((seed, *(p + at for p in places)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(ordered: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """``(length, from, to)`` of all groups of two or more sorted strings that share a longest prefix."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(ordered) + 1):
        shared, start = common(ordered[i - 1], ordered[i]) if i < len(ordered) else -1, i - 1
        while stack and stack[-1][0] > shared:
            length, start = stack.pop()
            yield length, start, i
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, start))


def maximal_repeats(around: list[tuple[bytes, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """``(left, right, members)``: repeats from ``left`` bytes before the anchor to ``right`` after.

    ``around`` holds distinct texts with the place of the same anchor in each.
    """
    rights, lefts = [t[a:] for t, a in around], [t[:a][::-1] for t, a in around]
    order = sorted(range(len(around)), key=rights.__getitem__)
    for right, i, j in prefix_intervals([rights[x] for x in order]):
        members = sorted(order[i:j], key=lefts.__getitem__)
        for left, k, m in prefix_intervals([lefts[x] for x in members]):
            if left + right >= LEAST:
                after = {rights[x][right : right + 1] for x in members[k:m]}
                if len(after) > 1 or b"" in after:  # else a longer interval has them
                    yield left, right, members[k:m]


def shared_seeds(docs: DataFrame) -> DataFrame:
    """``id, seeds``: the seeds of a document's anchors that occur elsewhere too.

    Seeds that repeat within a batch are known to be shared; one of them goes on to
    meet those of other tasks, so a very common seed is not gathered in one task.
    """

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seeds = [anchors((t or "").encode("utf-8", "replace"))[0] for t in b.column(1).to_pylist()]
            ids = np.repeat(b.column(0).to_numpy(), [len(s) for s in seeds])
            seeds = np.concatenate([*seeds, np.zeros(0, np.int64)])
            order = np.lexsort((ids, seeds))
            seeds, ids = seeds[order], ids[order]
            first = np.diff(seeds, prepend=~seeds[:1]) != 0
            many = ~first | np.append(~first[1:], False)
            known = np.flatnonzero(many)
            for at, deal in ((np.flatnonzero(first), seeds), (known, ids * -0x61C8864680B583EB)):
                yield pa.RecordBatch.from_arrays([pa.array(deal[at]), pa.array(seeds[at]), pa.array(ids[at]), pa.array(np.full(len(at), at is known))], ["deal", "seed", "id", "known"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, ids, known = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        for b in batches:
            seeds = np.concatenate([seeds, b.column(0).to_numpy()])
            ids = np.concatenate([ids, b.column(1).to_numpy()])
            known = np.concatenate([known, b.column(2).to_numpy(zero_copy_only=False)])
            same = seeds[1:] == seeds[:-1]
            known[1:] |= same
            known[:-1] |= same
            out = np.flatnonzero(known[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(ids[out]), pa.array(seeds[out])], ["id", "seed"])
            seeds, ids, known = seeds[-1:], ids[-1:], known[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(ids[known]), pa.array(seeds[known])], ["id", "seed"])

    rows = docs.mapInArrow(emit, "deal long, seed long, id long, known boolean").repartition("deal").sortWithinPartitions("seed")
    return rows.select("seed", "id", "known").mapInArrow(meet, "id long, seed long").groupBy("id").agg(F.collect_set("seed").alias("seeds"))


def repeats(docs: DataFrame) -> DataFrame:
    """``repeat, id, from, to, first``: all occurrences of the maximal repeats around each seed.

    ``repeat`` names the repeated text by a hash; ``first`` marks the occurrence in
    the smallest id, and there the first. ``docs`` has ``id, text``.
    """

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, met = [], {}
            for doc, text, shared in sorted(zip(*(c.to_pylist() for c in b.columns), strict=True), key=lambda r: r[0]):
                if not shared:
                    continue
                raw = text.encode("utf-8", "replace")
                seed, place, start, end = anchors(raw)
                at = np.flatnonzero(np.isin(seed, np.array(shared, np.int64)))
                for s, a, i, j in zip(seed[at].tolist(), place[at].tolist(), start[at].tolist(), end[at].tolist(), strict=True):
                    around = raw[i:j]
                    if met.setdefault(around, (doc, i)) == (doc, i):
                        rows.append((s, s, around, doc, i, a - i, j - i))
                    else:  # an earlier copy is in this batch, so this one is not the first anywhere
                        rows.append(((doc * 7919 + i) % 2**62, xxhash.xxh3_64_intdigest(around) >> 1, None, doc, i, a - i, j - i))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["deal", "seed", "around", "id", "start", "anchor", "length"])

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        group: list[tuple] = []  # distinct surroundings of one seed, each where it occurs first
        current, copied = None, False

        def close() -> None:
            if len(group) > 1:
                for left, right, members in maximal_repeats([(t, a) for t, a, _, _ in group]):
                    places = [(group[x][2], group[x][3] + group[x][1] - left) for x in members]
                    text, anchor = group[members[0]][:2]
                    name, first = xxhash.xxh3_64_intdigest(text[anchor - left : anchor + right]) >> 1, min(places)
                    out.extend((name, doc, at, at + left + right, (doc, at) == first) for doc, at in places)

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * 5
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 4, pa.bool_()], strict=True)], ["repeat", "id", "from", "to", "first"])

        for b in batches:
            for seed, around, doc, start, anchor, length in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if around is None:
                    out.append((seed, doc, start, start + length, False))
                    continue
                if seed != current:
                    close()
                    group.clear()
                    current = seed
                if group and group[-1][0] == around:
                    name = xxhash.xxh3_64_intdigest(around) >> 1
                    if not copied:
                        out.append((name, group[-1][2], group[-1][3], group[-1][3] + length, True))
                    out.append((name, doc, start, start + length, False))
                    copied = True
                else:
                    group.append((around, anchor, doc, start))
                    copied = False
            yield batch()
        close()
        yield batch()

    rows = docs.join(shared_seeds(docs), "id", "left").select("id", "text", "seeds")  # as in the last join, so both share one exchange
    rows = rows.mapInArrow(emit, "deal long, seed long, around binary, id long, start long, anchor long, length long")
    rows = rows.repartition("deal").sortWithinPartitions("seed", "around", "id", "start").drop("deal")
    return rows.mapInArrow(settle, "repeat long, id long, from long, to long, first boolean")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, removed, kept``: each text's UTF-8 bytes without those that repeat earlier ones.

    A byte goes if it lies in ``LEAST`` bytes that also start earlier, in a document
    with a smaller id or before it in the same one; overlaps count, and everything
    is judged on the texts as given. ``removed`` holds the maximal runs taken out
    (from, to). A null text is empty. Ids are integers, one row each; other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    later = repeats(docs).filter("not first").groupBy("id").agg(F.collect_set(F.struct("from", "to")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("from", pa.int64()), ("to", pa.int64())])
        for b in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                raw = (text or "").encode("utf-8", "replace")
                merged: list[list[int]] = []
                for start, end in sorted((r["from"], r["to"]) for r in runs or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for r in merged for x in r), len(raw)]
                sizes.append(len(raw))
                removed.append([{"from": a, "to": z} for a, z in merged])
                kept.append(b"".join(raw[a:z] for a, z in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(run)), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    rows = docs.join(later, "id", "left").select("id", "text", "runs")
    return rows.mapInArrow(cut, "id long, n_bytes long, removed array<struct<from: long, to: long>>, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal takes out of each document, and a digest of what it keeps."""
    out = without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
