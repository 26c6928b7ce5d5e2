"""Groups of spelling variants: rare words that differ from a common one by one letter.

The words of a vocabulary are arranged in tries by how often each group of letters
occurs in them, one group per level. Replacing, adding or dropping one letter raises at
most one of these counts and lowers at most one, each by one. A depth-first search from
the root therefore follows the counts of a word with a surplus and a deficit of one to
spend, and compares the few words at the leaves it reaches letter by letter.

A trie holds the words whose first counts fall into its bucket. A word searches the
buckets that its allowance can reach, so no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.scratch import Scratch
from sensorflow.session import ship_package

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Letters counted together, rare ones in larger groups; all other letters form the last group.
GROUPS = ("e", "t", "n", "h", "a", "i", "o", "r", "s", "dl", "ucm", "fgpwyb")
ROUTED = 4  # levels that decide the bucket of a word
BUCKET = 20_000  # words in a trie, on average at most

Counts = tuple[int, ...]


def letter_counts(word: str) -> Counts:
    found = [sum(map(word.count, group)) for group in GROUPS]
    return *found, len(word) - sum(found)


def within_allowance(counts: Counts) -> Iterator[Counts]:
    """``counts``, then those with one more somewhere, and with one less after that.

    Of two different words one always finds the other this way, the other never finds it
    back, unless their counts are equal.
    """
    yield counts
    for i, n in enumerate(counts):
        more = (*counts[:i], n + 1, *counts[i + 1 :])
        yield more
        for j in range(i + 1, len(counts)):
            if counts[j]:
                yield (*more[:j], counts[j] - 1, *more[j + 1 :])


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


class CountTrie:
    """Words by successive letter counts."""

    def __init__(self) -> None:
        self.root: dict = {}

    def add(self, word: str, n: int) -> None:
        *path, last = letter_counts(word)
        node = self.root
        for count in path:
            node = node.setdefault(count, {})
        node.setdefault(last, []).append((word, n))

    def near(self, word: str) -> Iterator[tuple[str, int]]:
        """Words one letter away that this word finds; see :func:`within_allowance`."""
        counts, half = letter_counts(word), (len(word) - 1) // 2
        start, end = word[:half], word[len(word) - half :]  # one of them survives any single change
        open_nodes = [(self.root, 0, 0, 0)]
        while open_nodes:
            node, level, surplus, deficit = open_nodes.pop()
            if level == len(counts):
                level_ground = not surplus
                for w, n in node:
                    if (w.startswith(start) or w.endswith(end)) and (w > word or not level_ground) and one_letter_apart(w, word):
                        yield w, n
                continue
            n = counts[level]
            if n in node:
                open_nodes.append((node[n], level + 1, surplus, deficit))
            if not surplus and n + 1 in node:
                open_nodes.append((node[n + 1], level + 1, 1, deficit))
            if surplus and not deficit and n - 1 in node:
                open_nodes.append((node[n - 1], level + 1, surplus, 1))


def word_counts(docs: DataFrame, shortest: int = 6, text_col: str = "text") -> DataFrame:
    """``word, n``: runs of at least ``shortest`` Latin letters in whole texts, and how often they occur.

    Only A to Z are lower-cased. Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"({LETTERS}{{{shortest},}})"), F.lit(1))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: every two of the distinct ``word, n`` that are one letter apart, once."""
    spark = words.sparkSession
    ship_package(spark)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), words.count() // BUCKET + 1)

    def bucket(counts: Counts) -> int:
        return crc32(repr(counts).encode()) % buckets

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for word, n in zip(*(c.to_pylist() for c in b.columns), strict=True):
                first = letter_counts(word)[:ROUTED]
                out.append((bucket(first), False, word, n))
                out += [(k, True, word, n) for k in set(map(bucket, within_allowance(first)))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [()] * 4, routed.types, strict=True)], schema=routed)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, members in groupby(rows, key=lambda r: r[0]):
            trie, out = CountTrie(), []
            for _, asks, word, n in members:
                if not asks:
                    trie.add(word, n)
                    continue
                out += [(word, n, w, m) for w, m in trie.near(word)]
                if len(out) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], schema=pairs)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], schema=pairs)

    routed = pa.schema([("bucket", pa.int64()), ("asks", pa.bool_()), ("word", pa.string()), ("n", pa.int64())])
    pairs = pa.schema([("a", pa.string()), ("n_a", pa.int64()), ("b", pa.string()), ("n_b", pa.int64())])
    sent = words.select("word", "n").mapInArrow(route, "bucket long, asks boolean, word string, n long")
    dealt = sent.repartition(buckets, "bucket").sortWithinPartitions("bucket", "asks")
    return dealt.mapInArrow(search, "a string, n_a long, b string, n_b long")


def spelling_variants(docs: DataFrame, least: int = 5, dominance: int = 5, shortest: int = 6, text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``docs`` that occurs ``least`` times.

    A word's form is the most frequent of the words one letter away (the first in code
    point order on a tie), if it occurs at least ``dominance`` times as often; else
    null. ``root`` is the last word on the way from form to form. Texts may repeat, be
    null or empty; a table without words gives an empty result.
    """
    keep = Scratch(docs.sparkSession, "spelling").keep
    words = keep(word_counts(docs, shortest, text_col).filter(F.col("n") >= least))
    ends = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("n_b").alias("m"), F.col("b").alias("other")), F.struct(F.col("b").alias("word"), F.col("n_a").alias("m"), F.col("a").alias("other"))))
    near = near_words(words).select(ends.alias("e")).select("e.*").groupBy("word")
    near = near.agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "other")).alias("top"))
    strong = -F.col("top.m") >= dominance * F.col("n")
    out = keep(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(strong, F.col("top.other")).alias("form"), F.when(strong, -F.col("top.m")).alias("form_n"),
        )
    )
    # Forms grow more frequent at every step, so the ways are short and have no rings.
    up, moved = keep(out.filter("form is not null").select("word", F.col("form").alias("root"))), True
    while moved:
        on = up.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = keep(up.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        up, moved = longer.select("word", "root"), not longer.filter("moved").isEmpty()
    return out.join(up, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
