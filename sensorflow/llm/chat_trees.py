"""Chat formatting of reply trees.

Messages form trees: each names the message it answers. Self-joins that double
the jump length each time find, for every message, its ancestors and the summed
score of its path to the root, so a thread of n messages takes log2(n) joins. The
best-scored root-to-leaf branches of each tree are then written as one
conversation each::

    <|im_start|>role
    text<|im_end|>

Control strings inside a text are escaped: every ``<``, any backslashes, ``|`` in a
row gets one more backslash, which is taken off again on reading. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.scratch import Scratch
from sensorflow.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role stays on one line: backslash and newline become ``\\b`` and ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def best_branches(nodes: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths.

    ``nodes`` has ``tree, node, parent, score``; (tree, node) is unique. Returns
    ``tree, branch, step, node, branch_score``: branch 1 has the greatest summed
    score (ties: smaller leaf), step counts from 0 at the root. ``branches=None``
    keeps all. A parent that is null or missing makes its child a root; a null
    score counts 0; messages on a cycle, or below one, have no root and no path.
    """
    keep = Scratch(nodes.sparkSession, "branches").keep
    base = nodes.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    known = base.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    level = keep(
        base.join(known, ["tree", "parent"], "left")
        .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "total", F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"))
    )
    parents = level.select("tree", F.col("up").alias("node")).filter("node is not null").distinct()
    leaves = level.join(parents, ["tree", "node"], "left_anti").select("tree", "node")
    most, levels, reach = level.count(), [], 1
    while reach <= most and not level.filter("up is not null").isEmpty():
        levels.append((reach, level.filter("up is not null").select("tree", "node", "up")))
        above = level.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("t2"), F.col("depth").alias("d2"))
        further = level.filter("up is not null").join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("up2").alias("up"),
            (F.col("total") + F.coalesce("t2", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("d2", F.lit(0))).alias("depth"),
        )
        level = keep(level.filter("up is null").unionByName(further))  # paths that end here are done
        reach *= 2
    paths = level.filter("up is null").join(leaves, ["tree", "node"])
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    paths = paths.withColumn("branch", F.row_number().over(order).cast("long"))
    if branches is not None:
        paths = paths.filter(F.col("branch") <= branches)
    steps = paths.select("tree", "branch", F.col("total").alias("branch_score"), "node", F.col("depth").alias("step"))
    for reach, jump in reversed(levels):  # long jumps first, so that few rows pass through many joins
        here = F.struct("node", "step")
        there = F.struct(F.col("up").alias("node"), (F.col("step") - reach).alias("step"))
        steps = (
            steps.join(jump, ["tree", "node"], "left")
            .select("tree", "branch", "branch_score", F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("s"))
            .select("tree", "branch", "branch_score", "s.node", "s.step")
        )
    return steps


def format_threads(messages: DataFrame, branches: int | None = 1, learn: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen branch of each reply tree.

    ``messages`` has ``tree, node, parent, role, text, score``; other columns are
    ignored. Null roles and texts count as empty; of rows that repeat a (tree,
    node) the least is used. Returns ``tree, branch, branch_score, formatted,
    loss_spans``: the byte ranges (start, length) of the UTF-8 text that a model
    learns from, one for each text of role ``learn``. One conversation is one
    value and must fit in a task's memory.
    """
    one = messages.groupBy("tree", "node").agg(F.min(F.struct("parent", "role", "text", "score")).alias("m"))
    one = Scratch(messages.sparkSession, "messages").keep(one.select("tree", "node", "m.*"))
    shown = one.select(
        "tree", "node",
        F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == learn, F.lit(False)).alias("learned"),
    )
    steps = best_branches(one, branches).join(shown, ["tree", "node"])
    before = Window.partitionBy("tree", "branch").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("head") + F.octet_length("body") + len(END)
    start = F.coalesce(F.sum(size.cast("long")).over(before), F.lit(0)) + F.octet_length("head")
    steps = steps.withColumn("start", start)
    turns = F.array_sort(F.collect_list(F.struct("step", "start", "learned", F.concat("head", "body", F.lit(END)).alias("turn"), F.octet_length("body").cast("long").alias("length"))))
    return (
        steps.groupBy("tree", "branch").agg(F.first("branch_score").alias("branch_score"), turns.alias("t"))
        .select(
            "tree", "branch", "branch_score",
            F.array_join(F.transform("t", lambda x: x["turn"]), "").alias("formatted"),
            F.transform(F.filter("t", lambda x: x["learned"]), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss_spans"),
        )
    )


def parse_formatted(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, unescaped."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda x, i: i > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 1 - len(END))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined without a gap."""
    raw = F.encode(formatted, "UTF-8")
    pieces = F.transform(spans, lambda s: unescape(F.decode(F.substr(raw, (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8")))
    return F.array_join(pieces, "")


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Conversations stored by turn, as reply trees in which each turn answers the one before.

    Turns are ordered by ``turn`` (null first), then role and text, so repeated
    and tied rows all stay, in a fixed order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what reading the output back gives.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.
    """
    done = format_threads(linear_threads(conversations))
    read = done.select(
        F.col("tree").alias("conv_id"), F.char_length("formatted").cast("long").alias("formatted_chars"),
        parse_formatted(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(told, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every stored conversation after formatting."""
    return conversation_digests(read_table(spark, data_dir, "conversations"))
