"""Removal of repeated passages of lines.

Every three consecutive lines form a window. A window whose lines occurred before,
in a document with a smaller id or higher up in the same one, marks its three lines;
marked lines that touch are merged and cut out. The first occurrence stays. Windows
are matched by two 64-bit hashes of their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.sources.tables import read_table

LINES = 3


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs``: the runs of lines (from, to; from 0, end excluded) that occurred before.

    Lines are compared without the spaces around them; three blank lines are no
    window. Texts that are null or shorter than three lines have no window. Rows
    that repeat an id count as one occurrence.
    """
    lines = F.transform(split_lines(F.col(text_col)), lambda line: F.trim(line))

    def window(i: Column) -> Column:
        parts = [F.element_at("lines", i + k) for k in range(1, LINES + 1)]
        blank = F.greatest(*[F.char_length(p) for p in parts]) == 0
        return F.struct(i.alias("at"), F.xxhash64(*parts).alias("h"), F.xxhash64(F.lit("second"), *parts).alias("h2"), blank.alias("blank"))

    windows = (
        docs.select(F.col(id_col).alias("id"), lines.alias("lines"))
        .filter(F.size("lines") >= LINES)
        .select("id", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - LINES), window)).alias("w"))
        .select("id", "w.*").filter(~F.col("blank"))
    )
    place = F.struct("id", "at")
    first = windows.groupBy("h", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last")
    later = windows.join(first, ["h", "h2"]).filter(place > F.col("first")).select("id", "at").distinct()
    order = Window.partitionBy("id").orderBy("at")
    begins = F.coalesce(F.col("at") > F.lag("at").over(order) + LINES, F.lit(True)).cast("int")
    runs = later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order)).groupBy("id", "run")
    runs = runs.agg(F.min("at").alias("from"), (F.max("at") + LINES).alias("to"))
    return runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("runs")).withColumnRenamed("id", id_col)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with its columns, its texts without the repeated lines, and the runs taken out.

    The last column, ``removed_runs``, is null where nothing was removed; it takes
    the place of an input column of that name. Rows are never dropped.
    """
    runs = repeated_runs(docs, id_col, text_col).withColumnRenamed("runs", "removed_runs")
    kept_columns = [c for c in docs.columns if c != "removed_runs"]
    joined = docs.select(kept_columns).join(runs, id_col, "left").select(*kept_columns, "removed_runs")
    cuts = F.col("removed_runs")
    starts = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda r: r["to"]))
    ends = F.concat(F.transform(cuts, lambda r: r["from"]), F.array(F.size(split_lines(F.col(text_col)))))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda k: F.slice(split_lines(F.col(text_col)), k["a"] + 1, k["b"] - k["a"]))
    text = F.when(cuts.isNull(), F.col(text_col)).otherwise(F.array_join(F.flatten(kept), "\n"))
    return joined.withColumn(text_col, text)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents after the removal, with the number of lines taken out of each."""
    out = without_repeated_lines(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed_runs", F.lit(0), lambda n, r: n + r["to"] - r["from"])
    return out.select("doc_id", "text", F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed_lines"))
