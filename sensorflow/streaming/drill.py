"""A recovery drill: does the fan-out job leave the same tables when it is killed?

The job runs twice over the same input. The second run is stopped once per output table,
after a batch has been written there and before it is committed, and started again from
its own checkpoint. Until a query has been stopped for all of its tables it can take the
feed in small batches, so that little has to be written again. Then the tables of both
runs are compared row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sinks import tables as tb
from sensorflow.streaming import jobs

TABLES = (tb.LOG, tb.LATEST_AVG, tb.LATEST_COUNT, tb.QUARANTINE)


class Killed(RuntimeError):
    """Stops a run between a write and its commit."""


class KillOnce:
    """Raises after the first batch that wrote rows to each table, and remembers how many."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.replayed = spark, root, {}

    def __call__(self, table: str, batch_id: int) -> None:
        if table in TABLES and table not in self.replayed:
            rows = self.spark.read.parquet(tb.table_dir(self.root, table)).filter(F.col(tb.BATCH_COL) == batch_id).count()
            if rows:
                self.replayed[table] = rows
                raise Killed(table)


def run_with_kills(spark: SparkSession, feed: DataFrame, root: str, existing: DataFrame | None, first: DataFrame | None = None) -> dict[str, int]:
    """Run the job until the input is used up, killed once per table; rows that were written again.

    ``first`` is the feed as a query takes it while it still has to be killed.
    """
    kill = KillOnce(spark, root)
    queries = (
        ({tb.LOG, tb.QUARANTINE}, lambda rows: jobs.start_log_query(rows, root, on_written=kill).awaitTermination()),
        ({tb.LATEST_AVG, tb.LATEST_COUNT}, lambda rows: jobs.run_minutes(spark, rows, root, on_written=kill)),
    )
    for tables, run in queries:
        ended = False
        while not ended:
            killed = len(kill.replayed)
            jobs.prepare_tables(spark, root, existing)
            try:
                run(feed if first is None or tables <= kill.replayed.keys() else first)
                ended = True
            except StreamingQueryException:
                if len(kill.replayed) == killed:  # not stopped by the drill
                    raise
    return kill.replayed


def current_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table as its readers see it, without the ids of the log."""
    path = tb.table_dir(root, table)
    if table in (tb.LATEST_AVG, tb.LATEST_COUNT):
        return tb.latest_view(spark, path, tb.SCHEMAS[table])
    return tb.read_rows(spark, path, tb.SCHEMAS[table]).drop("id")


def lacking(a: DataFrame, b: DataFrame) -> int:
    """The number of rows that only ``a`` has; averages may differ by 1e-9."""
    b = b.withColumnsRenamed({c: f"other_{c}" for c in b.columns})
    same = [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in a.columns if c != "avg_value"]
    close = F.abs(F.col("avg_value") - F.col("other_avg_value")) <= 1e-9
    return a.join(b, reduce(lambda x, y: x & y, [*same, close | F.col("avg_value").eqNullSafe(F.col("other_avg_value"))]), "left_anti").count()


def compare(a: DataFrame, b: DataFrame) -> tuple[int, int, int, int]:
    """Rows of ``a`` and of ``b``, and how many only ``a`` and only ``b`` has."""
    if "avg_value" in a.columns:  # one row per sensor type
        return a.count(), b.count(), lacking(a, b), lacking(b, a)
    both = a.withColumn("_in_a", F.lit(1)).unionByName(b.withColumn("_in_a", F.lit(0)))
    counts = both.groupBy(*a.columns).agg(F.sum("_in_a").alias("a"), F.sum(1 - F.col("_in_a")).alias("b"))
    more = F.col("a") - F.col("b")
    sums = counts.agg(F.sum("a"), F.sum("b"), F.sum(F.greatest(more, F.lit(0))), F.sum(F.greatest(-more, F.lit(0)))).first()
    return tuple(n or 0 for n in sums)


def recovery_drill(spark: SparkSession, feed: DataFrame, root: str, existing: DataFrame | None = None, first: DataFrame | None = None) -> DataFrame:
    """Per output table: its rows after a clean and after a killed run, and how these differ.

    ``first`` is the same feed in smaller batches; see :func:`run_with_kills`.
    """
    clean, recovered = f"{root}/clean", f"{root}/recovered"
    jobs.run_fanout(spark, feed, clean, existing)
    replayed = run_with_kills(spark, feed, recovered, existing, first)
    rows = [(table, *compare(current_rows(spark, clean, table), current_rows(spark, recovered, table)), replayed.get(table, 0)) for table in TABLES]
    return spark.createDataFrame(rows, "table_name string, clean_rows long, recovered_rows long, missing long, extra long, replayed long")
