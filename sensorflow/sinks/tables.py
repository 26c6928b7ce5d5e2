"""Output tables of the job: reading log, latest-value tables and quarantine.

Tables are Parquet folders under one root. Every micro-batch writes into its own
``batch_id=<n>`` partition with dynamic partition overwrite, so a batch that is
replayed after a failure replaces its own files instead of adding rows: writes
are idempotent per batch, which together with the streaming checkpoint gives
exactly-once tables.

Latest-value tables are merge-on-read: each batch appends its candidate rows,
and the table's current view keeps, per key, the row with the greatest window
start (the newer write wins a tie). An older window can therefore never replace
a newer one, whatever order batches arrive in, and a value is replaced, never
added to.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "reading_log"
LATEST_AVG = "latest_avg"
LATEST_COUNT = "latest_count"
QUARANTINE = "quarantine"
WINDOWS = "minute_windows"
OFFSETS = "committed_offsets"

LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("seq", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("value", T.FloatType()),
    T.StructField("unit", T.StringType()),
])
LATEST_AVG_SCHEMA = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("window_start", T.TimestampType()),
])
LATEST_COUNT_SCHEMA = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("seq", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])
WINDOWS_SCHEMA = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("event_count", T.LongType()),
])
OFFSETS_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("last_seq", T.StringType()),
])

SCHEMAS = {
    LOG: LOG_SCHEMA,
    LATEST_AVG: LATEST_AVG_SCHEMA,
    LATEST_COUNT: LATEST_COUNT_SCHEMA,
    QUARANTINE: QUARANTINE_SCHEMA,
    WINDOWS: WINDOWS_SCHEMA,
    OFFSETS: OFFSETS_SCHEMA,
}

BATCH_COL = "batch_id"
DAY_COL = "record_day"


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the table folder holds a committed table."""
    return path_exists(spark, f"{path}/_SUCCESS")


def file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = file_system(spark, path)
    return bool(fs.exists(found))


def publish(rows: DataFrame, place: str, building: str) -> None:
    """Write ``rows`` to the folder ``building``, then move it to ``place`` in one step.

    Readers of ``place`` see all of the rows or none. Rows published there before stay
    as they are, so a replay changes nothing.
    """
    spark = rows.sparkSession
    if path_exists(spark, place):
        return
    rows.write.mode("overwrite").parquet(building)
    fs, target = file_system(spark, place)
    fs.mkdirs(target.getParent())
    if not fs.rename(file_system(spark, building)[1], target):
        raise OSError(f"cannot publish {place}")


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with its key columns if the folder holds none.

    Returns True when the table was created now. An existing table and its
    rows are left untouched.
    """
    if table_exists(spark, path):
        return False
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    spark.createDataFrame([], full).write.mode("append").partitionBy(BATCH_COL).parquet(path)
    return True


def ensure_tables(spark: SparkSession, root: str, names=(LOG, LATEST_AVG, LATEST_COUNT, QUARANTINE)) -> dict[str, bool]:
    """Create every missing output table before any stream writes to it."""
    return {name: create_if_absent(spark, table_dir(root, name), SCHEMAS[name]) for name in names}


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table, without the batch bookkeeping column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(path).select(*[f.name for f in schema.fields])


def write_batch(df: DataFrame, path: str, batch_id: int, attempts: int = 5, wait_s: float = 0.5) -> None:
    """Write one batch into its own partition; a retry or replay replaces it.

    Failed writes are retried up to ``attempts`` times before the error is raised.
    """
    out = df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))

    def attempt() -> None:
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*[c for c in (DAY_COL, BATCH_COL) if c in out.columns])
            .parquet(path)
        )

    with_retries(attempt, attempts, wait_s)


def unseen(batch: DataFrame, ledger: str, key: Sequence[str], batch_id: int, clock: str = "arrival_ts") -> DataFrame:
    """The batch's distinct records that no earlier batch of the same job has written.

    ``ledger`` is a table of the keys written so far, by day of ``clock``. Copies of
    a record share that time, so only the days that occur in the batch are read,
    however late a record comes. The batch's own entries from a failed attempt do
    not count, so a replay writes the same rows again. Call :func:`record_seen` once
    the rows are stored.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(key))
    if not path_exists(spark, ledger):
        return fresh
    days = [r[0] for r in batch.select(F.to_date(clock)).distinct().collect()]
    schema = T.StructType([*(batch.schema[k] for k in key), T.StructField(DAY_COL, T.DateType()), T.StructField(BATCH_COL, T.LongType())])
    known = spark.read.schema(schema).parquet(ledger).filter(F.col(DAY_COL).isin(days) & (F.col(BATCH_COL) < batch_id))
    return fresh.join(known.select(*key), list(key), "left_anti")


def record_seen(rows: DataFrame, ledger: str, key: Sequence[str], batch_id: int, clock: str = "arrival_ts") -> None:
    """Enter the batch's records in the ledger; a replay replaces its own entries."""
    write_batch(rows.select(*key, F.to_date(clock).alias(DAY_COL)), ledger, batch_id)


def with_retries(action: Callable[[], None], attempts: int = 5, wait_s: float = 0.5) -> None:
    """Run ``action``, retrying failures with a growing pause."""
    for i in range(attempts):
        try:
            action()
            return
        except Exception:
            if i == attempts - 1:
                raise
            time.sleep(wait_s * (2 ** i))


def latest_view(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Current rows of a latest-value table: per key, the greatest window; newest batch on ties."""
    value_cols = [f.name for f in schema.fields if f.name not in ("sensor_type", "window_start")]
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    best = F.max_by(F.struct(*value_cols, "window_start"), F.struct("window_start", BATCH_COL))
    return rows.groupBy("sensor_type").agg(best.alias("_b")).select(
        "sensor_type", *[F.col(f"_b.{c}").alias(c) for c in value_cols], F.col("_b.window_start").alias("window_start")
    )


SEED_BATCH = -1


def seed_latest(spark: SparkSession, root: str, existing: DataFrame) -> None:
    """Load an earlier run's summary rows (sensor_type, avg_value, event_count,
    window_start) into the latest-value tables as their starting contents."""
    write_batch(existing.select("sensor_type", "avg_value", "window_start"), table_dir(root, LATEST_AVG), SEED_BATCH)
    write_batch(existing.select("sensor_type", "event_count", "window_start"), table_dir(root, LATEST_COUNT), SEED_BATCH)


def upsert_latest(windows: DataFrame, root: str, batch_id: int) -> None:
    """Upsert one batch of closed windows into both latest-value tables.

    Each batch is reduced to one row per sensor type (its newest window) before
    it is written, so the tables grow by at most one row per type and batch.
    """
    newest = windows.groupBy("sensor_type").agg(
        F.max_by(F.struct("avg_value", "event_count", "window_start"), F.col("window_start")).alias("w")
    ).select("sensor_type", "w.avg_value", "w.event_count", "w.window_start")
    newest = newest.persist()
    try:
        write_batch(newest.select("sensor_type", "avg_value", "window_start"), table_dir(root, LATEST_AVG), batch_id)
        write_batch(newest.select("sensor_type", "event_count", "window_start"), table_dir(root, LATEST_COUNT), batch_id)
    finally:
        newest.unpersist()


def latest_summary(spark: SparkSession, root: str) -> DataFrame:
    """The two latest-value tables side by side, one row per sensor type."""
    avg = latest_view(spark, table_dir(root, LATEST_AVG), LATEST_AVG_SCHEMA)
    cnt = latest_view(spark, table_dir(root, LATEST_COUNT), LATEST_COUNT_SCHEMA)
    return avg.join(cnt.select("sensor_type", "event_count"), "sensor_type", "full").select(
        "sensor_type", "window_start", "avg_value", "event_count"
    )


def table_counts(spark: SparkSession, root: str, names=(LOG, LATEST_AVG, LATEST_COUNT)) -> DataFrame:
    """Rows per output table (latest-value tables counted in their current view)."""
    parts = []
    for name in names:
        path = table_dir(root, name)
        if name in (LATEST_AVG, LATEST_COUNT):
            df = latest_view(spark, path, SCHEMAS[name])
        else:
            df = read_rows(spark, path, SCHEMAS[name])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
