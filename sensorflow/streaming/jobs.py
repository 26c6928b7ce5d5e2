"""Streaming jobs: the fan-out job and its log ingest.

The job reads the three sensor streams, decodes and filters them, appends every
positive reading to the log table, and keeps the latest average and count per
sensor type. It runs as two streaming queries with their own checkpoints:

* the *log query* appends positive readings to the log, sets rejected records
  aside in the quarantine table, and records the highest sequence number written
  per shard;
* the *minute query* adds each batch's sums to its one-minute windows and upserts
  both latest-value tables.

Both keep a ledger of the records written, so repeated deliveries count once and no
record is too late: files may land in any order, also after a restart.

Windows that are written once, when they close, are the work of
:mod:`sensorflow.streaming.closing`.

Sinks write through ``foreachBatch`` into per-batch partitions
(:mod:`sensorflow.sinks.tables`), so a batch replayed after a failure overwrites
its own output: with the checkpoints this gives exactly-once tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.ids import NUMBERS, with_ids
from sensorflow.operators.readings import decode_all, only_streams, positive
from sensorflow.schemas import ENVELOPE, RECORD_KEY
from sensorflow.sinks import tables as tb
from sensorflow.sinks.carried import Carried

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


# --- the two queries ------------------------------------------------------------


def log_rows(batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Log-table rows, still without ids, of the positive readings in a batch of decoded records.

    ``keep`` names further columns of the records to store.
    """
    ok = batch.filter(F.col("_reason").isNull() & positive(F.col("_value")))
    return ok.select(
        "stream", "shard", "seq", *keep,
        *[F.col(f"_{f}").alias(f) for f in ("device_id", "sensor_type", "timestamp", "value", "unit")],
    )


def quarantine_rows(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("_reason").isNotNull()).select(
        "stream", "shard", "seq", "arrival_ts", "payload", F.col("_reason").alias("reason")
    )


def ledger_dir(root: str, query: str) -> str:
    return f"{root.rstrip('/')}/_ledger_{query}"


# Called with a table's name and the batch after rows were written, before the commit.
OnWritten = Callable[[str, int], None]


def _log_writer(root: str, quarantine: bool, strict: bool, on_written: OnWritten | None = None, keep: Sequence[str] = (), first_shard: int = 0):
    ledger = ledger_dir(root, "log")
    numbers = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal numbers
        numbers = numbers or Carried(batch.sparkSession, tb.table_dir(root, "log_numbers"), NUMBERS)
        batch = tb.unseen(batch, ledger, RECORD_KEY, batch_id).persist()
        try:
            if strict:
                bad = batch.filter(F.col("_reason").isNotNull()).select("stream", "shard", "seq", "_reason").first()
                if bad is not None:
                    raise ValueError(f"undecodable record {bad.stream}/{bad.shard}/{bad.seq}: {bad._reason}")
            rows, given = with_ids(log_rows(batch, keep), numbers.before(batch_id), first_shard)
            tb.write_batch(rows, tb.table_dir(root, tb.LOG), batch_id)
            numbers.write(given, batch_id)
            if quarantine:
                tb.write_batch(quarantine_rows(batch), tb.table_dir(root, tb.QUARANTINE), batch_id)
            for table in (tb.LOG, tb.QUARANTINE) if on_written else ():
                on_written(table, batch_id)
            # Positions are recorded only after the rows are written.
            positions = batch.groupBy("stream", "shard").agg(F.max("seq").alias("last_seq"))
            tb.write_batch(positions, tb.table_dir(root, tb.OFFSETS), batch_id)
            tb.record_seen(batch, ledger, RECORD_KEY, batch_id)
        finally:
            batch.unpersist()

    return write


def _minute_writer(root: str, size: str, on_written: OnWritten | None = None):
    ledger = ledger_dir(root, "minutes")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = tb.unseen(batch, ledger, RECORD_KEY, batch_id).persist()
        try:
            ok = batch.filter(F.col("_reason").isNull() & positive(F.col("_value")) & F.col("_sensor_type").isNotNull())
            sums = ok.groupBy(F.col("_sensor_type").alias("sensor_type"), F.window("arrival_ts", size).alias("w")).agg(
                F.avg(F.col("_value").cast("double")).alias("avg_value"), F.count("_value").alias("event_count")
            )
            sums = sums.select("sensor_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_value", "event_count")
            tb.write_batch(sums, tb.table_dir(root, tb.WINDOWS), batch_id)
            newest = sums.groupBy("sensor_type").agg(F.max("window_start").alias("window_start"))
            latest = read_windows(spark, root).join(newest, ["sensor_type", "window_start"], "left_semi")
            tb.upsert_latest(latest.select("sensor_type", "avg_value", "event_count", "window_start"), root, batch_id)
            for table in (tb.WINDOWS, tb.LATEST_AVG, tb.LATEST_COUNT) if on_written else ():
                on_written(table, batch_id)
            tb.record_seen(batch, ledger, RECORD_KEY, batch_id)
        finally:
            batch.unpersist()

    return write


def checkpoint_dir(root: str, query: str) -> str:
    return f"{root.rstrip('/')}/_checkpoints/{query}"


def start_log_query(
    feed: DataFrame,
    root: str,
    quarantine: bool = True,
    strict: bool = False,
    available_now: bool = True,
    trigger_interval: str = "200 milliseconds",
    on_written: OnWritten | None = None,
    keep: Sequence[str] = (),
    first_shard: int = 0,
):
    """Start the log query; ``strict`` stops it on the first undecodable record.

    ``keep`` names columns of the records to store besides those of the log, and
    ``first_shard`` is the number from which the ids of the rows count shards.
    """
    records = decode_all(feed.select(*ENVELOPE_COLUMNS))
    if "payload" not in keep:  # only the quarantine stores payloads
        records = records.withColumn("payload", F.when(F.col("_reason").isNotNull(), F.col("payload")))
    writer = (
        records.writeStream.foreachBatch(_log_writer(root, quarantine, strict, on_written, keep, first_shard))
        .option("checkpointLocation", checkpoint_dir(root, "log"))
        .queryName(f"reading_log_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def prepare_tables(spark: SparkSession, root: str, existing_latest: DataFrame | None = None) -> dict[str, bool]:
    """Create missing output tables; new latest-value tables start from ``existing_latest``."""
    created = tb.ensure_tables(spark, root, (tb.LOG, tb.LATEST_AVG, tb.LATEST_COUNT, tb.QUARANTINE, tb.WINDOWS, tb.OFFSETS))
    if existing_latest is not None and created[tb.LATEST_AVG] and created[tb.LATEST_COUNT]:
        tb.seed_latest(spark, root, existing_latest)
    return created


def run_log_ingest(spark: SparkSession, feed: DataFrame, root: str, quarantine: bool = True) -> None:
    """Append every positive reading of the available input to the log, then stop."""
    tb.ensure_tables(spark, root, (tb.LOG, tb.QUARANTINE, tb.OFFSETS))
    start_log_query(feed, root, quarantine=quarantine).awaitTermination()


def run_minutes(spark: SparkSession, feed: DataFrame, root: str, size: str = "1 minute", on_written: OnWritten | None = None) -> None:
    """Add the available input to its windows and the latest-value tables, then stop.

    Every landed record counts in its own minute, whatever order files come in;
    input that lands later is added by the next run.
    """
    (
        decode_all(feed.select(*ENVELOPE_COLUMNS), names=("sensor_type", "value"))
        .drop("payload")
        .writeStream.foreachBatch(_minute_writer(root, size, on_written))
        .option("checkpointLocation", checkpoint_dir(root, "minutes"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def run_fanout(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    existing_latest: DataFrame | None = None,
    streams: Sequence[str] | None = None,
    on_written: OnWritten | None = None,
) -> None:
    """The whole job on the available input: tables, log, quarantine, summaries.

    ``root`` is where the tables lie; ``streams`` names the streams to read, all if None.
    """
    feed = only_streams(feed, streams)
    prepare_tables(spark, root, existing_latest)
    start_log_query(feed, root, on_written=on_written).awaitTermination()
    run_minutes(spark, feed, root, on_written=on_written)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return tb.read_rows(spark, tb.table_dir(root, tb.LOG), tb.LOG_SCHEMA)


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """One row per sensor type and window, from the sums of all batches."""
    rows = tb.read_rows(spark, tb.table_dir(root, tb.WINDOWS), tb.WINDOWS_SCHEMA)
    total = F.sum("event_count")
    mean = F.when(F.count("*") == 1, F.max("avg_value")).otherwise(F.sum(F.col("avg_value") * F.col("event_count")) / total)
    return rows.groupBy("sensor_type", "window_start", "window_end").agg(mean.alias("avg_value"), total.alias("event_count"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return tb.read_rows(spark, tb.table_dir(root, tb.QUARANTINE), tb.QUARANTINE_SCHEMA)


def after_offsets(feed: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records after each shard's committed sequence number; uncommitted shards whole.

    Sequence numbers are fixed-width digit strings, so text order is numeric
    order. The offsets table has one row per shard and is broadcast.
    """
    committed = offsets.select("stream", "shard", "last_seq").dropDuplicates(["stream", "shard"])
    joined = feed.join(F.broadcast(committed), ["stream", "shard"], "left")
    return joined.filter(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))).select(*ENVELOPE_COLUMNS)

