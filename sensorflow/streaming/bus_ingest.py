"""Ingest from message-bus topics: readings into an offset-keyed log, records as envelope rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.operators.readings import decode_all, positive
from sensorflow.schemas import ENVELOPE, READING_FIELDS, RECORD_KEY
from sensorflow.sinks import tables as tb
from sensorflow.sources.bus import to_envelope
from sensorflow.streaming.jobs import checkpoint_dir, ledger_dir

BUS_RECORDS = "bus_records"
TOPIC_LOG = "topic_log"
TOPIC_QUARANTINE = "topic_quarantine"
TOPIC_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.FloatType()),
    T.StructField("unit", T.StringType()),
])
TOPIC_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])


def decoded_topic_stream(records: DataFrame) -> DataFrame:
    """Non-tombstone bus records with decoded fields."""
    live = records.filter(F.col("value").isNotNull())
    return decode_all(
        live.select("topic", "partition", "offset", F.col("timestamp").alias("record_ts"), "value"),
        payload_col="value",
    )


def _writer(root: str):
    ledger, key = ledger_dir(root, "topic_log"), ("topic", "partition", "offset")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = tb.unseen(batch, ledger, key, batch_id, "record_ts").persist()
        try:
            ok = batch.filter(F.col("_reason").isNull() & positive(F.col("_value"))).select(
                "topic", "partition", "offset", "record_ts", *[F.col(f"_{f}").alias(f) for f in READING_FIELDS]
            )
            bad = batch.filter(F.col("_reason").isNotNull()).select(
                "topic", "partition", "offset", "record_ts", "value", F.col("_reason").alias("reason")
            )
            tb.write_batch(ok, tb.table_dir(root, TOPIC_LOG), batch_id)
            tb.write_batch(bad, tb.table_dir(root, TOPIC_QUARANTINE), batch_id)
            tb.record_seen(batch, ledger, key, batch_id, "record_ts")
        finally:
            batch.unpersist()

    return write


def run_topic_ingest(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Consume all available bus records; Spark's checkpoint keeps offsets per partition."""
    tb.create_if_absent(spark, tb.table_dir(root, TOPIC_LOG), TOPIC_LOG_SCHEMA)
    tb.create_if_absent(spark, tb.table_dir(root, TOPIC_QUARANTINE), TOPIC_QUARANTINE_SCHEMA)
    (
        decoded_topic_stream(records)
        .writeStream.foreachBatch(_writer(root))
        .option("checkpointLocation", checkpoint_dir(root, "topic_log"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_topic_log(spark: SparkSession, root: str) -> DataFrame:
    return tb.read_rows(spark, tb.table_dir(root, TOPIC_LOG), TOPIC_LOG_SCHEMA)


def run_record_ingest(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Store all available bus records as envelope rows, then the offset reached in each partition.

    An offset is committed after the rows before it are stored, and a record that comes
    again in a later batch is not stored again.
    """
    ledger = ledger_dir(root, "bus_records")
    tb.create_if_absent(spark, tb.table_dir(root, BUS_RECORDS), ENVELOPE)
    tb.ensure_tables(spark, root, (tb.OFFSETS,))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = tb.unseen(to_envelope(batch), ledger, RECORD_KEY, batch_id).persist()
        try:
            tb.write_batch(rows, tb.table_dir(root, BUS_RECORDS), batch_id)
            reached = rows.groupBy("stream", "shard").agg(F.max("seq").alias("last_seq"))
            tb.write_batch(reached, tb.table_dir(root, tb.OFFSETS), batch_id)
            tb.record_seen(rows, ledger, RECORD_KEY, batch_id)
        finally:
            rows.unpersist()

    (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir(root, "bus_records"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return tb.read_rows(spark, tb.table_dir(root, BUS_RECORDS), ENVELOPE)


def committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The last offset stored per topic and partition, as text of the envelope."""
    reached = tb.read_rows(spark, tb.table_dir(root, tb.OFFSETS), tb.OFFSETS_SCHEMA)
    return reached.groupBy("stream", "shard").agg(F.max("last_seq").alias("last_seq"))
