"""File sinks: Parquet archive partitioned by day and type, and JSON lines.

Both write each micro-batch into a folder of its own, which a replay replaces, and
keep a ledger of the records written, so every record is stored once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.readings import decode_all, positive
from sensorflow.schemas import READING, READING_COLUMNS, READING_FIELDS, RECORD_KEY
from sensorflow.sinks import tables as tb
from sensorflow.streaming.jobs import ENVELOPE_COLUMNS, checkpoint_dir, ledger_dir

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _write_positive(feed: DataFrame, root: str, query: str, store: Callable[[DataFrame, int], None]) -> None:
    """Pass each batch's positive readings to ``store``, every record once over all batches."""
    ledger = ledger_dir(root, query)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = tb.unseen(batch, ledger, RECORD_KEY, batch_id).persist()
        try:
            ok = batch.filter(F.col("_reason").isNull() & positive(F.col("_value")))
            store(ok.select("stream", "shard", "seq", "arrival_ts", *[F.col(f"_{f}").alias(f) for f in READING_FIELDS]), batch_id)
            tb.record_seen(batch, ledger, RECORD_KEY, batch_id)
        finally:
            batch.unpersist()

    stream = decode_all(feed.select(*ENVELOPE_COLUMNS)).writeStream.foreachBatch(write)
    stream.option("checkpointLocation", checkpoint_dir(root, query)).trigger(availableNow=True).start().awaitTermination()


def archive_dir(root: str) -> str:
    return f"{root.rstrip('/')}/archive"


def archive_parquet(feed: DataFrame, root: str) -> None:
    """Archive positive readings as Parquet partitioned by ``dt`` and ``sensor_type``."""

    def store(rows: DataFrame, batch_id: int) -> None:
        out = rows.withColumn("dt", F.to_date("arrival_ts")).withColumn(tb.BATCH_COL, F.lit(batch_id))
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("dt", "sensor_type", tb.BATCH_COL).parquet(archive_dir(root))

    _write_positive(feed, root, "archive", store)


def read_parquet_archive(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(list(READING.fields) + [T.StructField("dt", T.DateType())])
    return spark.read.schema(schema).parquet(archive_dir(root)).select(*READING_COLUMNS, "dt")


def json_dir(root: str) -> str:
    return f"{root.rstrip('/')}/json"


def write_json_lines(feed: DataFrame, root: str) -> None:
    """Write positive readings as one JSON object per line, nulls kept as JSON null."""

    def store(rows: DataFrame, batch_id: int) -> None:
        out = rows.write.mode("overwrite").option("timestampFormat", ISO_MICROS).option("ignoreNullFields", "false")
        out.json(f"{json_dir(root)}/{tb.BATCH_COL}={batch_id}")

    _write_positive(feed, root, "json", store)


def read_json_archive(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.schema(READING)
        .option("timestampFormat", ISO_MICROS)
        .json(json_dir(root))
        .select(*READING_COLUMNS)
    )
