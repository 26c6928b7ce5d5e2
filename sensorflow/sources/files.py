"""Landed reading files: newline-delimited JSON payloads, one folder per stream.

Each line is decoded by the same strict rules as stream payloads. Accepted lines
become readings tagged with the stream of their folder; rejected lines go to a
quarantine with their file name and reason. Empty lines are skipped. The
streaming form keeps the set of processed files in its checkpoint, so a restart
picks up only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.payload import parse_payload
from sensorflow.schemas import READING_FIELDS, SENSOR_STREAMS


def stream_folder(root: str, stream: str) -> str:
    return f"{root.rstrip('/')}/{stream}"


def read_lines(spark: SparkSession, root: str, streams: Sequence[str] = SENSOR_STREAMS, streaming: bool = False) -> DataFrame:
    """Non-empty lines of every stream folder with their stream and file name."""
    parts = []
    for stream in streams:
        reader = spark.readStream if streaming else spark.read
        lines = reader.format("text").load(stream_folder(root, stream))
        parts.append(
            lines.select(
                F.lit(stream).alias("stream"),
                F.col("_metadata.file_path").alias("file"),
                F.col("value").alias("line"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("line") != F.lit(""))


def decode_lines(lines: DataFrame) -> DataFrame:
    decoded = lines.withColumn("_d", parse_payload(F.col("line")))
    return decoded.select("stream", "file", "line", *[F.col(f"_d.{f}").alias(f) for f in (*READING_FIELDS, "reason")])


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull()).select("stream", *READING_FIELDS)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select("stream", "file", "line", "reason")


def read_reading_files(spark: SparkSession, root: str, streams: Sequence[str] = SENSOR_STREAMS) -> DataFrame:
    """Batch read: readings from every accepted line."""
    return accepted(decode_lines(read_lines(spark, root, streams)))


def ingest_reading_files(spark: SparkSession, root: str, out_root: str, streams: Sequence[str] = SENSOR_STREAMS) -> None:
    """Stream the folders' files into a readings table and a quarantine table."""
    from sensorflow.sinks import tables as tb
    from sensorflow.streaming.jobs import checkpoint_dir

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tb.write_batch(accepted(batch), f"{out_root}/file_readings", batch_id)
            tb.write_batch(rejected(batch), f"{out_root}/file_quarantine", batch_id)
        finally:
            batch.unpersist()

    (
        decode_lines(read_lines(spark, root, streams, streaming=True))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir(out_root, "files"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
