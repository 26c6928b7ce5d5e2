"""Message-bus (Kafka) records: reader, envelope mapping, readings and topic health.

``read_kafka`` uses Spark's Kafka source when its connector is on the classpath.
The other functions take DataFrames with the Kafka record schema (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``),
whether they come from a live topic or from landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators.readings import decode_all, distinct_records, positive
from sensorflow.schemas import READING_FIELDS

BUS_KEY = ("topic", "partition", "offset")


def read_kafka(
    spark: SparkSession,
    topics: list[str],
    options: dict[str, str],
    streaming: bool = True,
) -> DataFrame:
    """Read topics from the earliest offset; Spark tracks offsets per partition."""
    reader = spark.readStream if streaming else spark.read
    opts = {"subscribe": ",".join(topics), "startingOffsets": "earliest", **options}
    return reader.format("kafka").options(**opts).load()


def distinct_bus_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies collapse."""
    return distinct_records(records, key=BUS_KEY, event_time="timestamp")


def to_envelope(records: DataFrame) -> DataFrame:
    """Map bus records to the stream envelope.

    stream is the topic, shard the partition number as text, seq the offset as
    20-digit zero-padded text (so text order is offset order), partition_key the
    key as UTF-8 text, payload the value bytes and arrival_ts the record time.
    Tombstones (null values) are kept.
    """
    return distinct_bus_records(records).select(
        F.col("topic").alias("stream"),
        F.col("partition").cast("string").alias("shard"),
        F.lpad(F.col("offset").cast("string"), 20, "0").alias("seq"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("arrival_ts"),
    )


def topic_decoded(records: DataFrame) -> DataFrame:
    """Every distinct non-tombstone record with its decoded fields and reason."""
    live = distinct_bus_records(records).filter(F.col("value").isNotNull())
    return decode_all(
        live.select("topic", "partition", "offset", F.col("timestamp").alias("record_ts"), "value"),
        payload_col="value",
    )


def topic_readings(records: DataFrame) -> DataFrame:
    """Positive readings from bus records, keyed by topic, partition and offset."""
    dec = topic_decoded(records).filter(F.col("_reason").isNull())
    out = dec.select(
        "topic", "partition", "offset", "record_ts",
        *[F.col(f"_{f}").alias(f) for f in READING_FIELDS],
    )
    return out.filter(positive())


def topic_quarantine(records: DataFrame) -> DataFrame:
    """Bus records whose value fails strict decoding, with the reason."""
    dec = topic_decoded(records).filter(F.col("_reason").isNotNull())
    return dec.select("topic", "partition", "offset", "record_ts", "value", F.col("_reason").alias("reason"))


def compacted_view(records: DataFrame, topic: str = "plant.sensor-readings") -> DataFrame:
    """Last record per key of a topic; keys whose last record is a tombstone drop out."""
    df = records.filter((F.col("topic") == topic) & F.col("key").isNotNull())
    df = df.dropDuplicates(["partition", "offset"])
    last = df.groupBy("key").agg(
        F.max_by(F.struct("partition", "offset", "value", "timestamp"), F.struct("partition", "offset")).alias("r")
    )
    return last.filter(F.col("r.value").isNotNull()).select(
        F.col("key").cast("string").alias("key"),
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        F.col("r.value").alias("value"),
        F.col("r.timestamp").alias("timestamp"),
    )


def partition_health(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, records, offset range, gaps, repeats, disorder, tombstones."""
    rows = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    distinct = records.dropDuplicates(list(BUS_KEY))
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    ordered = distinct.withColumn("_prev_ts", F.lag("timestamp").over(w))
    stats = ordered.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("timestamp") < F.col("_prev_ts"), 1)).alias("out_of_order"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
    )
    return stats.join(rows, ["topic", "partition"]).select(
        "topic",
        "partition",
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("redelivered"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "out_of_order",
        "tombstones",
    )
