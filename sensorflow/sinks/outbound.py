"""Outbound sinks: message-bus records, search-index bulk actions, delivery batches.

Each sink has two parts: a pure DataFrame step that shapes what is sent (the
part checked here), and a sender that runs inside tasks and talks to the
service through an injectable client, retrying rejected items.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.session import ship_package

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# --- message bus ------------------------------------------------------------------


def to_bus_records(published: DataFrame) -> DataFrame:
    """Bus records of published readings: topic from the stream, key the device id.

    Records are co-located by key and sorted by event time, so a producer
    writing each task's rows in order keeps every key's order in its partition.
    """
    ordered = published.repartition("partition_key").sortWithinPartitions("partition_key", "event_ts")
    return ordered.select(
        F.col("stream").alias("topic"),
        F.encode(F.col("partition_key"), "UTF-8").alias("key"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
    )


def write_kafka(records: DataFrame, options: dict[str, str]) -> None:
    """Send ``topic, key, value`` rows with Spark's Kafka sink (needs its connector)."""
    records.write.format("kafka").options(**options).save()


# --- sending ------------------------------------------------------------------------

ACKNOWLEDGED = T.StructType([T.StructField("record_id", T.StringType()), T.StructField("error", T.StringType()), T.StructField("attempts", T.IntegerType())])


def send_records(
    records: DataFrame,
    client_factory: Callable[[], object],
    max_records: int = 500,
    max_bytes: int = 4_000_000,
    retries: int = 5,
    wait_s: float = 0.2,
) -> DataFrame:
    """Send ``record_id, body`` rows from the tasks; one row per record says what became of it.

    ``client.send(list of (record_id, body))`` returns an error, or None, for each record.
    Only records that were rejected are sent again, with growing pauses, together with
    the next ones. ``error`` is null for accepted records. A task that is repeated sends
    its records again, so the service has to know them by id.
    """
    ship_package(records.sparkSession)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            waiting = deque((key, body, 0) for key, body in zip(batch["record_id"], batch["body"], strict=True))
            done: list[tuple[str, str | None, int]] = []
            while waiting:
                size, part = 0, []
                while waiting and len(part) < max_records and (not part or size + len(waiting[0][1]) <= max_bytes):
                    size += len(waiting[0][1])
                    part.append(waiting.popleft())
                again = []
                for (key, body, tries), error in zip(part, client.send([r[:2] for r in part]), strict=True):
                    if error is None or tries == retries:
                        done.append((key, error, tries + 1))
                    else:
                        again.append((key, body, tries + 1))
                if again:
                    time.sleep(wait_s * 2 ** min(r[2] for r in again) / 2)
                    waiting.extendleft(reversed(again))
            yield pd.DataFrame(done, columns=["record_id", "error", "attempts"])

    return records.select("record_id", "body").mapInPandas(send, ACKNOWLEDGED)


# --- search index -------------------------------------------------------------------


def bulk_actions(readings: DataFrame, index_prefix: str = "sensor-readings-") -> DataFrame:
    """Index actions with stable ids: re-sending a record overwrites its document."""
    doc = F.to_json(
        F.struct("device_id", "timestamp", "sensor_type", "value", "unit", "arrival_ts"),
        {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS},
    )
    return readings.select(
        F.concat(F.lit(index_prefix), F.date_format("arrival_ts", "yyyy.MM.dd")).alias("index"),
        F.concat_ws("/", "stream", "shard", "seq").alias("doc_id"),
        doc.alias("doc"),
    )


def bulk_records(actions: DataFrame) -> DataFrame:
    """Actions as records to send: two lines of JSON each, the action and its document."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return actions.select(F.col("doc_id").alias("record_id"), F.concat(action, F.lit("\n"), F.col("doc"), F.lit("\n")).alias("body"))


# --- delivery batches ----------------------------------------------------------------

BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("record_count", T.IntegerType()),
    T.StructField("byte_count", T.LongType()),
    T.StructField("body", T.BinaryType()),
])


def delivery_batches(
    payloads: DataFrame, max_records: int = 500, max_bytes: int = 4_000_000, payload_col: str = "payload"
) -> DataFrame:
    """Pack payloads into newline-delimited batches within both limits.

    Each task packs its own rows greedily; a batch id is the task's partition
    number in the high 31 bits and a counter in the low 32, so ids are unique
    without coordination. No batch is empty, and every record is in exactly one.
    """
    ship_package(payloads.sparkSession)
    data = payloads.select(F.col(payload_col).cast("binary").alias("p"), F.spark_partition_id().alias("_pid"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = 0
        pid = None
        buf: list[bytes] = []
        size = 0
        out_ids, out_counts, out_sizes, out_bodies = [], [], [], []

        def flush():
            nonlocal buf, size, counter
            if buf:
                out_ids.append((int(pid) << 32) | counter)
                out_counts.append(len(buf))
                out_sizes.append(size)
                out_bodies.append(b"".join(buf))
                counter += 1
                buf, size = [], 0

        for pdf in batches:
            for p, part in zip(pdf["p"], pdf["_pid"]):
                pid = part
                line = bytes(p) + b"\n"
                if len(line) > max_bytes:
                    raise ValueError(f"record of {len(line)} bytes exceeds the batch limit of {max_bytes}")
                if len(buf) + 1 > max_records or size + len(line) > max_bytes:
                    flush()
                buf.append(line)
                size += len(line)
            if len(out_ids) >= 64:
                yield pd.DataFrame({"batch_id": out_ids, "record_count": out_counts, "byte_count": out_sizes, "body": out_bodies})
                out_ids, out_counts, out_sizes, out_bodies = [], [], [], []
        flush()
        if out_ids:
            yield pd.DataFrame({"batch_id": out_ids, "record_count": out_counts, "byte_count": out_sizes, "body": out_bodies})

    return data.mapInPandas(pack, BATCH_SCHEMA)


def delivery_records(readings: DataFrame) -> DataFrame:
    """Encoded readings as records to send, one line each."""
    return readings.select(F.concat_ws("/", "stream", "shard", "seq").alias("record_id"), F.concat(F.col("payload").cast("string"), F.lit("\n")).alias("body"))
