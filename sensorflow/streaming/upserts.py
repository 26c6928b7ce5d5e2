"""Tables of current values that every micro-batch updates: the registry, latest readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.operators.cdc import change_rows
from sensorflow.operators.readings import decoded_rows, filter_positive
from sensorflow.schemas import READING, READING_COLUMNS, RECORD_KEY, REGISTRY_FIELDS, REGISTRY_ROW
from sensorflow.sinks import tables as tb
from sensorflow.sinks.keyed_table import DELETED, KeyedTable
from sensorflow.streaming.jobs import checkpoint_dir

REGISTRY = "device_registry"
LATEST_READINGS = "latest_readings"
REGISTRY_SCHEMA = T.StructType([*REGISTRY_ROW.fields, T.StructField("last_lsn", T.LongType()), T.StructField("last_ts_ms", T.LongType())])
LATEST_ORDER = ("arrival_ts", *RECORD_KEY)


def keep_table(stream: DataFrame, root: str, table: KeyedTable, changes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply the available input to a table batch by batch, then read it. Later runs go on."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(changes(batch), batch_id)

    name = table.path.rsplit("/", 1)[1]
    stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir(root, name)).trigger(availableNow=True).start().awaitTermination()
    return table.read()


def registry_changes(events: DataFrame) -> DataFrame:
    """Change events as rows of the registry table; a delete keeps only its key and position."""
    after = [F.col("device_id"), *[F.col(f"after.{f}").alias(f) for f in REGISTRY_FIELDS if f != "device_id"]]
    return change_rows(events).select(*after, F.col("lsn").alias("last_lsn"), F.col("ts_ms").alias("last_ts_ms"), (F.col("op") == "d").alias(DELETED))


def keep_registry(events: DataFrame, root: str) -> DataFrame:
    """The device registry after the available change events, in whatever order they come."""
    table = KeyedTable(events.sparkSession, tb.table_dir(root, REGISTRY), REGISTRY_SCHEMA, "device_id", ["last_lsn"])
    return keep_table(events, root, table, registry_changes)


def keep_latest_readings(feed: DataFrame, root: str) -> DataFrame:
    """The newest positive reading of each device; an older one never replaces it."""
    names = ["device_id", *RECORD_KEY, "arrival_ts", *[c for c in READING_COLUMNS if c not in ("device_id", "arrival_ts", "timestamp", *RECORD_KEY)], "timestamp"]
    table = KeyedTable(feed.sparkSession, tb.table_dir(root, LATEST_READINGS), T.StructType([READING[c] for c in names]), "device_id", LATEST_ORDER)
    return keep_table(feed, root, table, lambda batch: filter_positive(decoded_rows(batch)).withColumn(DELETED, F.lit(False)))
