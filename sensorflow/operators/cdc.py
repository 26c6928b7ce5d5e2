"""Change-data capture on the device registry: current state, history and audit.

Change events carry ``before``/``after`` row images, an ``op`` (``r`` snapshot,
``c`` create, ``u`` update, ``d`` delete), a commit time ``ts_ms`` and a log
position ``source.lsn`` that orders the changes of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.schemas import REGISTRY_FIELDS


def change_rows(changes: DataFrame) -> DataFrame:
    """Distinct change events with their key and log position as flat columns."""
    distinct = changes.dropDuplicates()
    key = F.when(F.col("op") == "d", F.col("before.device_id")).otherwise(F.col("after.device_id"))
    return distinct.select(
        key.alias("device_id"),
        "op",
        "ts_ms",
        F.col("source.lsn").alias("lsn"),
        "after",
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Current registry: the last change per key by log position; deletes drop keys.

    One aggregation with ``max_by`` picks each key's last change, combined
    map-side, so a key with many changes costs no more than one with few.
    """
    rows = change_rows(changes).filter(F.col("device_id").isNotNull())
    last = rows.groupBy("device_id").agg(
        F.max_by(F.struct("op", "ts_ms", "lsn", "after"), F.col("lsn")).alias("c")
    )
    return last.filter(F.col("c.op") != "d").select(
        "device_id",
        *[F.col(f"c.after.{f}").alias(f) for f in REGISTRY_FIELDS if f != "device_id"],
        F.col("c.lsn").alias("last_lsn"),
        F.col("c.ts_ms").alias("last_ts_ms"),
    )


def scd2_history(changes: DataFrame) -> DataFrame:
    """One row per registry version with its validity interval.

    Each snapshot, create or update starts a version; it ends at the key's next
    change of any kind. A delete starts no version.
    """
    rows = change_rows(changes).filter(F.col("device_id").isNotNull())
    w = Window.partitionBy("device_id").orderBy("lsn")
    with_next = rows.withColumn("_next_ts", F.lead("ts_ms").over(w))
    versions = with_next.filter(F.col("op") != "d")
    valid_to = F.timestamp_millis(F.col("_next_ts"))
    return versions.select(
        "device_id",
        F.timestamp_millis(F.col("ts_ms")).alias("valid_from"),
        valid_to.alias("valid_to"),
        "lsn",
        *[F.col(f"after.{f}").alias(f) for f in REGISTRY_FIELDS if f != "device_id"],
        F.col("_next_ts").isNull().alias("is_current"),
    )


def change_audit(changes: DataFrame) -> DataFrame:
    """Per device: versions, site moves, stream and unit changes, and deletes."""
    rows = change_rows(changes).filter(F.col("device_id").isNotNull())
    w = Window.partitionBy("device_id").orderBy("lsn")
    versions = rows.filter(F.col("op") != "d").select(
        "device_id", "lsn",
        F.col("after.site_id").alias("site_id"),
        F.col("after.stream").alias("stream"),
        F.col("after.unit").alias("unit"),
    )
    changed = versions.select(
        "device_id",
        "lsn",
        (~F.col("site_id").eqNullSafe(F.lag("site_id").over(w)) & F.lag("lsn").over(w).isNotNull()).alias("site_move"),
        (~F.col("stream").eqNullSafe(F.lag("stream").over(w)) & F.lag("lsn").over(w).isNotNull()).alias("stream_change"),
        (~F.col("unit").eqNullSafe(F.lag("unit").over(w)) & F.lag("lsn").over(w).isNotNull()).alias("unit_change"),
    )
    per_version = changed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("lsn").alias("first_lsn"),
        F.count(F.when(F.col("site_move"), 1)).alias("site_moves"),
        F.count(F.when(F.col("stream_change"), 1)).alias("stream_changes"),
        F.count(F.when(F.col("unit_change"), 1)).alias("unit_changes"),
    )
    all_changes = rows.select("device_id", "op", "lsn")
    joined = all_changes.join(per_version, "device_id")
    return (
        joined.groupBy("device_id", "versions", "site_moves", "stream_changes", "unit_changes")
        .agg(
            F.count(F.when(F.col("lsn") > F.col("first_lsn"), 1)).alias("_later"),
            F.count(F.when(F.col("op") == "d", 1)).alias("deletes"),
        )
        .filter(F.col("_later") > 0)
        .select("device_id", "versions", "site_moves", "stream_changes", "unit_changes", "deletes")
    )


def site_device_counts(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Current devices per site and sensor type, with site code and city."""
    counts = current.groupBy("site_id", "sensor_type").agg(F.count(F.lit(1)).alias("devices"))
    # The site table has a fixed, small number of rows.
    st = sites.select("site_id", "site_code", "city")
    return counts.join(F.broadcast(st), "site_id", "left").select(
        "site_id", "sensor_type", "site_code", "city", "devices"
    )
