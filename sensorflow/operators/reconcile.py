"""Reconciliation of the reading log against the windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ReconciliationError(RuntimeError):
    """The log and the windowed counts disagree for some sensor type."""


def reconcile(log: DataFrame, windows: DataFrame, fail: bool = False) -> DataFrame:
    """Per non-null sensor type: log rows, summed window counts, windows, and a match flag.

    With ``fail`` the job raises :class:`ReconciliationError` when any type disagrees.
    """
    per_log = log.filter(F.col("sensor_type").isNotNull()).groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("log_rows")
    )
    per_win = windows.filter(F.col("sensor_type").isNotNull()).groupBy("sensor_type").agg(
        F.sum("event_count").cast("long").alias("window_rows"), F.count(F.lit(1)).alias("windows")
    )
    out = per_log.join(per_win, "sensor_type", "full").select(
        "sensor_type",
        F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"),
        F.coalesce("window_rows", F.lit(0)).cast("long").alias("window_rows"),
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
    ).withColumn("matches", F.col("log_rows") == F.col("window_rows"))
    if fail:
        bad = out.filter(~F.col("matches")).select("sensor_type").limit(5).collect()
        if bad:
            raise ReconciliationError(
                "log and windowed counts differ for: " + ", ".join(repr(r.sensor_type) for r in bad)
            )
    return out
