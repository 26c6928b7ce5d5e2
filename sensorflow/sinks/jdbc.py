"""Database sinks: batched JDBC appends and per-key upserts that tolerate replays.

``jdbc_append`` and ``jdbc_upsert_latest`` target a real database through
Spark's JDBC writer: rows are inserted from the executors in batches of
``batchsize`` (1,000 by default), and the writer retries a failed batch. To make
a replayed micro-batch write nothing twice, rows first go to a staging table
named after the batch, and one statement then moves them, skipping keys that
are already present (or, for latest-value tables, keeping the newer window).

``write_batch`` of :mod:`sensorflow.sinks.tables` gives the same guarantees on Parquet
tables, which need no database server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 1000


def _execute(spark: SparkSession, url: str, properties: dict[str, str], sql: str) -> None:
    """Run one statement on the database from the driver, over the JVM's JDBC driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def jdbc_append(
    batch: DataFrame,
    batch_id: int,
    url: str,
    table: str,
    key_cols: tuple[str, ...] = ("stream", "shard", "seq"),
    properties: dict[str, str] | None = None,
) -> None:
    """Insert one micro-batch into ``table`` once, even when the batch is replayed.

    For use inside ``foreachBatch``. The staging table is overwritten by a replay,
    and the move skips rows whose key the target already holds.
    """
    props = dict(properties or {})
    stage = f"{table}_stage_{int(batch_id)}"
    (
        batch.write.mode("overwrite")
        .option("batchsize", str(BATCH_ROWS))
        .jdbc(url, stage, properties=props)
    )
    cols = ", ".join(batch.columns)
    on = " AND ".join(f"t.{c} = s.{c}" for c in key_cols)
    _execute(
        batch.sparkSession, url, props,
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {on})",
    )
    _execute(batch.sparkSession, url, props, f"DROP TABLE {stage}")


def jdbc_upsert_latest(
    batch: DataFrame,
    batch_id: int,
    url: str,
    table: str,
    value_col: str,
    properties: dict[str, str] | None = None,
) -> None:
    """Merge one batch of windows into a latest-value table keyed by sensor type.

    The batch is reduced to the newest window per type first; the merge then
    replaces a row only when the incoming window is at least as new.
    """
    props = dict(properties or {})
    newest = batch.groupBy("sensor_type").agg(
        F.max_by(F.struct(value_col, "window_start"), F.col("window_start")).alias("w")
    ).select("sensor_type", f"w.{value_col}", "w.window_start")
    stage = f"{table}_stage_{int(batch_id)}"
    newest.write.mode("overwrite").jdbc(url, stage, properties=props)
    _execute(
        batch.sparkSession, url, props,
        f"MERGE INTO {table} t USING {stage} s ON (t.sensor_type = s.sensor_type) "
        f"WHEN MATCHED AND s.window_start >= t.window_start THEN "
        f"UPDATE SET {value_col} = s.{value_col}, window_start = s.window_start "
        f"WHEN NOT MATCHED THEN INSERT (sensor_type, {value_col}, window_start) "
        f"VALUES (s.sensor_type, s.{value_col}, s.window_start)",
    )
    _execute(batch.sparkSession, url, props, f"DROP TABLE {stage}")
