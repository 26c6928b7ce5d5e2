"""Tables with one row per key that batches update while others read them.

Keys are dealt into buckets. A batch rewrites the buckets that its keys fall into and
then publishes a new version, a short list that names the current folder of each bucket.
Readers take the newest list, so they see whole batches only. Per key the row with the
greatest order wins, whatever order batches come in; deleted keys keep a mark, so that an
older change cannot bring them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.sinks import tables as tb

DELETED = "_deleted"
VERSION = "bucket int, version long"


class KeyedTable:
    """Rows of ``schema`` by ``key``; of several rows with one key the greatest ``order`` stays.

    ``buckets`` is fixed when the table is made; a bucket should fit a task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, key: str, order: Sequence[str], buckets: int = 32):
        self.spark, self.path, self.key, self.order, self.buckets = spark, path, key, list(order), buckets
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.stored = T.StructType([*self.schema.fields, T.StructField(DELETED, T.BooleanType())])

    def versions(self) -> list[int]:
        fs, folder = tb.file_system(self.spark, f"{self.path}/versions")
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def places(self, before: int | None = None) -> dict[int, int]:
        """The version that holds each bucket now, or held it before a version."""
        known = [v for v in self.versions() if before is None or v < before]
        return dict(map(tuple, self.spark.read.schema(VERSION).parquet(f"{self.path}/versions/{known[-1]}").collect())) if known else {}

    def rows_of(self, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/rows/version={v}/bucket={b}" for b, v in places.items()]
        return self.spark.read.schema(self.stored).parquet(*paths) if paths else self.spark.createDataFrame([], self.stored)

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        return self.rows_of(self.places()).filter(~F.col(DELETED)).drop(DELETED)

    def merge(self, changes: DataFrame, version: int) -> None:
        """Apply a batch: rows of the schema and ``_deleted``. A version is applied once.

        Rows with a null key are ignored. A deletion needs only the key and the order.
        """
        if version in self.versions():
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        changes = changes.filter(F.col(self.key).isNotNull()).select(self.stored.names).persist()
        try:
            touched = [r[0] for r in changes.select(bucket).distinct().collect()]
            places = self.places(before=version)
            old = self.rows_of({b: v for b, v in places.items() if b in touched})
            best = F.max_by(F.struct(*self.stored.names), F.struct(*self.order)).alias("row")
            merged = old.unionByName(changes).groupBy(self.key).agg(best).select("row.*").withColumn("bucket", bucket)
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/version={version}")
            places |= dict.fromkeys(touched, version)
            now = self.spark.createDataFrame(list(places.items()), VERSION).coalesce(1)
            tb.publish(now, f"{self.path}/versions/{version}", f"{self.path}/_building/{version}")
        finally:
            changes.unpersist()
