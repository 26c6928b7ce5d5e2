"""Written intermediate tables for iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import new_run_dir


class Scratch:
    """Writes tables under the shared checkpoint folder and reads them back.

    An executor may be lost at any time without a table being computed again. Unlike
    a checkpoint, a table read back carries nothing of its history into the next
    plan, so the hundredth step is planned as fast as the first.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, new_run_dir(spark, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
