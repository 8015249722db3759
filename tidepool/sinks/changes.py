"""Counted rows kept as changes, so that later micro-batches can take back earlier ones.

A batch writes by how much it changes the count of each row; the counts so far are the
sums over all batches.  A row whose count returns to zero is gone.  Every batch has a
folder of its own, written in overwrite mode, and reads only what earlier batches
wrote, so a batch that is replayed after a failure gives the same result again.

Every ``merge_every`` batches the counts so far are written out once more, and later
reads start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import path_exists


class ChangeLog:
    """``foreachBatch`` target for rows of ``schema`` with a ``change`` to their count."""

    def __init__(self, path: str, schema: str, merge_every: int = 20):
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge_every = merge_every

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        self._sum(changes.withColumn("changed_at", F.current_timestamp()), spark) \
            .write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")
        if batch_id and batch_id % self.merge_every == 0:
            self.counts(spark, before=batch_id).withColumnRenamed("count", "change") \
                .write.mode("overwrite").parquet(f"{self.path}/merged/before={batch_id}")

    def _sum(self, changes: DataFrame, spark: SparkSession) -> DataFrame:
        keys = spark.createDataFrame([], self.schema).columns
        return changes.groupBy(*keys).agg(F.sum("change").alias("change"), F.max("changed_at").alias("changed_at")) \
            .where("change <> 0")

    def _read(self, spark: SparkSession, kind: str, number: str) -> DataFrame:
        schema = f"{self.schema}, change long, changed_at timestamp, {number} long"
        if not path_exists(spark, f"{self.path}/{kind}"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/{kind}")

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What one batch changed: the rows and their ``change``."""
        return self._read(spark, "changes", "batch_id").where(F.col("batch_id") == batch_id).drop("batch_id", "changed_at")

    def counts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows with their ``count`` and last ``changed_at``, after all batches or those before ``before``."""
        changes, merged = self._read(spark, "changes", "batch_id"), self._read(spark, "merged", "before")
        if before is not None:
            changes, merged = changes.where(F.col("batch_id") < before), merged.where(F.col("before") <= before)
        start = merged.agg(F.max("before")).first()[0] or 0
        rows = changes.where(F.col("batch_id") >= start).drop("batch_id") \
            .unionByName(merged.where(F.col("before") == start).drop("before"))
        return self._sum(rows, spark).withColumnRenamed("change", "count")
