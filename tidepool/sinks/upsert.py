"""A keyed table written by micro-batches, where a newer row replaces an older one.

Each micro-batch lands in its own folder ``batch_id=N``, written in overwrite
mode, so a batch replayed after a failure replaces its own earlier attempt
instead of adding to it: the write is idempotent and the sink exactly-once
together with the query's checkpoint.  Readers take the newest row per key.
Old batch folders can be compacted into one by rewriting :meth:`latest`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import path_exists


class UpsertSink:
    """``foreachBatch`` target keeping the newest row per ``keys`` under ``path``.

    ``unique`` says that no batch holds a key twice, so that batches are written as they are.
    """

    def __init__(self, path: str, keys: Sequence[str], unique: bool = False):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.unique = unique

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch if self.unique else batch.dropDuplicates(self.keys)
        rows.write.mode("overwrite") \
            .parquet(f"{self.path}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write_batch(batch, batch_id)

    def exists(self, spark: SparkSession) -> bool:
        """True once any batch has been written."""
        return path_exists(spark, self.path)

    def latest(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """One row per key: the row of the newest batch that wrote it.

        Before any batch has been written the result is empty (``schema`` is
        then required to give it columns).
        """
        if not self.exists(spark):
            if schema is None:
                raise ValueError(f"nothing written to {self.path} yet and no schema given")
            return spark.createDataFrame([], schema)
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema + ", batch_id long")
        rows = reader.parquet(self.path)
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_row"))
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
