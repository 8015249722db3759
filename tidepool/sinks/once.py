"""Micro-batches stored without the rows that came before.

A stream's own de-duplication keeps every key it has seen in memory, or in state that is
written for each row.  Here the keys seen are those of the batches already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import adaptive, path_exists, small_tasks


class StoredOnce:
    """``foreachBatch`` target that hands every row to ``sinks`` once per ``keys``, however often it comes.

    Each batch is stored under ``path`` before the sinks read it, so they share one
    computation.  A batch that is replayed after a failure is compared with earlier batches
    only, and so gives the same rows again.  Null keys equal each other.
    """

    def __init__(self, path: str, keys: Sequence[str], *sinks: Callable[[DataFrame, int], None] | None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.sinks = [s for s in sinks if s is not None]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.path}/batch_id={batch_id}"
        with adaptive(spark):
            # One shuffle for both steps; without it, rows would be sorted before and after.
            new = batch.repartition(*self.keys).dropDuplicates(self.keys)
            if batch_id and path_exists(spark, self.path):
                stored = spark.read.schema(batch.select(*self.keys, F.lit(0).alias("batch_id")).schema).parquet(self.path) \
                    .where(F.col("batch_id") < batch_id)
                new = new.join(stored, [new[k].eqNullSafe(stored[k]) for k in self.keys], "left_anti")
            with small_tasks(spark):
                new.write.mode("overwrite").parquet(folder)
            rows = spark.read.schema(batch.schema).parquet(folder)
            for sink in self.sinks:
                sink(rows, batch_id)
