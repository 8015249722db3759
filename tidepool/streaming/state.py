"""Running totals and count windows on a stream, with no key confined to one task.

A stream operator that keeps state per key sees all rows of a key in one place.  Here
each micro-batch is scanned like a table, where a key is cut into ranges, and what
earlier batches left per key is added to it: a total, and for count windows the value
that still waits for its partner.  Both are small tables below the job's folder, so a
job that was stopped goes on from them, and a batch that is replayed gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import bucketed_scan
from tidepool.sinks.changes import ChangeLog
from tidepool.streaming.runner import BatchSink

SEQ_RANGE = 100_000


class RunningTotals:
    """``foreachBatch`` target that hands each row on to ``sink`` with the total of its key so far.

    ``key`` is given with its type.  Rows must arrive in ``order`` across batches, which
    starts with a number; ``value`` must not be null, nor the key.
    """

    def __init__(self, folder: str, key: str, order: Sequence[str], value: Column, output: str, sink: BatchSink,
                 seq_range: int = SEQ_RANGE):
        self.totals = ChangeLog(f"{folder}/totals-per-key", key)
        self.key = key.split()[0]
        self.order = list(order)
        self.value = value.cast("long")
        self.output = output
        self.sink = sink
        self.seq_range = seq_range

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ranges = F.floor(F.col(self.order[0]) / self.seq_range)
            scanned = bucketed_scan(batch, [self.key], self.order, ranges, self.value, "_in_batch")
            before = self.totals.counts(batch.sparkSession, before=batch_id).select(self.key, F.col("count").alias("_before"))
            total = F.col("_in_batch") + F.coalesce("_before", F.lit(0))
            self.sink(scanned.join(before, self.key, "left").withColumn(self.output, total).select(*batch.columns, self.output), batch_id)
            self.totals(batch.select(self.key, self.value.alias("change")), batch_id)
        finally:
            batch.unpersist()


class PairAverages:
    """``foreachBatch`` target that hands the mean of every two values of a key to ``sink``.

    Rows hold ``key, value`` and ``position``, the number of the value within its key, from
    1.  A value without a partner waits for a later batch.
    """

    def __init__(self, folder: str, sink: BatchSink):
        self.waiting = ChangeLog(f"{folder}/waiting", "key long, bucket long, value long")
        self.sink = sink

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        old = self.waiting.counts(batch.sparkSession, before=batch_id).select("key", "bucket", "value")
        rows = batch.select("key", F.expr("(position - 1) div 2").alias("bucket"), "value").unionByName(old)
        pairs = rows.groupBy("key", "bucket").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("total"), F.max("value").alias("value")).persist()
        try:
            self.sink(pairs.where("n = 2").select("key", "bucket", "n", F.expr("total div 2").alias("avg")), batch_id)
            alone = pairs.where("n = 1").select("key", "bucket", "value", F.lit(1).alias("change"))
            self.waiting(alone.unionByName(old.withColumn("change", F.lit(-1))), batch_id)
        finally:
            pairs.unpersist()
