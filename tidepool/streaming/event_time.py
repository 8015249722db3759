"""The event-time sums over socket lines as a stream that judges lateness line by line.

A stream operator moves its watermark only between batches, so what it drops depends on
where the input is cut.  Here each batch is traced in arrival order, starting from the
largest event time of all batches before, and adds to the sums of its windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.time import interval_ms
from tidepool.operators.lateness import trace_watermark
from tidepool.operators.rows import keep_rows
from tidepool.plans.timed import ARRIVAL_RANGE, DELAY, WINDOW, parse_timed_lines, shown_windows
from tidepool.session import path_exists, run_folder
from tidepool.streaming.runner import BatchSink, start
from tidepool.streaming.sources import table_stream

PARTS = "window_start_ms long, window_end_ms long, total long, dropped long, batch_id long"
CLOCK = "latest_ms long, late_lines long, batch_id long"


class EventTimeSums:
    """``foreachBatch`` target for lines of ``seq, arrival, value`` in arrival order.

    Writes below ``folder``, a folder per batch: ``windows`` (what the batch adds to each
    window), ``late`` (lines dropped as late), ``quarantine`` (lines that do not parse)
    and ``clock`` (the largest event time so far, and the number of late lines).
    ``on_totals`` gets ``window_start, window_end, total`` of the windows that a batch closes.
    """

    def __init__(self, folder: str, window: str = WINDOW, delay: str = DELAY, on_totals: BatchSink | None = None):
        self.folder = folder
        self.window_ms = interval_ms(window)
        self.delay_ms = interval_ms(delay)
        self.on_totals = on_totals
        self.query: StreamingQuery | None = None

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """One of the outputs over all batches; empty before the first."""
        path = f"{self.folder}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = parse_timed_lines(batch.select("seq", "arrival", F.col("value").alias("line"))).persist()
        try:
            self._write(keep_rows(lines, F.col("reason").isNotNull()).select("seq", "line", "reason"), "quarantine", batch_id)
            before = self.read(spark, "clock", CLOCK).where(F.col("batch_id") < batch_id).agg(F.max("latest_ms")).first()[0]
            ranges = F.floor(F.unix_millis("arrival") / F.lit(interval_ms(ARRIVAL_RANGE)))
            traced = trace_watermark(keep_rows(lines, F.col("reason").isNull()), ["arrival", "seq"], ranges, "ts_ms",
                                     self.delay_ms, self.window_ms, earlier_ms=before).persist()
            try:
                self._write(traced.where("late").select("seq", "ts_ms", "value", "window_start_ms", "watermark_ms"), "late", batch_id)
                self._write(traced.groupBy("window_start_ms", "window_end_ms").agg(
                    F.sum(F.when(~F.col("late"), F.col("value").cast("long"))).alias("total"),
                    F.count_if("late").alias("dropped")), "windows", batch_id)
                self._write(traced.agg(F.greatest(F.max("ts_ms"), F.lit(before).cast("long")).alias("latest_ms"),
                                       F.count_if("late").alias("late_lines")).coalesce(1), "clock", batch_id)
            finally:
                traced.unpersist()
        finally:
            lines.unpersist()
        if self.on_totals:
            after = self.read(spark, "clock", CLOCK).where(F.col("batch_id") == batch_id).first().latest_ms
            passed = F.try_add("window_end_ms", F.lit(self.delay_ms)) <= after
            if before is not None:
                passed &= F.try_add("window_end_ms", F.lit(self.delay_ms)) > before
            self.on_totals(self.sums(spark, batch_id).where(passed & F.col("total").isNotNull())
                           .select(*self._bounds(), "total"), batch_id)

    @staticmethod
    def _bounds() -> list:
        return [F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis("window_end_ms").alias("window_end")]

    def sums(self, spark: SparkSession, last_batch: int | None = None) -> DataFrame:
        """``window_start_ms, window_end_ms, total, dropped`` up to a batch; windows a timestamp can't hold are left out."""
        parts = self.read(spark, "windows", PARTS)
        if last_batch is not None:
            parts = parts.where(F.col("batch_id") <= last_batch)
        return shown_windows(parts).groupBy("window_start_ms", "window_end_ms") \
            .agg(F.sum("total").alias("total"), F.sum("dropped").alias("dropped"))

    def latest(self, spark: SparkSession) -> DataFrame:
        """Every window with a valid line: its total (null if all its lines were late) and late lines."""
        return self.sums(spark).select(*self._bounds(), "total", "dropped")

    def late_lines(self, spark: SparkSession) -> int:
        """Lines dropped as late so far."""
        return self.read(spark, "clock", CLOCK).agg(F.coalesce(F.sum("late_lines"), F.lit(0))).first()[0]


def run_event_time_sum(spark: SparkSession, lines: DataFrame, folder: str, on_totals: BatchSink | None = None,
                       every: str | None = None) -> tuple[EventTimeSums, int]:
    """Run the event-time sums; returns them and the number of late lines that this run dropped.

    With ``every`` the job keeps running until ``query`` of the sums is stopped.
    """
    sums = EventTimeSums(folder, on_totals=on_totals)
    before = sums.late_lines(spark)
    sums.query = start(lines.select("seq", "arrival", "value"), folder, sums, "append", "lines", every)
    if every:
        return sums, 0
    sums.query.awaitTermination()
    return sums, sums.late_lines(spark) - before


def event_time_sum_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Sum per 5 s event-time window from a stream over the socket lines, and the late lines dropped from it."""
    folder = folder or run_folder(spark, "event-time-sum")
    return run_event_time_sum(spark, table_stream(spark, tables_dir, "timed_lines"), folder)[0].latest(spark)
