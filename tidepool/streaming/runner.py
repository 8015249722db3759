"""Starting stream jobs: once over what is there, or until they are stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchSink = Callable[[DataFrame, int], None]


def start(df: DataFrame, folder: str, sink: BatchSink, output_mode: str, name: str = "output",
          every: str | None = None) -> StreamingQuery:
    """Start writing ``df`` to ``sink``, resuming from the checkpoint in ``folder``.

    With ``every``, such as ``"10 seconds"``, the job looks for new input that often and
    runs until it is stopped.  Otherwise it ends with what is available now.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.outputMode(output_mode).foreachBatch(sink) \
        .option("checkpointLocation", f"{folder}/checkpoint/{name}").trigger(**trigger).start()


def run_available(df: DataFrame, folder: str, sink: BatchSink, output_mode: str, name: str = "output") -> None:
    """Process everything available now, then stop; resumable from ``folder``."""
    start(df, folder, sink, output_mode, name).awaitTermination()


def fan_out(*sinks: BatchSink | None) -> BatchSink:
    """One sink that hands every batch to several; the batch is computed once."""
    active = [s for s in sinks if s is not None]

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(active) > 1:
            batch = batch.persist()
        try:
            for sink in active:
                sink(batch, batch_id)
        finally:
            if len(active) > 1:
                batch.unpersist()
    return write
