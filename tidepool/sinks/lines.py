"""Text-line outputs: one record per line in a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, column: str, path: str, mode: str = "append") -> None:
    """Write ``column`` of a table as text lines below ``path`` (one file per task)."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


class LineSink:
    """``foreachBatch`` target writing one column as text lines, one folder per batch.

    Each micro-batch overwrites its own ``batch_id=N`` folder, so a batch
    replayed after a failure does not duplicate its lines.
    """

    def __init__(self, path: str, column: str):
        self.path = path.rstrip("/")
        self.column = column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_lines(batch, self.column, f"{self.path}/batch_id={batch_id}", mode="overwrite")
