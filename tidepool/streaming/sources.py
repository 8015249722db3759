"""Streaming reads of landed tables and folders, and the end-of-input marker."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepool.session import path_exists
from tidepool.sources.tables import table_path


def _file_pattern(path: str) -> str:
    # The file stream source rejects a plain file path (it needs a folder or a
    # glob); bracketing the last character turns the path into an exact glob.
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table; new files of the table arrive as new micro-batches."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return folder_stream(spark, _file_pattern(path), schema, max_files_per_trigger)


def folder_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, oldest first, each file read once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# Time of the end-of-input marker: later than any real event.
END_OF_INPUT = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


class EndOfInput:
    """A control stream that, when written, moves the watermark past all data.

    A finite replay never advances its watermark past the last windows and
    sessions, so they would stay open.  Union :meth:`stream` into a job after
    its parsing and filtering (filters could otherwise drop the marker before
    it reaches the watermark), and call :meth:`mark` once all input is in: the
    marker row, whose payload columns are null, closes every open window and
    is itself removed by the job's ``count(value) > 0`` style check.

    The checkpoint keeps that watermark, so rows read later would all be late.
    :meth:`finish` records that the final run is complete, and :meth:`stream` then
    refuses the folder.  A final run that was cut short can still be resumed.
    """

    def __init__(self, folder: str, schema: StructType, time_col: str):
        self.folder = folder
        self.schema = schema
        self.time_col = time_col

    def stream(self, spark: SparkSession) -> DataFrame:
        if path_exists(spark, f"{self.folder}-finished"):
            raise RuntimeError(f"{self.folder}: this run has closed all its windows; start new input in a new folder")
        # An empty write creates the folder, so the stream can start before any marker.
        if not path_exists(spark, self.folder):
            spark.createDataFrame([], self.schema).write.parquet(self.folder)
        return folder_stream(spark, self.folder, self.schema)

    def mark(self, spark: SparkSession) -> None:
        row = {f.name: None for f in self.schema.fields}
        row[self.time_col] = END_OF_INPUT
        spark.createDataFrame([tuple(row[f.name] for f in self.schema.fields)], self.schema) \
            .coalesce(1).write.mode("append").parquet(self.folder)

    def finish(self, spark: SparkSession) -> None:
        """Record that everything up to the marker has been written."""
        spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.folder}-finished")
