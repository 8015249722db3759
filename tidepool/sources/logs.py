"""Log files dropped into a watched directory.

The landed form has one row per line: ``file_path, file_modified, line_no,
value``.  A directory watch skips hidden and temporary files (any path
component starting with ``.`` or ``_``) and reads each file once; a file is a
distinct ``(file_path, file_modified)``, so a renamed or rewritten copy is a
new file while a repeated listing is not.

Log lines look like ``millis LEVEL message...`` and split on single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.fields import field, split_fields, strict_long

LINE_ID = ["file_path", "file_modified", "line_no"]

# A path component that starts with '.' or '_' marks a hidden or temporary file.
HIDDEN_PATH = r"(^|/)[._]"


def visible(path: Column) -> Column:
    """True for files a directory watch reads."""
    return ~path.rlike(HIDDEN_PATH)


def scanned_lines(lines: DataFrame) -> DataFrame:
    """Lines of visible files, each line of each file once."""
    return lines.where(visible(F.col("file_path"))).dropDuplicates(LINE_ID)


def parse_log_line(df: DataFrame, line: Column) -> DataFrame:
    """Add ``ts_ms``, ``key`` and ``reason`` (null when the line parses).

    A line parses when at least two fields remain after trailing empty ones
    drop and the first is a 64-bit integer; ``key`` is the second field
    verbatim (empty after a double space).  ``reason`` is ``missing_field``
    or ``bad_time``; tabs are not separators.
    """
    fields = split_fields(line, " ")
    ts = strict_long(field(fields, 0))
    reason = F.when(F.size(fields) < 2, F.lit("missing_field")).when(ts.isNull(), F.lit("bad_time"))
    return df.withColumn("reason", reason) \
        .withColumn("ts_ms", F.when(F.col("reason").isNull(), ts)) \
        .withColumn("key", F.when(F.col("reason").isNull(), field(fields, 1)))


def watch_directory(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    **options: str) -> DataFrame:
    """Stream the lines of new files under ``path`` (recursively).

    Spark's file source skips names starting with ``.`` or ``_``, reads
    ``.gz`` transparently and records every file it has read in the query's
    checkpoint, so a restarted watch never reads a file twice.  Rows carry
    ``file_path``, ``file_modified`` and ``value``.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("value"))
