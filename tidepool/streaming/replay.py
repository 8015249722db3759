"""Replaying a landed table as a stream, in its own order.

A backfill (or a check that a stream job equals its table form) writes the
table into a folder in ordered chunks, one write per chunk, and runs the job
after each: a run without a limit on files takes all new ones as one
micro-batch, so the chunks arrive in order however many files they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chunk_by_range(value: Column, low: Column, high: Column, chunks: int) -> Column:
    """Chunk number 0..chunks-1 of ``value`` within ``[low, high]``, equal-width ranges."""
    width = (high - low + F.lit(1)).cast("double") / F.lit(chunks)
    return F.least(F.floor((value - low).cast("double") / width).cast("int"), F.lit(chunks - 1))


def seq_chunks(df: DataFrame, seq: str, chunks: int) -> DataFrame:
    """Add ``_chunk``: equal ranges of the global order column ``seq``."""
    low = df.select(F.min(seq)).scalar()
    high = df.select(F.max(seq)).scalar()
    return df.withColumn("_chunk", chunk_by_range(F.col(seq), low, high, chunks))


def offset_chunks(df: DataFrame, keys: list[str], offset: str, chunks: int) -> DataFrame:
    """Add ``_chunk``: equal ranges of ``offset`` within each key (e.g. each topic partition)."""
    bounds = df.groupBy(*keys).agg(F.min(offset).alias("_lo"), F.max(offset).alias("_hi"))
    return df.join(bounds, keys).withColumn(
        "_chunk", chunk_by_range(F.col(offset), F.col("_lo"), F.col("_hi"), chunks)).drop("_lo", "_hi")


def write_chunk(df: DataFrame, folder: str, chunk: int) -> None:
    """Append chunk ``chunk`` of a frame with a ``_chunk`` column to ``folder`` as new files."""
    df.where(F.col("_chunk") == chunk).drop("_chunk") \
        .write.mode("append").parquet(folder)
