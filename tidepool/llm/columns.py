"""Helpers for longer column expressions, and for names and keys of rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _sums_from(values: Column, start: Column) -> Column:
    """``start``, then ``start`` plus the first value, the first two, and so on."""
    return F.aggregate(values, F.array(start.cast("long")), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))


def running_sums(values: Column, chunk: int = 500) -> Column:
    """Each value plus all before it.

    Appending to an array copies it, so long arrays are summed in chunks.
    """
    def cut(values: Column) -> Column:
        starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(chunk)))
        return F.coalesce(F.transform(starts, lambda at: F.slice(values, at, F.lit(chunk))), F.array().cast("array<array<int>>"))

    def summed(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda total, v: total + v))
        return bound(_sums_from(totals, F.lit(0)), lambda before: F.flatten(F.transform(
            parts, lambda part, i: F.slice(_sums_from(part, before[i]), F.lit(2), F.size(part)))))

    return bound(bound(values, cut), summed)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_key(docs: DataFrame, key: str) -> DataFrame:
    """Add ``key``, a long that orders texts like ``doc_id`` and tells those of one id apart.

    Rows that repeat an id and its text share a key.  Rows without an id have none.
    """
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn(key, F.col("doc_id"))
    checkpoint_root(docs.sparkSession)
    text = free_name(docs, "text_hash")
    hashed = docs.withColumn(text, F.xxhash64("text"))
    keys = hashed.where("doc_id IS NOT NULL").select("doc_id", text).distinct().orderBy("doc_id", text) \
        .withColumn(key, F.monotonically_increasing_id()).checkpoint()
    return hashed.join(keys, ["doc_id", text], "left").select(*docs.columns, key)
