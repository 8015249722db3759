"""Search documents keyed by their own text, and merging them into an index table.

A document's id is its text, so writing the same text twice is idempotent:
the index keeps one row per id and a newer write replaces the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.render import document_body, valid_document_id


def documents(df: DataFrame, text: Column, body_text: Column | None = None,
              valid_ids_only: bool = True) -> DataFrame:
    """Distinct documents ``id, body`` with ``id = text`` and body ``{"data": body_text}``.

    ``body_text`` defaults to the id.  Texts that cannot be ids (empty or over
    512 UTF-8 bytes) are left out if ``valid_ids_only``; see :func:`id_rejects`.  The distinct is a
    hash aggregate with map-side combining, so a text repeated by a third of
    all rows collapses before the shuffle.
    """
    body_src = text if body_text is None else body_text
    docs = df.select(text.alias("id"), document_body(body_src).alias("body")) \
        .where(F.col("id").isNotNull())
    if valid_ids_only:
        docs = docs.where(valid_document_id(F.col("id")))
    if body_text is None:
        return docs.dropDuplicates(["id"])
    return docs.groupBy("id").agg(F.max("body").alias("body"))


def id_rejects(df: DataFrame, text: Column) -> DataFrame:
    """Add ``id_bytes`` and ``reason`` (``empty_id`` or ``id_too_long``); keep only rejects."""
    size = F.octet_length(text)
    reason = F.when(size == 0, "empty_id").when(size > 512, "id_too_long")
    return df.withColumn("id_bytes", size.cast("int")).withColumn("reason", reason) \
        .where(text.isNotNull() & F.col("reason").isNotNull())


def upsert_index(index: DataFrame, new_docs: DataFrame, written_at: Column | None = None) -> DataFrame:
    """Merge ``new_docs (id, body)`` into ``index (doc_id, body, version, indexed_at)``.

    Untouched ids keep every column.  A new id gets version 1; an existing id
    gets the new body and its version plus one.  Touched rows get
    ``written_at`` (default: the current time) as ``indexed_at``.  One full
    outer join on the id: both sides are shuffled by id once.
    """
    when = written_at if written_at is not None else F.current_timestamp()
    new = new_docs.select(F.col("id").alias("doc_id"), F.col("body").alias("new_body"))
    merged = index.join(new, "doc_id", "full_outer")
    touched = F.col("new_body").isNotNull()
    return merged.select(
        "doc_id",
        F.when(touched, F.col("new_body")).otherwise(F.col("body")).alias("body"),
        F.when(touched, F.coalesce(F.col("version"), F.lit(0)) + 1)
         .otherwise(F.col("version")).cast("long").alias("version"),
        F.when(touched, when).otherwise(F.col("indexed_at")).alias("indexed_at"),
    )
