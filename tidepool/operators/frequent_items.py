"""Frequent items with guaranteed error, via mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters for the items of its partition
(pandas inside the task, on Arrow batches), subtracting the ``(k+1)``-th
largest counter from all whenever it prunes.  Summaries are merged by adding
counters in a distributed aggregate.  With ``D`` the sum of all subtractions,
every merged counter ``c`` satisfies ``true - D <= c <= true``, and
``D <= T / (k + 1)`` for ``T`` items in all (Agarwal et al., *Mergeable
Summaries*, 2012).  Reporting ``c + D`` over-estimates by at most
``T / (k + 1)``.

No task holds more than its own partition's distinct items, and the merge
moves at most ``k`` rows per task instead of every distinct item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import ensure_on_executors

_SUMMARY_SCHEMA = "item string, count long, removed long, seen long"


def _prune(counts: pd.Series, k: int) -> tuple[pd.Series, int]:
    if len(counts) <= k:
        return counts, 0
    cut = int(counts.nlargest(k + 1).iloc[-1])
    return counts[counts > cut] - cut, cut


def _summarize(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        removed = 0
        seen = 0
        for batch in batches:
            items = batch["item"].dropna()
            seen += len(items)
            counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts, cut = _prune(counts, k)
                removed += cut
        counts, cut = _prune(counts, k)
        removed += cut
        summary = pd.DataFrame({"item": counts.index.astype(str),
                                "count": counts.to_numpy(dtype="int64"),
                                "removed": 0, "seen": 0})
        # A row with a null item carries the task's total subtraction and item count.
        tally = pd.DataFrame({"item": [None], "count": [0], "removed": [removed], "seen": [seen]})
        yield pd.concat([summary, tally], ignore_index=True).astype(
            {"count": "int64", "removed": "int64", "seen": "int64"})
    return run


def heavy_hitters(items: DataFrame, column: str, report_fraction: float,
                  error_fraction: float) -> DataFrame:
    """Items whose estimated count exceeds ``report_fraction`` of all items.

    Returns ``item, n_estimate`` with ``true <= n_estimate <= true +
    error_fraction * T``.  Every item above ``report_fraction * T`` is
    reported; none below ``(report_fraction - error_fraction) * T`` is.
    """
    if not 0 < error_fraction < report_fraction:
        raise ValueError("need 0 < error_fraction < report_fraction")
    k = math.ceil(1.0 / error_fraction)
    ensure_on_executors(items.sparkSession)
    merged = items.select(F.col(column).cast("string").alias("item")) \
        .mapInPandas(_summarize(k), _SUMMARY_SCHEMA) \
        .groupBy("item").agg(F.sum("count").alias("count"), F.sum("removed").alias("removed"),
                             F.sum("seen").alias("seen"))
    # One scalar subquery (a struct) carries both totals, so the summaries are
    # computed once for it and once for the items, not once per total.
    tally = merged.where(F.col("item").isNull()) \
        .select(F.struct(F.max("removed").alias("removed"), F.max("seen").alias("seen"))).scalar()
    estimate = F.col("count") + tally["removed"]
    return merged.where(F.col("item").isNotNull()) \
        .where(estimate > F.lit(report_fraction) * tally["seen"]) \
        .select(F.col("item"), estimate.cast("long").alias("n_estimate"))
