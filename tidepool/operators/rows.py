"""Row selection after parsing.

``df.where(cond)`` on a column computed by a projection is pushed below that
projection, and Catalyst substitutes the column's expression into the
filter.  For parsed columns this means every line is split, matched and cast
twice: once in the filter and once in the projection.  :func:`keep_rows`
instead generates zero or one copy of each row, which keeps the test above
the parse; the plan stays inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true (null counts as false)."""
    copies = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(copies).alias("_keep_row")).drop("_keep_row")


def fail_on_reason(df: DataFrame, reason: Column, what: Column) -> DataFrame:
    """Raise on the first row with a non-null ``reason``; otherwise pass rows through.

    The check is a filter, so column pruning cannot skip it even when no later
    step reads the failing field.
    """
    message = F.concat(F.lit("malformed input at "), what.cast("string"), F.lit(": "), reason)
    return df.where(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
