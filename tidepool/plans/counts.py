"""Count-window averages over keyed numbers in arrival order (``keyed_values``).

Per key, values are taken two at a time in seq order; each full pair emits
its count and the integer mean (truncated toward zero, so -3 and -4 give -3).
A key's unpaired last value stays pending and emits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.count_windows import count_window_average as pair_average
from tidepool.operators.count_windows import count_window_tails as pending_tails
from tidepool.sources.tables import read_table

PAIR = 2
SEQ_RANGE = 100_000


def keyed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyed_values")


def count_window_average(spark: SparkSession, tables_dir: str, size: int = PAIR,
                         seq_range: int = SEQ_RANGE) -> DataFrame:
    """key, bucket, n, avg for each full group of ``size`` non-null values."""
    rows = keyed_values(spark, tables_dir).select("seq", "key", "value")
    return pair_average(rows, ["key"], ["seq"], (F.col("seq") / seq_range).cast("long"),
                        "value", size)


def count_window_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """key, seq, value, pending_count of the unpaired last value of each key."""
    rows = keyed_values(spark, tables_dir).select("seq", "key", "value")
    return pending_tails(rows, ["key"], "seq", "value")


# ---------------------------------------------------------------- reference SQL

COUNT_WINDOW_AVERAGE_SQL = """
WITH r AS (
  SELECT key, value, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 2 AS bucket
  FROM keyed_values WHERE value IS NOT NULL
)
SELECT key, bucket, count(*) AS n, CAST(sum(value) AS BIGINT) // 2 AS avg
FROM r GROUP BY key, bucket HAVING count(*) = 2
"""

COUNT_WINDOW_TAILS_SQL = """
SELECT key, max(seq) AS seq, arg_max(value, seq) AS value, CAST(1 AS BIGINT) AS pending_count
FROM keyed_values WHERE value IS NOT NULL GROUP BY key HAVING count(*) % 2 = 1
"""
