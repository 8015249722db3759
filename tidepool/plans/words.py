"""Word counts over free text (``text_lines``, and the shared ``documents``).

Text is lower-cased and cut at runs of characters other than ASCII letters,
digits and underscore.  Totals are a hash aggregate with map-side combining,
so a word making up a third of all tokens is pre-counted in every task
before the shuffle.  The running count (one output per occurrence) numbers
each word's occurrences range by range of seq, so a hot word is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import tokens
from tidepool.operators.frequent_items import heavy_hitters
from tidepool.operators.scan import bucketed_scan
from tidepool.sources.tables import read_table

SEQ_RANGE = 10_000


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def line_tokens(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based in its line) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(F.col(text))).alias("position", "word"))


def word_totals(lines: DataFrame, text: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per word (and per ``by`` columns)."""
    toks = lines.select(*by, F.explode(tokens(F.col(text))).alias("word"))
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def text_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, source, position, word for every token of every line."""
    toks = line_tokens(text_lines(spark, tables_dir), keep=("seq", "source"))
    return toks.select("seq", "source", F.col("position").cast("int"), "word")


def word_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return word_totals(text_lines(spark, tables_dir))


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per source channel."""
    return word_totals(text_lines(spark, tables_dir), by=("source",))


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over the shared documents' text."""
    return word_totals(read_table(spark, tables_dir, "documents"), text="text")


def word_count_running(spark: SparkSession, tables_dir: str, seq_range: int = SEQ_RANGE) -> DataFrame:
    """One row per occurrence: seq, position, word and the word's count so far."""
    toks = line_tokens(text_lines(spark, tables_dir), keep=("seq",))
    out = bucketed_scan(toks, ["word"], ["seq", "position"],
                        (F.col("seq") / seq_range).cast("long"), F.lit(1).cast("long"), "n")
    return out.select("seq", F.col("position").cast("int"), "word", "n")


def top_words(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` words by occurrences, ties by word; a top-k read of the totals."""
    best = word_count_totals(spark, tables_dir).orderBy(F.desc("n"), "word").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "word"))
    return best.select(rank.cast("int").alias("rank"), "word", "n")


def approx_top_words(spark: SparkSession, tables_dir: str, report_fraction: float = 0.001,
                     error_fraction: float = 0.0005) -> DataFrame:
    """Heavy-hitter words with over-estimated counts, without counting every word.

    Every word above ``report_fraction`` of all tokens is reported, none below
    ``report_fraction - error_fraction``, and each estimate exceeds the true
    count by at most ``error_fraction`` of all tokens.
    """
    toks = text_lines(spark, tables_dir).select(F.explode(tokens(F.col("value"))).alias("word"))
    return heavy_hitters(toks, "word", report_fraction, error_fraction) \
        .select(F.col("item").alias("word"), "n_estimate")


# ---------------------------------------------------------------- reference SQL

def _tokens_sql(table: str, text: str, keep: str) -> str:
    return f"""
WITH l AS (
  SELECT {keep}, list_filter(regexp_split_to_array(lower({text}), '[^a-z0-9_]+'), lambda x: x <> '') AS arr
  FROM {table} WHERE {text} IS NOT NULL
), toks AS (
  SELECT {keep}, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS word FROM l
)
"""


TEXT_LINE_TOKENS_SQL = _tokens_sql("text_lines", "value", "seq, source") + \
    "SELECT seq, source, position, word FROM toks"

WORD_COUNT_TOTALS_SQL = _tokens_sql("text_lines", "value", "seq") + \
    "SELECT word, count(*) AS n FROM toks GROUP BY word"

WORD_COUNT_BY_SOURCE_SQL = _tokens_sql("text_lines", "value", "seq, source") + \
    "SELECT source, word, count(*) AS n FROM toks GROUP BY source, word"

DOCUMENTS_WORD_COUNT_SQL = _tokens_sql("documents", "text", "doc_id") + \
    "SELECT word, count(*) AS n FROM toks GROUP BY word"

WORD_COUNT_RUNNING_SQL = _tokens_sql("text_lines", "value", "seq") + """
SELECT seq, position, word,
  count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS UNBOUNDED PRECEDING) AS n
FROM toks
"""

TOP_WORDS_SQL = _tokens_sql("text_lines", "value", "seq") + """
, t AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM t ORDER BY n DESC, word LIMIT 100
"""
