"""Find personal data: by fixed patterns, and by the words that usually stand before it.

Addresses, card and phone numbers that fixed patterns find are the seeds.  The words
before a seed make a lexical pattern ("call me at _").  Patterns and the values that
follow them form a graph: a pattern is as good as the share of its values that are
known, and a value is as good as its best pattern.  Scores are passed back and forth a
few times, and values behind a good pattern are personal data too, though no fixed
pattern describes them ("call me at 555-0123").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import bound, running_sums
from tidepool.session import checkpoint_root
from tidepool.sources.tables import read_table

# Possessive quantifiers, and starts only where a run begins or a match has just ended,
# keep the time linear in the text; they match what the plain patterns in the comments do.
KINDS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with at least 13 digits
    "card": r"[0-9](?:[\x20-]?[0-9]){12}(?:[\x20-]?[0-9])*+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NUMBER_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# What a value found by the words before it must look like.
LOOKS = {
    "email": r"@|\((?i:at)\)|\[(?i:at)\]",
    "ip": r"^[0-9A-Fa-f]*(?:[.:][0-9A-Fa-f]*){3,}$",
    "card": r"^(?:[^0-9]*[0-9]){12,19}[^0-9]*$",
    "phone": r"^(?:[^0-9A-Za-z]*[0-9]){6,15}[^0-9A-Za-z]*$",
}
# A run that may be such a value: it has a digit or an "at" sign and ends in a letter, digit or bracket.
VALUE = r"(?<![A-Za-z0-9@._%+()\[\]:-])(?=[A-Za-z._%+()\[\]:-]*+[0-9@])[A-Za-z0-9@._%+()\[\]:-]{5,}(?<=[A-Za-z0-9)\]])"

MIN_SEEDS = 3
MIN_SCORE = 0.6
ROUNDS = 3
CONTEXT_CHARS = 60


def matches(text: Column, pattern: str) -> Column:
    """``start, stop, value`` of all matches in order; places count code points, stop is exclusive."""
    def placed(gaps: Column) -> Column:
        def with_values(values: Column) -> Column:
            steps = F.zip_with(F.transform(gaps, F.length), F.transform(values, F.length), lambda g, v: g + F.coalesce(v, F.lit(0)))
            return F.zip_with(F.slice(running_sums(steps), 1, F.size(values)), values, lambda stop, value: F.struct(
                (stop - F.length(value)).alias("start"), stop.alias("stop"), value.alias("value")))
        # Only texts with a match are searched again for the values.
        return F.when(F.size(gaps) > 1, bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_values))
    none = F.array().cast("array<struct<start: bigint, stop: bigint, value: string>>")
    return F.coalesce(bound(F.split(text, pattern, -1), placed), none)


def passes_luhn(digits: Column) -> Column:
    """True when the check digit of a card number is right."""
    from_right = F.reverse(digits)
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: bound(
        F.substring(from_right, i, F.lit(1)).cast("int"),
        lambda d: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{NUMBER_TO_255}(?:\.{NUMBER_TO_255}){{3}}$")
    if kind == "card":
        return bound(digits, lambda d: F.when(F.length(d) <= 19, passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans_of_kind(text: Column, number: int, kind: str, pattern: str) -> Column:
    valid = F.filter(matches(text, pattern), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(F.lit(number).alias("kind"), m["start"], m["stop"], m["value"]))


def fixed_spans(text: Column) -> Column:
    """``kind, start, stop, value`` of everything the fixed patterns find, by kind, then start."""
    return F.concat(*(_spans_of_kind(text, i, *kind) for i, kind in enumerate(KINDS.items())))


def _other_values(text: Column, fixed: Column) -> Column:
    """Values that look like identifiers and touch nothing that the fixed patterns found."""
    free = F.filter(matches(text, VALUE), lambda m: ~F.exists(fixed, lambda f: (f["start"] < m["stop"]) & (m["start"] < f["stop"])))
    return F.transform(free, lambda m: F.struct(F.lit(None).cast("int").alias("kind"), m["start"], m["stop"], m["value"]))


def _contexts(before: Column) -> Column:
    """What stands before a value, in lower case: its last two words, and the last one if it announces a value ("tel:")."""
    words = F.array(F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1), F.regexp_extract(before, r"(\S+[:=#])\s*$", 1))
    return F.filter(F.transform(words, lambda w: F.regexp_replace(F.lower(w), r"\s+", " ")), lambda w: w.rlike(r"\p{L}\S*$"))


def _kinds_like(value: Column) -> Column:
    """The kinds that a value without a fixed pattern could be."""
    return F.array_compact(F.array(*(F.when(value.rlike(looks), F.lit(i)) for i, looks in enumerate(LOOKS.values()))))


def learn_patterns(mentions: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                   min_score: float = MIN_SCORE) -> DataFrame:
    """``context, kind, score`` of the good patterns in ``context, value, kind`` (null if unknown).

    A pattern needs ``min_seeds`` different values that are known, by a fixed pattern or
    by another good pattern, and of all its values that look like the kind they must be a
    share of ``min_score``.  Each context and value counts once, however many copies of a
    text hold them.
    """
    edges = mentions.groupBy("context", "value").agg(F.max("kind").alias("kind")).checkpoint()
    seeds = edges.where("kind IS NOT NULL").withColumn("known", F.lit(1.0))
    unknown = edges.where("kind IS NULL").select("context", "value", F.explode(_kinds_like(F.col("value"))).alias("kind"))
    sizes = seeds.drop("known").union(unknown).groupBy("context", "kind").agg(F.count("*").alias("size")).where(F.col("size") >= min_seeds)
    known = seeds
    for _ in range(rounds):
        patterns = known.groupBy("context", "kind").agg(F.count("*").alias("support"), F.sum("known").alias("weight")) \
            .where(F.col("support") >= min_seeds).join(sizes, ["context", "kind"]) \
            .select("context", "kind", (F.col("weight") / F.col("size")).alias("score")) \
            .where(F.col("score") >= min_score).checkpoint()
        values = unknown.join(patterns, ["context", "kind"]).groupBy("value", "kind").agg(F.max("score").alias("known"))
        known = seeds.union(unknown.join(values, ["value", "kind"]).select("context", "value", "kind", "known"))
    return patterns


def _said(spans: Column) -> Column:
    """``kind:start:stop`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, fixed, learned``: spans of personal data in every text.

    Both are lists of ``kind, start, stop, value``, where ``kind`` is a place in ``KINDS``;
    ``fixed`` holds what the fixed patterns find, ``learned`` what only its context gives
    away.  A null text has no spans.  Repeated rows, and rows that share an id, each have
    their own spans; rows without an id stay.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", fixed_spans(F.col("text")).alias("fixed"))
    found = found.select("doc_id", "fixed", F.transform(
        F.concat("fixed", _other_values(F.col("text"), F.col("fixed"))), lambda m: F.struct(
            m["kind"], m["start"], m["stop"], m["value"],
            _contexts(F.substring(F.col("text"), F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                                  F.least(m["start"], F.lit(CONTEXT_CHARS)))).alias("contexts"))).alias("mentions"))
    # Row numbers stay the same from here on, as the rows are written.
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    mentions = found.select("row", F.inline("mentions")).select("row", "kind", "start", "stop", "value", F.explode("contexts").alias("context"))
    patterns = learn_patterns(mentions.select("context", F.lower("value").alias("value"), "kind"))
    learned = mentions.where("kind IS NULL").withColumn("kind", F.explode(_kinds_like(F.col("value")))).join(patterns, ["context", "kind"]) \
        .groupBy("row", "start", "stop", "value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")) \
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "stop", "value"))).alias("learned"))
    none = F.array().cast("array<struct<kind: int, start: bigint, stop: bigint, value: string>>")
    return found.select("row", "doc_id", "fixed").join(learned, "row", "left") \
        .select("doc_id", "fixed", F.coalesce("learned", none).alias("learned"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the fixed finds, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.array_remove("fixed.kind", i)) for i in range(len(KINDS))]
    counts = [(F.size("fixed") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(_said(F.col("fixed")), 256).alias("base_sha256"),
                        _said(F.array_sort(F.concat("fixed", "learned"))).alias("spans"))
