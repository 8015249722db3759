"""Mix the documents of several sources to target weights, in words.

A source's target is its weighted share of a budget.  Whole passes over the source
come first; what is left of the target is fitted by choosing documents whose lengths
add up to it.  Only the number of documents of each exact length matters for that, so
the fit works on counts: a proportional part of every length, then a bounded knapsack
for the rest.  Which documents of a length are taken is a seeded draw.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root, ensure_on_executors
from tidepool.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
LOTS = 1024


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], most_passes: int = 3) -> dict[str | None, float]:
    """Words to take of each source, together as many as all sources have.

    Weights go to sources by code point, null last, repeating.  No source gives more
    than ``most_passes`` times its size; what it can't give goes to the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), names
    while open_:
        unit = left / sum(weight[name] for name in open_)
        full = [name for name in open_ if unit * weight[name] > most_passes * sizes[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in open_}
        targets |= {name: float(most_passes * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_ = [name for name in open_ if name not in full]
    return targets


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, exact_below: int = 1 << 16) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as found.

    All but ``exact_below`` words are taken as a proportional part of each length, then
    from the longest documents; a bounded knapsack over the remaining ones fits the rest.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    take = (counts.astype(object) * max(budget - exact_below, 0) // total).astype(np.int64)
    left = budget - int((lengths * take).sum())
    for i in np.argsort(-lengths):
        if left <= exact_below:
            break
        more = min(int(counts[i] - take[i]), left // int(lengths[i]), -(-(left - exact_below) // int(lengths[i])))
        take[i] += more
        left -= more * int(lengths[i])
    left = min(left, exact_below)
    # reached_by[s]: the last lot of documents that first made the sum s.
    reachable = np.zeros(left + 1, bool)
    reachable[0] = True
    reached_by = np.full(left + 1, -1)
    lots: list[tuple[int, int]] = []
    for i in np.flatnonzero((lengths <= left) & (take < counts)):
        spare, lot = int(min(counts[i] - take[i], left // lengths[i])), 1
        while spare and not reachable[left]:
            lot = min(lot, spare)
            spare -= lot
            step = lot * int(lengths[i])
            if step <= left:
                new = np.flatnonzero(reachable[:left + 1 - step] & ~reachable[step:]) + step
                reachable[new] = True
                reached_by[new] = len(lots)
                lots.append((i, lot))
            lot *= 2
    at = int(np.flatnonzero(reachable)[-1])
    while at:
        i, lot = lots[reached_by[at]]
        take[i] += lot
        at -= lot * int(lengths[i])
    return take


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    rows["take"] = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["rest"].iloc[0]))
    return rows[["source_key", "size", "take"]]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """The documents with a column ``mix``: size, source_size, target and words taken.

    ``docs`` has ``doc_id``, ``source`` and ``mix_size``, its number of words.
    ``taken`` is the document's size times how often the mix holds it, at most
    three.  Documents without words are never taken.  A null source is a source of
    its own.  The totals per source reach the driver, as the weights come from there.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ensure_on_executors(spark)
    # A prefix tells a null source from an empty name, and makes the key joinable.
    draw = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.withColumns({"mix_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                             "mix_draw": draw, "mix_lot": F.pmod(F.shiftright(draw, 20), F.lit(LOTS))})
    lots = docs.groupBy(F.col("mix_key").alias("source_key"), F.col("mix_size").alias("size"),
                        F.col("mix_lot").alias("lot")).agg(F.count("*").alias("n")).checkpoint()
    sizes = {r.source_key[1:] if r.source_key else None: r.words for r in
             lots.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    goals = [("" if name is None else "=" + name, sizes[name], target,
              int(target // sizes[name]) if sizes[name] else 0,
              round(target - sizes[name] * (target // sizes[name])) if sizes[name] else 0)
             for name, target in source_targets(sizes, weights).items()]
    goals = spark.createDataFrame(goals, "source_key string, source_size long, target double, passes int, rest long")

    lengths = lots.where("size > 0").groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    takes = lengths.join(goals.select("source_key", "rest"), "source_key") \
        .groupBy("source_key").applyInPandas(_fit_source, "source_key string, size long, take long")
    # A length may have very many documents; the draw is made lot by lot.
    before = F.sum("n").over(Window.partitionBy("source_key", "size").orderBy("lot")) - F.col("n")
    plan = lots.withColumn("before", before).join(takes, ["source_key", "size"], "left").join(goals, "source_key") \
        .select(F.col("source_key").alias("mix_key"), F.col("size").alias("mix_size"), F.col("lot").alias("mix_lot"),
                F.struct("source_size", "target", "passes", (F.coalesce("take", F.lit(0)) - F.col("before")).alias("open")).alias("mix_plan"))
    place = F.row_number().over(Window.partitionBy("mix_key", "mix_size", "mix_lot").orderBy("mix_draw", "doc_id"))
    times = F.col("mix_plan.passes") + (F.col("mix_place") <= F.col("mix_plan.open")).cast("int")
    return docs.withColumn("mix_place", place).join(plan, ["mix_key", "mix_size", "mix_lot"]) \
        .withColumn("mix", F.struct(F.col("mix_size").alias("size"), "mix_plan.source_size", "mix_plan.target",
                                    (F.col("mix_size") * times).alias("taken"))) \
        .drop("mix_key", "mix_size", "mix_lot", "mix_draw", "mix_place", "mix_plan")


def word_count(text: str) -> F.Column:
    """Runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeat_to_weights(docs: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """The mix itself: each document as often as the mix holds it, with its own columns."""
    mixed = mix_sources(docs.withColumn("mix_size", word_count("text")), weights)
    times = F.when(F.col("mix.size") > 0, F.col("mix.taken") / F.col("mix.size")).otherwise(0).cast("int")
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), times)).alias("mix_copy")).drop("mix_copy")


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    sized = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("mix_size"))
    return mix_sources(sized.checkpoint()).select("doc_id", "mix.*")
