"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from MinHash tables whose keys are tensored: two collections of
``HALVES`` short hashes each are computed, and every pair of a left and a right
one is the key of a table.  That gives HALVES**2 tables for 2 * HALVES hashes.  At
a similarity of 0.75 a pair shares no table with a chance of 2 * 0.4375**12, about
one in 10,000, and far less above.

Documents that share a table are verified on their full shingle sets.  A group of
copies can be large, so each document is first compared with one pivot, the smallest
id of most of its tables.  Tables that this leaves with more than one component are
settled by ``_link_rest``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm import text_arrays as ta
from tidepool.llm.columns import free_name
from tidepool.operators.components import connected_components
from tidepool.session import checkpoint_root, ensure_on_executors
from tidepool.sources.tables import read_table

SHINGLE_WORDS = 5
HALVES = 12
HASHES_PER_HALF = 2
_rng = np.random.default_rng(20260309)
_XOR, _TIMES = (_rng.integers(0, 2**63, 2 * HALVES * HASHES_PER_HALF, dtype=np.uint64) for _ in range(2))


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and where each set begins.

    Words are lower-cased (A-Z) runs without ASCII white space.  A text with
    fewer words than a shingle has one shingle of all its words.
    """
    hashes, first = ta.word_hashes(column, lower=True)
    sums = ta.prefix_hash(hashes)
    shingles = ta.rolling_hash(sums, words)
    short = ta.span_hash(sums, first[:-1], first[1:])
    sets = []
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        sets.append(np.unique(shingles[a:b - words + 1]) if b - a >= words else short[i:i + (b > a)])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64),
            np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in ta.text_blocks(batches):
        shingles, offsets = shingle_sets(block.column(1))
        sizes = np.diff(offsets)
        filled = np.flatnonzero(sizes)
        halves = np.zeros((len(filled), 2 * HALVES), np.uint64)
        whole = np.zeros(len(sizes), np.uint64)
        if len(filled):
            begins = offsets[:-1][filled]
            whole[filled] = np.add.reduceat(ta.mix(shingles), begins)
            for k, (x, t) in enumerate(zip(_XOR, _TIMES | np.uint64(1))):
                lowest = np.minimum.reduceat((shingles ^ x) * t, begins)
                halves[:, k // HASHES_PER_HALF] = ta.mix(halves[:, k // HASHES_PER_HALF] + lowest)
        lists = np.full(len(sizes) + 1, 0, np.int32)
        lists[filled + 1] = 2 * HALVES
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(sizes), pa.array(ta.as_long(whole)),
             pa.ListArray.from_arrays(pa.array(np.cumsum(lists, dtype=np.int32)), pa.array(ta.as_long(halves.ravel())))],
            ["doc_id", "n_shingles", "set_hash", "halves"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in ta.text_blocks(batches):
        shingles, offsets = shingle_sets(block.column(1))
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ta.as_long(shingles)))],
            ["doc_id", "shingles"])


def _shared_tables(sketches: DataFrame) -> DataFrame:
    """``key, doc_id, pivot``: who is in each tensored table of several documents, and its smallest id."""
    halves = sketches.select("doc_id", F.posexplode("halves").alias("place", "half"))
    again = halves.groupBy("place", "half").agg(F.count("*").alias("n")).where("n > 1").select("place", "half")
    # A half that nobody else has can't complete a key that somebody else has.
    halves = halves.join(again, ["place", "half"]).groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("place") < HALVES, F.struct("place", "half"))).alias("left"),
        F.collect_list(F.when(F.col("place") >= HALVES, F.struct("place", "half"))).alias("right")) \
        .where("size(left) > 0 AND size(right) > 0").checkpoint()
    keys = halves.select("doc_id", "right", F.explode("left").alias("l")) \
        .select("doc_id", "l", F.explode("right").alias("r")).select("doc_id", F.xxhash64("l", "r").alias("key"))
    tables = keys.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")) \
        .where("pivot < last").select("key", "pivot")
    return keys.join(tables, "key")


def _closest_pivots(tables: DataFrame) -> DataFrame:
    """Each document with the pivot that it meets in most tables, as ``src, dst``."""
    return tables.where("doc_id > pivot").groupBy("doc_id", "pivot").agg(F.count("*").alias("n")) \
        .groupBy(F.col("doc_id").alias("src")) \
        .agg(F.max_by("pivot", F.struct("n", -F.col("pivot"))).alias("dst"))


def _undecided(tables: DataFrame, compared: DataFrame, labels: DataFrame) -> DataFrame:
    """Ids in the tables where two documents may be similar that no link connects yet."""
    met = tables.join(compared.select(F.col("src").alias("doc_id"), "dst"), "doc_id", "left") \
        .join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .withColumn("label", F.coalesce("component", "doc_id"))
    mixed = met.groupBy("key").agg(
        F.count("*").alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi"),
        F.bool_and(F.col("doc_id").eqNullSafe(F.col("pivot")) | F.col("dst").eqNullSafe(F.col("pivot"))).alias("done")) \
        .where("lo < hi AND NOT (n = 2 AND done)").select("key")
    return tables.join(mixed, "key").select("doc_id").distinct()


def _rare_shared_shingles(sets: DataFrame, similarity: int) -> DataFrame:
    """The shingles by which linked documents must find each other.

    Order every set from its rarest shingle on.  Two sets that are similar enough
    share one among their first n - ceil(similarity * n) + 1, so text that many
    documents have in common makes no candidates where the rest differs.  ``rest``
    counts the set's shingles from this one on that any other set has.
    """
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    first = F.floor((F.col("n") * (100 - similarity)) / 100).cast("int") + 1
    return each.join(counts, "shingle").groupBy("doc_id", "n") \
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("known")) \
        .select("doc_id", "n", F.expr("slice(known, 1, greatest(0, "
                                      f"cast(floor(n * {100 - similarity} / 100) as int) + 1 - (n - size(known))))")
                .alias("first"), F.size("known").alias("known")) \
        .select("doc_id", "n", "known", F.posexplode("first.shingle").alias("at", "shingle")) \
        .select("doc_id", "n", (F.col("known") - F.col("at")).alias("rest"), "shingle")


def _compare(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``src, dst``, and in ``linked`` whether their full sets are similar enough."""
    # Many pairs can have one pivot, so its set travels to them and not they to it.
    a = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a"))
    b = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return pairs.join(b, "dst").join(a, "src").withColumn("common", common) \
        .select("src", "dst", F.expr(f"100 * common >= {similarity} * (size(a) + size(b) - common)").alias("linked"))


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("src", "dst")).alias("id"))


def _link_rest(sets: DataFrame, links: DataFrame, labels: DataFrame, similarity: int, pivots: int = 16) -> DataFrame:
    """``links`` and those that still connect different components within ``sets``.

    Documents meet in buckets, one per rare shingle.  Every bucket that holds more
    than one component compares its first ``pivots`` members with its members in
    other components and lets those pivots go; their number grows each time.  Those
    with the fewest shingles of their own come first, as they link most others.  A
    pair is taken up at the first shingle that it shares, so it is left out where
    the shingles from there on are too few for the similarity.  The
    loop ends when no bucket is left with two components, so no link between
    components is missed and a group of n copies costs about n comparisons.
    """
    buckets = _rare_shared_shingles(sets, similarity)
    while True:
        labelled = buckets.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
            .withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
        mixed = labelled.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
            .where("lo < hi").select("shingle")
        place = F.row_number().over(Window.partitionBy("shingle").orderBy(F.col("n") - F.col("rest"), "doc_id"))
        members = labelled.join(mixed, "shingle").withColumn("place", place).checkpoint()
        first = members.where(F.col("place") <= pivots).select(
            "shingle", F.col("doc_id").alias("dst"), F.col("component").alias("of"), F.col("n").alias("m"),
            F.col("rest").alias("others"))
        pairs = members.join(first, "shingle").where("component <> of AND doc_id <> dst") \
            .where(f"100 * least(n, m) >= {similarity} * greatest(n, m)") \
            .where(f"{100 + similarity} * least(rest, others) >= {similarity} * (n + m)") \
            .select(F.greatest("doc_id", "dst").alias("src"), F.least("doc_id", "dst").alias("dst")).distinct()
        found = _compare(pairs, sets, similarity).where("linked").select("src", "dst").checkpoint()
        links = links.union(found)
        buckets = members.where(F.col("place") > pivots).select("doc_id", "n", "rest", "shingle")
        if buckets.isEmpty():
            return links
        if not found.isEmpty():
            labels = connected_components(_ends(links), links)
        pivots *= 128


def near_duplicate_groups(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``similarity`` percent; ``component_id`` is the smallest id that links
    lead to, and that document is kept.  A null or blank text has no shingles and
    is linked with nothing.  A row with a null id forms no group and is kept; rows
    that repeat an id share its group.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ensure_on_executors(spark)
    texts = docs.select("doc_id", "text")
    sketches = texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_hash long, halves array<long>").checkpoint()

    # Documents with equal sets are one from here on.
    filled = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    equal = filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"))
    firsts = filled.join(equal.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    tables = _shared_tables(firsts).checkpoint()
    sets = texts.join(tables.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]) \
        .mapInArrow(_sets, "doc_id long, shingles array<long>").checkpoint()
    compared = _compare(_closest_pivots(tables), sets, similarity).checkpoint()
    links = compared.where("linked").select("src", "dst")
    pivot_links = links.select(F.col("src").alias("dst"), F.col("dst").alias("next"))
    labels = links.join(pivot_links, "dst", "left").select(F.col("src").alias("id"), F.coalesce("next", "dst").alias("component"))
    rest = sets.join(_undecided(tables, compared, labels), "doc_id").checkpoint()
    links = _link_rest(rest, links, labels, similarity)
    groups = connected_components(_ends(links), links) \
        .select(F.col("id").alias("first"), "component")

    component = equal.join(groups, "first", "left") \
        .select("set_hash", "n_shingles", F.coalesce("component", "first").alias("component"))
    return sketches.drop("halves").join(component, ["set_hash", "n_shingles"], "left") \
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))) \
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id.

    Rows that repeat both an id and its text count as one.  Different texts of one id are
    different documents, and texts without an id come after all others.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.col("doc_id"))
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        # Ids don't tell these rows apart; numbers in the same order do.
        checkpoint_root(docs.sparkSession)
        keyed = docs.dropDuplicates(["doc_id", "text"]).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")) \
            .withColumn(key, F.monotonically_increasing_id()).checkpoint()
    dropped = near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text")) \
        .where("NOT kept").select(F.col("doc_id").alias(key))
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
