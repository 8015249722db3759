"""Rank documents for query texts by the words they share, reading the texts directly.

No index of the documents is built.  The distinct terms of the queries go into an
Aho-Corasick automaton, each guarded by a separator on both sides so that only whole
terms match, and every document runs through it once.  What the automaton finds leads
from terms to the queries that hold them.

Queries are taken in blocks of at most ``BLOCK_TERMS`` terms, so what is broadcast stays
bounded however many there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm import text_arrays as ta
from tidepool.session import ensure_on_executors, run_folder
from tidepool.sources.tables import read_table

BLOCK_TERMS = 200_000
SCORES_AT_ONCE = 1 << 20

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; every
# other byte becomes a space, and A-Z become a-z.
FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(text: str | None) -> list[str]:
    """Terms of a text in order, with repeats."""
    return (text or "").encode().translate(FOLD).decode().split(" ")


def query_blocks(queries: Iterable[tuple[int, str]], most_terms: int) -> Iterator[dict[int, Counter]]:
    """Terms of each query, in blocks of at most ``most_terms``; a longer query is a block of its own."""
    block, size = {}, 0
    for item_id, text in queries:
        terms = Counter(filter(None, terms_of(text)))
        if block and size + len(terms) > most_terms:
            yield block
            block, size = {}, 0
        block[item_id] = terms
        size += len(terms)
    if block:
        yield block


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, n_terms`` and, for those of ``terms`` a text holds, their places in the list and counts.

    Texts without any term are left out.
    """
    ensure_on_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(shared.value):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()
        for block in ta.text_blocks(batches):
            data, offsets = ta.flat_bytes(block.column(1))
            folded = data.tobytes().translate(FOLD)
            rows = []
            for row, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                text = folded[a:b]
                if n := len(text.split()):
                    found = Counter(map(itemgetter(1), automaton.iter(f" {text.decode()} ")))
                    rows.append((row, n, list(found), list(found.values())))
            if rows:
                row, n, found, times = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(row)), pa.array(n, pa.int64()),
                     pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                    ["doc_id", "n_terms", "terms", "times"])

    automaton_rows = "doc_id long, n_terms long, terms array<int>, times array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, automaton_rows)


def _best_documents(counted: DataFrame, block: dict[int, Counter], terms: list[str], top: int) -> DataFrame:
    """The ``top`` best documents that each task finds for each query of the block."""
    total = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    holders = np.zeros(len(terms), np.int64)
    for term, n in held_by.collect():  # at most a row per term of the block
        holders[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    # Queries that hold each term, and how often.
    place = {term: i for i, term in enumerate(terms)}
    postings = sorted((place[term], i, times) for i, held in enumerate(block.values()) for term, times in held.items())
    term, query, times = np.array(postings, np.int64).reshape(-1, 3).T
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    shared = counted.sparkSession.sparkContext.broadcast((list(block), weight, first, query, times))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weight, first, query, times = shared.value
        best_ids = np.full((0, len(ids)), 0, np.int64)
        best = np.zeros((0, len(ids)), np.int64)
        step = max(1, SCORES_AT_ONCE // len(ids))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                doc_ids, n_terms = (part.column(c).to_numpy() for c in ("doc_id", "n_terms"))
                found, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                row = np.repeat(np.arange(len(doc_ids)), part.column("terms").value_lengths().to_numpy())
                length = 100 - 75 + (75 * n_terms * total[0]) // total[1]
                gain = weight[found] * ((1_000_000_000 * tf) // (1000 * tf + 8 * length[row]))
                count = first[found + 1] - first[found]
                posting = ta.ragged_ranges(first[found], count)
                scores = np.zeros((len(doc_ids), len(ids)), np.int64)
                np.add.at(scores, (np.repeat(row, count), query[posting]), np.repeat(gain, count) * times[posting])
                # Keep the best so far; among equals the smaller id comes first.
                best = np.concatenate([best, scores])
                best_ids = np.concatenate([best_ids, np.repeat(doc_ids[:, None], len(ids), 1)])
                order = np.lexsort([best_ids, -best], axis=0)[:top]
                best, best_ids = np.take_along_axis(best, order, 0), np.take_along_axis(best_ids, order, 0)
        row, column = np.nonzero(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids, np.int64)[column]), pa.array(best_ids[row, column]), pa.array(best[row, column])],
            ["item_id", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL").mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents for every query: ``item_id, rank, doc_id, score``.

    A term counts more the fewer documents hold it, and less the more often a document
    repeats it and the longer the document is; scores are integers, so reruns agree.
    Equal scores rank by ascending ``doc_id``.  Queries without a term in any document
    return nothing.  Null texts hold no terms.  Documents without an id count in the
    statistics but are not returned; repeated rows are documents of their own.  Query
    texts that share an id are one query, repeated ones counted once.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "lexical-search")
    asked = queries.where("item_id IS NOT NULL AND text IS NOT NULL") \
        .groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")).orderBy("item_id")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for i, block in enumerate(query_blocks(map(tuple, asked.toLocalIterator()), block_terms)):
        terms = sorted(set().union(*block.values()))
        if terms:
            count_terms(docs, terms).write.parquet(f"{folder}/{i}")
            found = found.union(_best_documents(spark.read.parquet(f"{folder}/{i}"), block, terms, top))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
