"""Remove runs of words that an earlier document already holds.

A word goes if a window of consecutive words covers it that also starts in a
document with a smaller id.  ``shared_windows`` brings together the stretches of
text that could repeat.  There, non-overlapping blocks of half a window are
indexed and every rolling block is looked up: any repeated window holds one whole
indexed block.  Hits are then extended to whole windows, and neighbouring windows
to the longest exact repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import text_arrays as ta
from tidepool.llm.columns import with_text_key
from tidepool.llm.shared_windows import Segments, WindowRule, attach_spans, covered, repeated_spans
from tidepool.sources.tables import read_table


def _first_and_last(groups: np.ndarray, n: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(first, groups, values)
    np.maximum.at(last, groups, values)
    return first, last


def repeated_by_blocks(segments: Segments, rule: WindowRule) -> np.ndarray:
    """Which windows of the segments also start in a document with a smaller id."""
    windows, owner = segments.windows(rule.window)
    repeated = np.zeros(len(windows), bool)
    if not len(windows):
        return repeated
    width = (rule.window + 1) // 2
    sums = ta.prefix_hash(segments.content)
    rolling = ta.rolling_hash(sums, width)
    per_segment = np.diff(segments.offsets) // width
    blocks = ta.ragged_ranges(np.zeros(len(per_segment), np.int64), per_segment) * width \
        + np.repeat(segments.offsets[:-1], per_segment)
    index = np.unique(rolling[blocks])

    probes, prober = segments.windows(width)
    slot = np.minimum(np.searchsorted(index, rolling[probes]), len(index) - 1)
    hit = index[slot] == rolling[probes]
    first, last = _first_and_last(slot[hit], len(index), segments.doc_ids[prober[hit]])
    shared = first < last  # blocks that two documents hold

    hits_before = np.zeros(len(segments.content) + 1, np.int64)
    hits_before[probes[hit & shared[slot]] + 1] = 1
    hits_before = np.cumsum(hits_before)
    extend = np.flatnonzero(hits_before[windows + rule.window - width + 1] > hits_before[windows])
    if len(extend):
        whole = ta.span_hash(sums, windows[extend], windows[extend] + rule.window)
        names, name = np.unique(whole, return_inverse=True)
        docs = segments.doc_ids[owner[extend]]
        repeated[extend] = _first_and_last(name, len(names), docs)[0][name] < docs
    return repeated


def repeated_word_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, spans``: word ranges that a document with a smaller id also holds; they may overlap."""
    return repeated_spans(docs, WindowRule("words", window, gram=max(1, window // 6), across_documents=True),
                          repeated_by_blocks)


KEPT = "struct<n_words: long, n_removed: long, kept: string, kept_sha256: string>"


def _keep_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        words = (text.as_py() or "").encode().split()  # bytes split on ASCII white space only
        cut = covered(found.as_py(), len(words))
        for a, b in reversed(cut):
            del words[a:b]
        removed = sum(b - a for a, b in cut)
        kept = b" ".join(words)
        rows.append({"n_words": len(words) + removed, "n_removed": removed,
                     "kept": kept.decode() if removed else None, "kept_sha256": hashlib.sha256(kept).hexdigest()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()),
                                     ("kept", pa.string()), ("kept_sha256", pa.string())]))


def keep_new_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each document's id, word counts, kept words (null if all are kept) and their digest.

    Every row stays.  A null text has no words.  Rows with a null id take no
    part in the comparison; rows that repeat an id and its text keep the same words, and
    different texts of one id are different documents.
    """
    docs = with_text_key(docs.select("doc_id", "text"), "text_key")
    spans = repeated_word_spans(docs.select(F.col("text_key").alias("doc_id"), "text"), window)
    return attach_spans(docs, spans, "text_key").select(
        "d.doc_id", F.arrow_udf(_keep_words, KEPT)("d.text", "s.spans").alias("r")).select("doc_id", "r.*")


def repeated_words_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as 50-word repeats of earlier documents, and a digest of the rest."""
    return keep_new_words(read_table(spark, tables_dir, "documents")).drop("kept")
