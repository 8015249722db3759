"""Remove byte passages that repeat anywhere in a collection of texts.

A byte goes if a string of ``window`` bytes covers it that also starts earlier:
in a document with a smaller id, or earlier in the same document.  Strings are
judged on the texts as given, so the first copy of a passage always stays whole.

``shared_windows`` brings together the stretches of text that could repeat; here
they are compared with a suffix array.  Only the suffixes that are smaller than
their successors are sorted directly.  The others are induced: scanning the
buckets of first bytes in order, each sorted suffix puts the one that starts a
byte before it into its place.  Neighbours in the array with ``window`` common
bytes are copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import free_name, with_text_key
from tidepool.llm.shared_windows import Segments, WindowRule, attach_spans, covered, repeated_spans
from tidepool.sources.tables import read_table


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in the order of their first ``depth`` bytes.

    ``text`` holds no zero except as an end mark, and ends with one.
    """
    n = len(text)
    following = np.append(text[1:], 0)
    # Equal neighbours take the type of the next place where the bytes differ.
    decided = np.where(text != following, np.arange(n), n - 1)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = (text[decided] < following[decided]) | (text == 0)

    direct = np.flatnonzero(smaller & (text > 0))
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    heads = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(heads.view(f"S{depth}").ravel(), kind="stable")]
    bucket_ends = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order: list[np.ndarray] = []
    for byte in range(256):
        larger = induced[byte]
        step = np.concatenate(larger) if larger else np.zeros(0, np.int64)
        while len(step):  # runs of one byte induce each other inside the bucket
            step = step[step > 0] - 1
            step = step[(text[step] == byte) & ~smaller[step]]
            larger.append(step)
        own = np.flatnonzero(text == 0) if byte == 0 else direct[bucket_ends[byte]:bucket_ends[byte + 1]]
        bucket = np.concatenate([*larger, own])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        by_byte = before[np.argsort(text[before], kind="stable")]
        edges = np.flatnonzero(np.diff(text[by_byte])) + 1
        for part in np.split(by_byte, edges) if len(by_byte) else []:
            induced[text[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, up to ``limit``."""
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    shared = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for offset in range(0, limit, 8):
        differ = words[order[alive] + offset] ^ words[order[alive - 1] + offset]
        same = np.zeros(len(alive), np.int64)
        for byte in range(8):
            same += differ < np.uint64(1 << (56 - 8 * byte)) if byte < 7 else differ == 0
        shared[alive] += same
        alive = alive[same == 8]
    return np.minimum(shared, limit)


def repeated_by_suffix_array(segments: Segments, rule: WindowRule) -> np.ndarray:
    """Which windows of the segments also start earlier."""
    places, owner = segments.windows(rule.window)
    if not len(places):
        return np.zeros(0, bool)
    # UTF-8 has no byte above 0xF4, so shifting by one frees zero for the end marks.
    ends = segments.offsets[1:]
    text = np.insert(segments.content + np.uint8(1), ends, 0)
    place_in_text = places + owner
    window_at = np.full(len(text), -1)
    window_at[place_in_text] = np.arange(len(places))
    order = suffix_order(text, rule.window)
    order = order[window_at[order] >= 0]
    new_class = common_prefixes(text, order, rule.window) < rule.window
    new_class[0] = True

    start = segments.starts[owner] + places - segments.offsets[owner]
    docs = segments.doc_ids[owner]
    by_place = np.lexsort([start, docs])
    moved = (np.diff(docs[by_place], prepend=docs[by_place[0]]) != 0) | (np.diff(start[by_place], prepend=start[by_place[0]]) != 0)
    rank = np.empty(len(places), np.int64)
    rank[by_place] = np.cumsum(moved)

    ranks = rank[window_at[order]]
    firsts = np.minimum.reduceat(ranks, np.flatnonzero(new_class))
    repeated = np.zeros(len(places), bool)
    repeated[window_at[order]] = ranks > firsts[np.cumsum(new_class) - 1]
    return repeated


def repeated_byte_spans(docs: DataFrame, window: int = 100) -> DataFrame:
    """``doc_id, spans``: byte ranges that repeat an earlier passage; they may overlap."""
    return repeated_spans(docs, WindowRule("bytes", window, gram=max(1, 2 * window // 5), across_documents=False),
                          repeated_by_suffix_array)


def _kept(text: bytes, cut: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in cut for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


DIGEST = "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>"


def _digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        text = (text.as_py() or "").encode()
        cut = covered(found.as_py(), len(text))
        rows.append({"n_bytes": len(text), "n_removed": sum(b - a for a, b in cut), "n_spans": len(cut),
                     "kept_sha256": hashlib.sha256(_kept(text, cut)).hexdigest()})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                     ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def _cut_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        text, found = text.as_py(), found.as_py()
        if text is not None and found:
            # Half a character can't go: dropping it keeps the text valid UTF-8.
            data = text.encode()
            text = _kept(data, covered(found, len(data))).decode("utf-8", "ignore")
        rows.append(text)
    return pa.array(rows, pa.string())


def remove_repeated_passages(docs: DataFrame, window: int = 100) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; other columns stay.

    Every row stays, also one whose whole text repeats (its text is then empty).
    Null texts and rows with a null id stay as they are.  Rows that repeat an id
    and its text are one document and keep the same bytes; different texts of one id are
    different documents.  ``n_chars``, where present, follows the new text.
    """
    cut = F.arrow_udf(_cut_text, "string")("d.text", "s.spans")
    key = free_name(docs, "text_key")
    keyed = with_text_key(docs, key)
    joined = attach_spans(keyed, repeated_byte_spans(keyed.select(F.col(key).alias("doc_id"), "text"), window), key)
    kept = joined.select(*[(cut.alias("text") if c == "text" else F.col(f"d.`{c}`")) for c in docs.columns])
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats of 100 bytes or more, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return attach_spans(docs, repeated_byte_spans(docs)).select(
        "d.doc_id", F.arrow_udf(_digest, DIGEST)("d.text", "s.spans").alias("r")).select("doc_id", "r.*")
