"""Find windows of text that recur, without comparing texts pair by pair.

A window is a run of ``window`` units (bytes or words) of one document.  Every
window is named by its anchor, the smallest hash among the short runs of units
inside it.  Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so a document is described by one segment (the windows with one
anchor) per few dozen units:

1. anchors seen once are dropped: their windows cannot recur;
2. equal segments are combined, with the first of them as the original;
3. anchors whose segments differ send the differing segments, and only those,
   to a matcher that compares their windows exactly.

No step holds all rows of an anchor: counts and firsts are combined before the
shuffle, joins may split a hot anchor, and an anchor with more than
``max_variants`` different segments has its windows compared one by one through
an aggregate on the whole window instead of in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import text_arrays as ta
from tidepool.session import checkpoint_root, ensure_on_executors, shuffles_freed


@dataclass(frozen=True)
class WindowRule:
    """What a window is and when it counts as repeated.

    ``units`` is "bytes" or "words"; ``gram`` is the number of units that an
    anchor covers.  With ``across_documents`` a window is repeated if a document
    with a smaller id holds it, else also if it starts earlier in the same one.
    """

    units: str
    window: int
    gram: int
    across_documents: bool
    max_variants: int = 20_000

    def values(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.units == "words":
            return ta.word_hashes(column)
        data, offsets = ta.flat_bytes(column)
        return ta.BYTE_VALUES[data], offsets


@dataclass
class Segments:
    """Segments of complete anchors: contents end to end, and where each came from."""

    content: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Every whole window: its place in ``content`` and its segment."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return (ta.ragged_ranges(self.offsets[:-1], counts),
                np.repeat(np.arange(len(counts)), counts))


def _segments_of(values: np.ndarray, offsets: np.ndarray, rule: WindowRule) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, document, start and number of windows of each segment."""
    sums = ta.prefix_hash(values)
    grams = ta.rolling_hash(sums, rule.gram)
    anchors = ta.sliding_min(grams, rule.window - rule.gram + 1)
    counts = np.maximum(np.diff(offsets) - rule.window + 1, 0)
    inside = np.zeros(len(anchors) + 1, bool)
    inside[ta.ragged_ranges(offsets[:-1], counts)] = True
    change = np.ones(len(anchors) + 1, bool)
    if len(anchors):
        # A segment also ends where its anchor drops out and an equal one takes over,
        # so that windows of one segment never equal each other.
        change[1:-1] = (anchors[1:] != anchors[:-1]) | (grams[:len(anchors) - 1] == anchors[:-1]) | ~inside[:-2]
    starts = np.flatnonzero(inside & change)
    ends = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:])) + 1
    docs = np.searchsorted(offsets, starts, "right") - 1
    return (anchors[starts], ta.span_hash(sums, starts, ends - 1 + rule.window), docs,
            starts - offsets[docs], ends - starts)


def _list_segments(rule: WindowRule) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.text_blocks(batches):
            anchor, segment, docs, start, windows = _segments_of(*rule.values(block.column(1)), rule)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ta.as_long(anchor)), pa.array(ta.as_long(segment)),
                 block.column(0).take(pa.array(docs)), pa.array(start.astype(np.int32)),
                 pa.array(windows.astype(np.int32))],
                ["anchor", "segment", "doc_id", "start", "windows"])
    return run


def _cut_segments(rule: WindowRule) -> Callable:
    """Contents of the listed segments of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.text_blocks(batches):
            if rule.units == "words":
                values, offsets = ta.word_hashes(block.column(1))
            else:
                values, offsets = ta.flat_bytes(block.column(1))
            lists = block.column(2)
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            parts = lists.flatten()
            anchor, start, windows = (parts.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            begin = offsets[rows] + start
            end = np.minimum(begin + windows - 1 + rule.window, offsets[rows + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), block.column(0).take(pa.array(rows)), pa.array(start),
                 pa.array([values[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                ["anchor", "doc_id", "start", "content"])
    return run


def _window_rows(rule: WindowRule) -> Callable:
    """One row per window of the listed segments, under the hash of the whole window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.text_blocks(batches):
            values, offsets = rule.values(block.column(1))
            hashes = ta.rolling_hash(ta.prefix_hash(values), rule.window)
            lists = block.column(2)
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            parts = lists.flatten()
            start, windows = (parts.field(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            places = ta.ragged_ranges(offsets[rows] + start, windows)
            rows = np.repeat(rows, windows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ta.as_long(hashes[places])), block.column(0).take(pa.array(rows)),
                 pa.array((places - offsets[rows]).astype(np.int32))], ["anchor", "doc_id", "start"])
    return run


def _match(rule: WindowRule, matcher: Callable[[Segments, WindowRule], np.ndarray],
           block_bytes: int = 1 << 20) -> Callable:
    """Run ``matcher`` over blocks of complete anchors; the input is sorted by anchor."""
    unit = np.uint64 if rule.units == "words" else np.uint8

    def spans(table: pa.Table) -> pa.RecordBatch:
        content = table.column("content").combine_chunks()
        data, offsets = ta.flat_bytes(content)
        segments = Segments(data.view(unit), offsets // np.dtype(unit).itemsize,
                            table.column("doc_id").to_numpy(), table.column("start").to_numpy())
        repeated = matcher(segments, rule)
        places, owner = segments.windows(rule.window)
        # Neighbouring repeated windows of a segment make one span.
        change = np.ones(len(places) + 1, bool)
        change[1:-1] = (owner[1:] != owner[:-1]) | (repeated[1:] != repeated[:-1])
        edges = np.flatnonzero(change)
        keep = repeated[edges[:-1]] if len(places) else np.zeros(0, bool)
        first, last = edges[:-1][keep], edges[1:][keep] - 1
        base = segments.starts[owner[first]] - segments.offsets[owner[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(segments.doc_ids[owner[first]]), pa.array((places[first] + base).astype(np.int32)),
             pa.array((places[last] + base + rule.window).astype(np.int32))], ["doc_id", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size < block_bytes:
                continue
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if whole:
                yield spans(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield spans(pa.Table.from_batches(held))
    return run


def repeated_spans(docs: DataFrame, rule: WindowRule,
                   matcher: Callable[[Segments, WindowRule], np.ndarray]) -> DataFrame:
    """Spans of each document that repeated windows cover.

    Returns ``doc_id`` and ``spans``, a list of (start, stop) in units that may
    overlap, for the documents that have any.  Documents without an id take no
    part; a null text has no windows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ensure_on_executors(spark)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    listed = texts.mapInArrow(_list_segments(rule),
                              "anchor long, segment long, doc_id long, start int, windows int")
    seen_again = "min(doc_id) < max(doc_id)" if rule.across_documents else "count(*) > 1"
    again = listed.groupBy("anchor").agg(F.expr(seen_again).alias("again")).where("again").select("anchor")
    with shuffles_freed(spark):  # the list of all segments is the largest thing on disk
        shared = listed.join(again, "anchor").checkpoint()

    originals = shared.groupBy("anchor", "segment").agg(F.min(F.struct("doc_id", "start")).alias("original"))
    variants = originals.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    is_copy = F.col("doc_id") > F.col("original.doc_id")
    if not rule.across_documents:
        is_copy |= F.col("start") > F.col("original.start")
    compared = shared.join(originals, ["anchor", "segment"]).withColumn("copy", is_copy)
    spans = compared.where("copy").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + (rule.window - 1)).alias("stop"))

    with shuffles_freed(spark):
        differing = compared.where("NOT copy").join(variants, "anchor") \
            .select("doc_id", "anchor", "start", "windows", "variants").checkpoint()
    few = F.col("variants") <= rule.max_variants

    def with_text(segments: DataFrame) -> DataFrame:
        lists = segments.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("parts"))
        return texts.join(lists, "doc_id").select("doc_id", "text", "parts")

    matched = with_text(differing.where(few)) \
        .mapInArrow(_cut_segments(rule), "anchor long, doc_id long, start int, content binary") \
        .repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(_match(rule, matcher), "doc_id long, start int, stop int")
    spans = spans.union(matched)

    hot = differing.where(~few)
    if not hot.isEmpty():
        single = with_text(hot).mapInArrow(_window_rows(rule), "anchor long, doc_id long, start int").checkpoint()
        firsts = single.groupBy("anchor").agg(F.min(F.struct("doc_id", "start")).alias("original"))
        spans = spans.union(single.join(firsts, "anchor").where(is_copy)
                            .select("doc_id", "start", F.col("start") + rule.window))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def attach_spans(docs: DataFrame, spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` as ``d`` with the column ``s.spans``, null where nothing repeats; ``key`` is the id in ``spans``.

    Rows with an id are joined by themselves: where only ids and texts are asked for,
    Spark then shuffles the texts once for this join and the one that cut segments.
    """
    def joined(part: DataFrame, found: DataFrame) -> DataFrame:
        return part.alias("d").join(found.alias("s"), F.col(f"d.{key}") == F.col("s.doc_id"), "left") \
            .select(F.struct("d.*").alias("d"), F.struct("s.spans").alias("s"))

    without_id = docs.where(F.col(key).isNull()).select(
        F.struct("*").alias("d"), F.struct(F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")).alias("s"))
    return joined(docs.where(F.col(key).isNotNull()), spans).union(without_id)


def covered(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Merge overlapping or touching spans and clip them to ``length``."""
    merged: list[list[int]] = []
    for start, stop in sorted((s["start"], min(s["stop"], length)) for s in spans or []):
        if start >= stop:
            continue
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return [(a, b) for a, b in merged]
