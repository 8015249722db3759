"""Predict the language of texts, word by word.

A model holds, per language, how often runs of four bytes inside and around words
occur, and in which scripts the language is written.  The script of a word narrows
its candidates, the runs score them, and a Viterbi pass over the words of a text
finds the best sequence of languages when every switch costs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import text_arrays as ta
from tidepool.session import ensure_on_executors
from tidepool.sources.tables import read_table

GRAM_SLOTS = 1 << 16
SWITCH_PENALTY = 8.0
UNKNOWN = "und"

# First UTF-8 bytes of the letters of each script: Latin, Greek, Cyrillic, Armenian and
# Hebrew, Arabic, Indic and South-East Asian, kana and Han, Hangul, others.
SCRIPT_STARTS = [0x00, 0xCE, 0xD0, 0xD4, 0xD8, 0xE0, 0xE3, 0xEA, 0xEE]
SCRIPT_OF = np.searchsorted(SCRIPT_STARTS, np.arange(256), "right") - 1

# Everything that is no letter becomes a space; bytes of non-ASCII characters count as letters.
_LETTERS = np.where((ta.LOWER >= 97) & (ta.LOWER <= 122) | (ta.LOWER >= 128), ta.LOWER, 32).astype(np.uint8)


def _words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Gram slots of all bytes, word starts and ends, scripts, and each text's first word."""
    data, offsets = ta.flat_bytes(column)
    data = _LETTERS[data]
    starts, ends, first = ta.word_bounds(data, offsets)
    near = np.concatenate([[32], data, [32, 32]]).astype(np.uint32)
    code = near[:-3] | near[1:-2] << 8 | near[2:-1] << 16 | near[3:] << 24
    slots = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return slots, starts, ends, SCRIPT_OF[data[starts]], first


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for block in ta.text_blocks(batches):
        slots, starts, ends, scripts, first = _words(block.column(1))
        langs = np.array(block.column(0).to_pylist(), object)
        of_word = np.repeat(np.arange(len(langs)), np.diff(first))
        for lang in set(langs):
            own = (langs == lang)[of_word]
            grams = slots[ta.ragged_ranges(starts[own], (ends - starts)[own])]
            counts = totals.setdefault(lang, np.zeros(GRAM_SLOTS + len(SCRIPT_STARTS), np.int64))
            counts[:GRAM_SLOTS] += np.bincount(grams, minlength=GRAM_SLOTS)
            counts[GRAM_SLOTS:] += np.bincount(scripts[own], minlength=len(SCRIPT_STARTS))
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                          pa.array(counts[used])], ["lang", "slot", "n"])


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, gram scores and allowed scripts from all rows with ``text`` and ``lang``.

    The counts that reach the driver number at most ``GRAM_SLOTS`` and a few per language.
    """
    ensure_on_executors(docs.sparkSession)
    table = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text") \
        .mapInArrow(_counts, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    if not langs:
        return [], np.zeros((GRAM_SLOTS, 0), np.float32), np.zeros((len(SCRIPT_STARTS), 0), bool)
    counts = np.zeros((GRAM_SLOTS + len(SCRIPT_STARTS), len(langs)))
    counts[table["slot"].to_numpy(), np.searchsorted(langs, table["lang"].to_pylist())] = table["n"].to_numpy()
    grams, scripts = counts[:GRAM_SLOTS] + 0.5, counts[GRAM_SLOTS:]
    scores = np.log(grams / grams.sum(0))
    allowed = scripts > 0.001 * scripts.sum(0)
    allowed |= ~allowed.any(1, keepdims=True)  # a script nobody writes excludes nobody
    return langs, (scores - scores.mean(1, keepdims=True)).astype(np.float32), allowed


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Label of every word; texts are the runs of rows of ``scores`` that ``first`` delimits.

    All texts of a block advance together, a word at a time.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    source = np.zeros(scores.shape, np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    for step, n in enumerate(active):
        now = value[:n]
        top = now.argmax(1)
        switched = now[np.arange(n), top][:, None] - penalty
        rows = begins[:n] + step
        source[rows] = np.where(now >= switched, own, top[:, None])
        value[:n] = np.maximum(now, switched) + scores[rows]
    label = value.argmax(1)
    labels = np.zeros(len(scores), np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = begins[:n] + step
        labels[rows] = label[:n]
        label[:n] = source[rows, label[:n]]
    return labels


def label_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every text.

    ``spans`` lists language, first and last word of each stretch of one language.
    The prediction is the language of most letters and the score its share of them.
    A null text, or one without a letter, has the prediction ``und``, score 0 and
    no spans; so has every text if the model knows no language.
    """
    ensure_on_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, grams, allowed = shared.value
        for large in ta.text_blocks(batches, limit=16 << 20):
            scores, sizes, counts = [], [], []
            for block in ta.text_blocks([large]):
                slots, starts, ends, scripts, first = _words(block.column(1))
                if len(langs) and len(starts):
                    sums = np.add.reduceat(grams[slots], np.ravel([starts, ends], "F")[:-1 if ends[-1] == len(slots) else None])[::2]
                    scores.append(np.where(allowed[scripts], sums, np.float32(-1e4)))
                sizes.append(ends - starts)
                counts.append(np.diff(first))
            first = np.append(0, np.cumsum(np.concatenate(counts)))
            sizes = np.concatenate(sizes)
            labels = best_path(np.concatenate(scores), first) if scores else np.zeros(len(sizes), np.int64)
            rows = []
            for a, b, text in zip(first.tolist(), first[1:].tolist(), large.column(1)):
                if a == b or not scores or not any(map(str.isalpha, text.as_py())):
                    rows.append((UNKNOWN, 0.0, []))
                    continue
                share = np.bincount(labels[a:b], sizes[a:b], len(langs))
                edges = [0, *(np.flatnonzero(np.diff(labels[a:b])) + 1).tolist(), b - a]
                rows.append((langs[share.argmax()], float(share.max() / share.sum()),
                             [{"lang": langs[labels[a + i]], "first": i, "last": j - 1} for i, j in zip(edges, edges[1:])]))
            pred, score, spans = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [large.column(0), pa.array(pred), pa.array(score),
                 pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int32()), ("last", pa.int32())])))],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first: int, last: int>>")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = learn_languages(docs.where(fold != 2))
    return label_languages(docs, model).select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
