"""Align the tokens that two tokenizers give the same text, and count aligned id pairs.

Both tokenizers cover the bytes of a text, so their tokens are compared by where they
end.  While tokens pair off one to one, the second token's index is the first one's
plus a fixed shift, and both lists of ends have equal stretches there.  Such a stretch
is found by probing ever longer slices at the current shift, then halving back to the
first difference.  Where the ends differ, the shorter token moves on until both end at
one byte again; that closes an irregular group and gives the next shift.

Pairs are counted in parts of a few megabytes of text: only a part's distinct pairs are
shuffled to be totalled, and they come back as one bounded lookup table per part.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import text_arrays as ta
from tidepool.llm.bpe import SPLIT_PATTERN
from tidepool.session import ensure_on_executors, run_folder
from tidepool.sources.tables import read_table

PART_BYTES = 8 << 20
SPELLED_AT_ONCE = 1 << 16
SPACE_MARK = "▁"
ALIGNED = ("part long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, pairs array<long>")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def written_ids(count: int, between: str, after: str) -> np.ndarray:
    """Every id in decimal with ``between`` behind it, then every id with ``after``, in 8 bytes each."""
    return np.array([f"{i}{mark}" for mark in (between, after) for i in range(count)], "S8").view(np.uint64)


class TokenizerPair:
    """A byte-level BPE vocabulary (first) and a sentence-piece model (second)."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        byte_of = byte_characters()
        parsed = json.loads(vocabulary)
        special = {token["content"] for token in parsed["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = [len(token) for token in ranks]
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        spelled = [bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
                   for i, piece in enumerate(pieces)]
        self.second_sizes = np.array([len(piece) for piece in spelled])
        self.second_starts = np.cumsum(self.second_sizes) - self.second_sizes
        self.second_data = np.frombuffer(b"".join(spelled), np.uint8)
        self.first_written = written_ids(len(self.first_sizes), ",", "|")
        self.second_written = written_ids(len(spelled), ",", ";")

    def spell(self, second: np.ndarray) -> bytes:
        """The bytes of the second tokenizer's ids, looked up a slice at a time."""
        slices = (second[i:i + SPELLED_AT_ONCE] for i in range(0, len(second), SPELLED_AT_ONCE))
        return b"".join(self.second_data[ta.ragged_ranges(self.second_starts[ids], self.second_sizes[ids])].tobytes() for ids in slices)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers, or two empty arrays where they don't cover the same bytes."""
        none = np.zeros(0, np.int64)
        texts = [text or "" for text in texts]
        for text, ids in zip(texts, self.second.encode(texts, num_threads=1)):
            whole, second = f" {text}".encode(), np.array(ids, np.int64)
            if not text or self.spell(second) != whole:
                yield none, none
                continue
            first = self.first.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64)
            # These tokens are cut from the text itself, so they cover it if they are as long.
            yield (first, second) if self.first_sizes[first].sum() == len(whole) else (none, none)


def irregular_groups(first: list[int], second: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups of tokens that don't pair off one to one, from the bytes at which tokens end.

    A group is (start, stop) in the first list and (start, stop) in the second.
    """
    groups = []
    i, j, n = 0, 0, len(first)
    while i < n:
        if first[i] == second[j]:
            step = 1
            while i < n and first[i:i + step] == second[j:j + step]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1:
                step //= 2
                if first[i:i + step] == second[j:j + step]:
                    i, j = i + step, j + step
            if i >= n:
                break
        a, b, end, other = i, j, first[i], second[j]
        while end != other:
            if end < other:
                i += 1
                end = first[i]
            else:
                j += 1
                other = second[j]
        i, j = i + 1, j + 1
        groups.append((a, i, b, j))
    return groups


def links(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte, from the bytes at which tokens end.

    Between two neighbouring ends of either kind lie the bytes that one pair shares.
    """
    ends = np.sort(np.concatenate([first, second]), kind="stable")
    ends = ends[np.append(True, ends[1:] != ends[:-1])]
    return np.searchsorted(first, ends), np.searchsorted(second, ends)


@lru_cache(1)
def _shared_pair(vocabulary: str, model: bytes) -> TokenizerPair:
    """One pair of tokenizers per worker process."""
    return TokenizerPair(vocabulary, model)


def closing_tokens(count: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which tokens are the last of their group, if all outside ``starts`` to ``stops`` stand alone."""
    change = np.zeros(count, np.int8)
    change[starts] += 1
    change[stops - 1] -= 1
    return np.cumsum(change, dtype=np.int8) == 0


def write_groups(pair: TokenizerPair, first: np.ndarray, second: np.ndarray, closing: np.ndarray, closing_too: np.ndarray) -> bytes:
    """All groups as ``a1,a2|b1;a3|b2,b3``, from the ids and which of them close a group."""
    stops, stops_too = np.flatnonzero(closing) + 1, np.flatnonzero(closing_too) + 1
    # A token stands behind those of its own kind and of the other kind's groups before it.
    place = np.arange(len(first)) + np.repeat(np.append(0, stops_too[:-1]), np.diff(stops, prepend=0))
    place_too = np.arange(len(second)) + np.repeat(stops, np.diff(stops_too, prepend=0))
    written = np.empty(len(first) + len(second), np.uint64)
    written[place] = pair.first_written[first + closing * len(pair.first_sizes)]
    written[place_too] = pair.second_written[second + closing_too * len(pair.second_sizes)]
    return written.tobytes().translate(None, b"\0")[:-1]


def _describe(pair: TokenizerPair, first: np.ndarray, second: np.ndarray) -> tuple:
    """Tokens, groups, links, digest of the groups, and the id pair of every link."""
    if not len(first):
        return 0, 0, 0, 0, "", first
    ends, others = np.cumsum(pair.first_sizes[first]), np.cumsum(pair.second_sizes[second])
    left, right = links(ends, others)
    pairs = first[left] * len(pair.second_sizes) + second[right]
    groups = np.array(irregular_groups(ends.tolist(), others.tolist()), np.int64).reshape(-1, 4).T
    closing, closing_too = closing_tokens(len(first), *groups[:2]), closing_tokens(len(second), *groups[2:])
    digest = hashlib.sha256(write_groups(pair, first, second, closing, closing_too)).hexdigest()
    return len(first), len(second), int(closing.sum()), len(pairs), digest, pairs


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def align_texts(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Tokens, groups and links of every text under both tokenizers.

    ``pairs`` has one entry per link, ``first id * size of the second vocabulary +
    second id``.  ``groups_sha256`` digests the groups as ``a1,a2|b1;a3|b2``.  A text that
    is null, empty or changed by either tokenizer has no tokens: zeros, no pairs and an
    empty digest.  Repeated rows and rows without an id are aligned like any other.
    ``part`` numbers stretches of about ``PART_BYTES`` of text.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    # Both files are as large as their vocabularies.
    files = spark.sparkContext.broadcast((_read(vocabulary_path).decode(), _read(model_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _shared_pair(*files.value)
        part, size = TaskContext.get().partitionId() << 32, 0
        for block in ta.text_blocks(batches):
            rows = [_describe(pair, *ids) for ids in pair.encode(block.column(1).to_pylist())]
            *counts, digests, found = zip(*rows)
            offsets = np.append(0, np.cumsum([len(x) for x in found])).astype(np.int32)
            pairs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), part)), block.column(0), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(digests, pa.string()), pairs],
                ["part", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])
            size += block.nbytes
            if size >= PART_BYTES:
                part, size = part + 1, 0

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``part, pair, links``: how often each part of the texts links two ids."""
    return aligned.select("part", F.explode("pairs").alias("pair")).groupBy("part", "pair").agg(F.count("*").alias("links"))


def _add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Look up the links of one part's texts in the totals of its pairs."""
    order = np.argsort(known.column("pair").to_numpy())
    pairs, totals, best = (known.column(c).to_numpy()[order] for c in ("pair", "total", "best"))
    slot, ends = [], [0]
    for chunk in texts.column("pairs").chunks:
        slot.append(np.searchsorted(pairs, chunk.flatten().to_numpy()))
        ends.extend(ends[-1] + np.cumsum(chunk.value_lengths().to_numpy()))
    slot = np.concatenate(slot)

    def per_text(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(values[slot], dtype=np.int64))[ends]))

    return texts.drop_columns(["part", "pairs"]).append_column("n_best", per_text(best)).append_column("count_sum", per_text(totals))


def score_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """Add to every text how common its links are in the whole collection.

    A pair's count is the number of links that join its two ids.  ``count_sum`` adds
    these counts up over a text's links; ``n_best`` counts the links whose count is
    the highest that their second id has with any first id, ties included.
    """
    parts = count_pairs(aligned).checkpoint()
    totals = parts.groupBy("pair").agg(F.sum("links").alias("total")).withColumn("second", F.col("pair") % second_size)
    highest = totals.groupBy("second").agg(F.max("total").alias("highest"))  # a row per second id
    known = totals.join(F.broadcast(highest), "second").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    lookup = parts.join(known, "pair").select(F.col("part").alias("part"), "pair", "total", "best")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.drop("part", "pairs").schema)
    return aligned.groupBy("part").cogroup(lookup.groupBy("part")) \
        .applyInArrow(_add_up, f"{schema}, n_best long, count_sum long")


def alignment_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per document: how its tokens align under a byte-level and a sentence-piece vocabulary.

    ``folder`` holds both vocabularies and defaults to the one that ``TOKENIZER_DIR`` names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, "piece_bpe_32k.model")
    written = run_folder(spark, "token-alignment")
    align_texts(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), model) \
        .write.parquet(written)
    size = sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()
    return score_links(spark.read.parquet(written), size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
