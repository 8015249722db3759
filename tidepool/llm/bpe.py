"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

Merges are replayed over all new words of a block at once.  An inverted index
leads from each possible merge to the places where it applies; merges are taken
in rank order, and only the neighbours of a merged place are looked at again.
Words that a worker has met before come from a bounded cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import text_arrays as ta
from tidepool.session import ensure_on_executors
from tidepool.sources.tables import read_table

# How texts split into words before merging; it belongs to the rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A space before a visible character always begins a token, so texts are first cut
# there.  Left out are the lead bytes under which UTF-8 has white space.
VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *(b for b in range(0xC3, 0xF5) if b not in (0xE1, 0xE2, 0xE3))])

# What a worker keeps of words it has met; beyond that it starts anew.
KNOWN_BYTES = 16 << 20
# What the words of a block took up is too scattered to go back to the system, so an idle
# worker still holds many times the size of a block.
BLOCK_BYTES = 2 << 20


def read_ranks(path: str) -> list[bytes]:
    """Tokens by id from a file of lines ``base64(token) rank``."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


class ByteBpe:
    """Encoder and decoder for one list of tokens, ordered by rank."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        ids = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ids[token[:cut]] * len(tokens) + ids[token[cut:]], i) for i, token in enumerate(tokens)
                 for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids]
        self.pairs, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        self.merged = self.merged.astype(np.int32)
        self.sort_type = np.uint16 if len(tokens) <= 1 << 16 else np.int32  # numpy sorts short integers by digit
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.token_sizes = np.array([len(token) for token in tokens])
        self.token_begins = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair of ids merges into, or -1."""
        key = left.astype(np.int64) * len(self.tokens) + right
        slot = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[slot] == key) & (left >= 0) & (right >= 0), self.merged[slot], np.int32(-1))

    def _replay(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, packed as little-endian unsigned 32-bit integers."""
        ends = np.cumsum([len(w) for w in words])
        n = int(ends[-1])
        # One place per byte, and a last one that stands for "no neighbour".
        symbol = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1], before[np.append(0, ends[:-1])], after[n] = n, n, n
        merge = np.append(self._merge_of(symbol[:n], symbol[after[:n]]), np.int32(-1))
        alive = np.ones(n + 1, bool)

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        ranks: list[int] = []

        def add(places: np.ndarray) -> None:
            found = merge[places]
            places = places[found >= 0]
            found = found[found >= 0]
            if not len(places):
                return
            order = np.argsort(found.astype(self.sort_type), kind="stable")
            places, found = places[order], found[order]
            edges = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for rank, a, b in zip(found[edges[:-1]].tolist(), edges, edges[1:]):
                if rank not in index:
                    heapq.heappush(ranks, rank)
                index[rank].append(places[a:b])

        add(np.arange(n, dtype=np.int32))
        while ranks:
            rank = heapq.heappop(ranks)
            parts = index.pop(rank)
            places = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
            places = places[merge[places] == rank]
            if not len(places):
                continue
            if len(places) > 1:
                # Of merges that overlap, as in "aaa", every other one applies from the left.
                chained = np.append(False, after[places[:-1]] == places[1:])
                if chained.any():
                    at = np.arange(len(places))
                    run = np.maximum.accumulate(np.where(chained, 0, at))
                    places = places[(at - run) % 2 == 0]
            gone = after[places]
            symbol[places] = rank
            alive[gone] = False
            merge[gone] = -1
            after[places] = after[gone]
            before[after[places]] = places
            left = before[places]
            touched = np.concatenate([left[left < n], places])
            merge[touched] = self._merge_of(symbol[touched], symbol[after[touched]])
            add(touched)
        alive[n] = False
        packed = symbol[alive].astype("<u4").tobytes()
        edges = (4 * np.append(0, np.cumsum(alive[:n])[ends - 1])).tolist()
        return [packed[a:b] for a, b in zip(edges, edges[1:])]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of pieces that may hold several words."""
        # Letters with at most a space before them are one word; the rest is split by the pattern.
        split = [(p,) if p[1:].isalpha() and (p[0] == " " or p[0].isalpha()) else self.split(p) for p in pieces]
        words = list({word for parts in split for word in parts})
        ids = dict(zip(words, self._replay([w.encode() for w in words])))
        return [ids[parts[0]] if len(parts) == 1 else b"".join(map(ids.__getitem__, parts)) for parts in split]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where those of each text begin."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & VISIBLE[data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        names, first, piece = np.unique(ta.piece_hashes(data, edges), return_index=True, return_inverse=True)
        if sum(known.nbytes for known in (self.names, self.begins, self.sizes, self.ids)) > KNOWN_BYTES:
            self._forget()
        new = np.flatnonzero(~np.isin(names, self.names))
        if len(new):
            raw = data.tobytes()
            packed = self._ids_of([raw[a:b].decode() for a, b in
                                   zip(edges[first[new]].tolist(), edges[first[new] + 1].tolist())])
            sizes = np.array([len(ids) // 4 for ids in packed])
            self.names = np.concatenate([self.names, names[new]])
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(packed), "<u4")])
            order = np.argsort(self.names)
            self.names, self.begins, self.sizes = self.names[order], self.begins[order], self.sizes[order]
        slot = np.searchsorted(self.names, names)[piece]
        ids = self.ids[ta.ragged_ranges(self.begins[slot], self.sizes[slot])]
        total = np.append(0, np.cumsum(self.sizes[slot]))
        return ids, total[np.searchsorted(edges, offsets)]

    def _forget(self) -> None:
        self.names, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return self.token_bytes[ta.ragged_ranges(self.token_begins[ids], self.token_sizes[ids])].tobytes()


@lru_cache(1)
def _shared_bpe(tokens: tuple[bytes, ...]) -> ByteBpe:
    """One encoder per worker process, so that its cache serves the next task too."""
    return ByteBpe(list(tokens))


def _per_text(docs: DataFrame, ranks_path: str, columns: dict[str, pa.DataType], ddl: str,
              describe: Callable[[ByteBpe, np.ndarray], tuple]) -> DataFrame:
    """``doc_id`` and what ``describe`` says of each text's ids."""
    spark = docs.sparkSession
    ensure_on_executors(spark)
    tokens = spark.sparkContext.broadcast(tuple(read_ranks(ranks_path)))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared_bpe(tokens.value)
        for block in ta.text_blocks(batches, limit=BLOCK_BYTES):
            ids, begins = bpe.encode(*ta.flat_bytes(block.column(1)))
            rows = [describe(bpe, ids[a:b]) for a, b in zip(begins.tolist(), begins[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), columns.values()))],
                ["doc_id", *columns])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {ddl}")


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids, text_sha256`` of every text; a null text has no tokens.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, and
    ``text_sha256`` is the digest of the text that they decode to.
    """
    return _per_text(docs, ranks_path, {"n_tokens": pa.int64(), "token_ids": pa.binary(), "text_sha256": pa.string()},
                     "n_tokens long, token_ids binary, text_sha256 string",
                     lambda bpe, ids: (len(ids), ids.astype("<u4").tobytes(), hashlib.sha256(bpe.decode(ids)).hexdigest()))


def default_ranks() -> str:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, text`` from rows of ``doc_id, token_ids``; null ids give an empty text."""
    ensure_on_executors(encoded.sparkSession)
    tokens = encoded.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared_bpe(tokens.value)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(ids or b"", "<u4")).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: tokens, a digest of their ids, and a digest of the text decoded from them."""
    return _per_text(read_table(spark, tables_dir, "documents"), ranks_path or default_ranks(),
                     {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()},
                     "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     lambda bpe, ids: (len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(),
                                       hashlib.sha256(bpe.decode(ids)).hexdigest()))
