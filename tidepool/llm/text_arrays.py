"""Texts of an Arrow batch as flat numpy arrays: bytes, words and rolling hashes.

Tasks that compare texts work on these arrays instead of on Python strings.
Hashes are polynomials modulo 2**64 over random per-byte values, mixed at the
end; the same content has the same hash in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BYTE_VALUES = np.random.default_rng(20260302).integers(1, 2**63, 256, dtype=np.uint64)
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64.

    Tables for a block are kept; longer ones, for texts above that size, are not.
    """
    if n <= BLOCK_BYTES and _powers:
        return _powers
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        table = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    if n <= BLOCK_BYTES:
        _powers.extend(tables)
    return tables


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_blocks(batches: Iterable[pa.RecordBatch], column: int = 1,
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``limit`` text bytes.

    A longer text makes a slice of its own, so memory follows the longest text
    and not the batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(total, total[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space, and each text's first word."""
    solid = ~WHITE_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = solid[filled]
    ends_at = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends_at] = solid[ends_at]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` reads the hash of any span of ``values``."""
    powers, _ = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal for equal content."""
    _, inverse = _power_tables(len(sums) - 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def piece_hashes(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hash of data[a:b] for each two neighbouring edges, hashing about a block at a time."""
    hashes, at = np.zeros(len(edges) - 1, np.uint64), 0
    while at < len(hashes):
        end = max(at + 1, int(np.searchsorted(edges, edges[at] + BLOCK_BYTES, "right")) - 1)
        part = edges[at:end + 1] - edges[at]
        hashes[at:end] = span_hash(prefix_hash(BYTE_VALUES[data[edges[at]:edges[end]]]), part[:-1], part[1:])
        at = end
    return hashes


def rolling_hash(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` values, by its start."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    _, inverse = _power_tables(len(sums) - 1)
    return mix((sums[width:] - sums[:n]) * inverse[:n])


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of every text, and each text's first word."""
    data, offsets = flat_bytes(column)
    if lower:
        data = LOWER[data]
    starts, ends, words = word_bounds(data, offsets)
    return span_hash(prefix_hash(BYTE_VALUES[data]), starts, ends), words


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values, by the first one's place."""
    n, done = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:n], values[width - done:width - done + n])


def ragged_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``counts`` numbers each, in one array."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def as_long(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return h.view(np.int64)
