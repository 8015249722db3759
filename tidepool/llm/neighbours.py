"""Nearest neighbours by cosine from one-bit codes of randomly rotated vectors.

Every vector is scaled to length 1, rotated, and kept as the signs of its
components in packed bits, with one correction scalar: its inner product with its
own code.  From both follow an estimate of its inner product with a query and a
bound on the error.  Only vectors that the bounds leave in the running are compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root, ensure_on_executors
from tidepool.sources.tables import read_table

BLOCK_VECTORS = 8192
QUERY_BLOCK = 1024
# The estimate is off by more than this many standard errors for about one vector in 15,000.
ERROR_BOUND = 4.0


def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation in every task."""
    q, r = np.linalg.qr(np.random.default_rng(20260304).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _matrix(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the usable rows, one matrix per number of dimensions."""
    lists = batch.column(1)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ids = batch.column(0)
    found = []
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero((sizes == size) & ~np.array(ids.is_null()))
        flat = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors = flat.reshape(-1, size)
        good = np.isfinite(vectors).all(1) & (np.abs(vectors).max(1) > 0)
        if good.any():
            found.append((ids.take(pa.array(rows[good])).to_numpy(), vectors[good]))
    return found


def _blocks(limit: int, coded: bool):
    """Pack rows into blocks: ids, vectors and, for candidates, codes and corrections."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, limit):
                for ids, vectors in _matrix(batch.slice(start, limit)):
                    code, own = b"", b""
                    if coded:
                        turned = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ rotation(vectors.shape[1])
                        code = np.packbits(turned > 0, axis=1).tobytes()
                        own = (np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([vectors.shape[1]], pa.int32()),
                         *(pa.array([x], pa.binary()) for x in (ids.tobytes(), vectors.tobytes(), code, own))],
                        ["size", "ids", "vectors", "codes", "own"])
    return run


def _nearest(k: int):
    """The best ``k`` candidates of one block for each query of one block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                size = row["size"]
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors, queries = (np.frombuffer(row[c], np.float64).reshape(-1, size) for c in ("vectors", "queries"))
                codes = np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1)
                own = np.frombuffer(row["own"])
                error = ERROR_BOUND * np.sqrt(np.maximum(1 - own**2, 0) / max(size - 1, 1)) / own
                norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
                turned = (queries / query_norms[:, None]) @ rotation(size) / np.sqrt(size)
                turned = np.pad(turned, ((0, 0), (0, -size % 8))).reshape(len(queries), -1, 8)
                signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
                tables = turned @ signs.T  # query, byte of the code, value of the byte
                out: list[tuple[np.ndarray, ...]] = []
                for query, table in enumerate(tables):
                    estimate = table[np.arange(codes.shape[1]), codes].sum(1) / own
                    other = ids != query_ids[query]
                    lower = np.where(other, estimate - error, -np.inf)
                    bar = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
                    near = np.flatnonzero(other & (estimate + error >= bar))
                    cosine = vectors[near] @ queries[query] / (norms[near] * query_norms[query])
                    best = np.lexsort([ids[near], -cosine])[:k]
                    out.append((np.full(len(best), query_ids[query]), ids[near][best], cosine[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of each query.

    Both frames have ``vec_id`` and ``embedding``.  Ties go to the smaller id, and
    rows with the query's own id are no candidates.  Rows that repeat an id and its
    vector count as one.  Rows take no part if their id
    or vector is null, or the vector is empty, zero or holds null or non-finite
    components; vectors are compared with those of as many dimensions.  Every query
    block meets every block of vectors, so work grows with the product of both.
    """
    checkpoint_root(vectors.sparkSession)
    ensure_on_executors(vectors.sparkSession)
    schema = "size int, ids binary, vectors binary, codes binary, own binary"
    # A block keeps only its best k rows, so none may be there twice.
    index = vectors.select("vec_id", "embedding").distinct().mapInArrow(_blocks(BLOCK_VECTORS, True), schema).checkpoint()
    asked = queries.select("vec_id", "embedding").mapInArrow(_blocks(QUERY_BLOCK, False), schema) \
        .select(F.col("size").alias("query_size"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).checkpoint()
    found = index.crossJoin(asked).where("size = query_size").drop("query_size") \
        .mapInArrow(_nearest(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
