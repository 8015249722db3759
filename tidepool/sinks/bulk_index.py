"""Writing documents to a search index with the ``_bulk`` API, from the executors.

Each partition of a micro-batch is cut into bulk requests of ``batch_size``
documents and sent by the executor holding it; nothing passes through the
driver but the outcome.  The document id is the document's own text, so resending a
batch after a failure overwrites the same documents: the write is idempotent.

An index answers for each document.  Documents that it refuses for good go to a
folder of their own; any other failure fails the batch, so that it is sent again.

The transport is pluggable: :class:`HttpTransport` posts to a cluster,
:class:`FileTransport` appends each request body to a file (for dry runs).
"""

from __future__ import annotations

import json
import os
import urllib.request
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import ensure_on_executors

FAILED = pa.schema([("id", pa.string()), ("status", pa.int32()), ("error", pa.string())])
TOO_MANY_REQUESTS = 429


def bulk_bodies(docs: Iterable[tuple[str, str | None]], index: str, batch_size: int) -> Iterator[str]:
    """NDJSON ``_bulk`` bodies for ``(id, body)`` pairs, ``batch_size`` documents each; a null body deletes."""
    docs = iter(docs)
    while some := list(islice(docs, batch_size)):
        lines = []
        for doc_id, body in some:
            action = "index" if body is not None else "delete"
            lines.append(json.dumps({action: {"_index": index, "_id": doc_id}}, ensure_ascii=False))
            if body is not None:
                lines.append(body)
        yield "\n".join(lines) + "\n"


def failed_items(answer: dict | None) -> Iterator[tuple[str, int, str]]:
    """Id, status and reason of every document that a bulk request did not store or delete."""
    for item in (answer or {}).get("items", []):
        for result in item.values():
            if result.get("error"):  # deleting what is not there is no error
                yield result.get("_id"), int(result.get("status", 500)), json.dumps(result["error"], ensure_ascii=False)


class HttpTransport:
    """POST bulk bodies to ``{host}/_bulk``."""

    def __init__(self, host: str, timeout_s: float = 60.0):
        self.host = host.rstrip("/")
        self.timeout_s = timeout_s

    def send(self, body: str) -> dict:
        """The answer to one bulk request; raises when the request as a whole fails."""
        req = urllib.request.Request(f"{self.host}/_bulk", data=body.encode("utf-8"),
                                     headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
            return json.loads(resp.read().decode("utf-8"))


class FileTransport:
    """Write each bulk body to its own file in ``folder`` (a dry-run target)."""

    def __init__(self, folder: str):
        self.folder = folder

    def send(self, body: str) -> None:
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"bulk-{uuid.uuid4().hex}.ndjson"), "w",
                  encoding="utf-8") as out:
            out.write(body)


class BulkIndexWriter:
    """``foreachBatch`` target sending ``id, body`` rows to an index, partition by partition.

    A null body deletes the document.  ``refused`` names the folder for documents that the
    index refuses (``id, status, error``, one folder per batch); without it they fail the batch.
    """

    def __init__(self, transport, index: str, batch_size: int = 500, refused: str | None = None):
        self.transport = transport
        self.index = index
        self.batch_size = batch_size
        self.refused = refused

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, self.refused and f"{self.refused.rstrip('/')}/batch_id={batch_id}")

    def write(self, docs: DataFrame, refused: str | None = None) -> None:
        """Send all documents; raise if any failed, other than those listed in ``refused``."""
        spark = docs.sparkSession
        ensure_on_executors(spark)
        transport, index, size = self.transport, self.index, self.batch_size

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                failed = [item for body in bulk_bodies(pairs, index, size) for item in failed_items(transport.send(body))]
                if failed:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*failed), FAILED.types)], schema=FAILED)

        failed = docs.select("id", "body").dropDuplicates(["id"]).mapInArrow(send, "id string, status int, error string")
        lasting = F.lit(False)
        if refused:
            failed.write.mode("overwrite").parquet(refused)
            failed = spark.read.schema(failed.schema).parquet(refused)
            lasting = F.col("status").between(400, 499) & (F.col("status") != TOO_MANY_REQUESTS)
        # An aggregate, so that every partition is sent.
        found = failed.where(~lasting).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "error")).alias("first")).first()
        if found.n:
            raise RuntimeError(f"{found.n} documents were not written, among them {found.first.id!r}: {found.first.error}")
