"""What the index writer does with the index's answers; documents and answers are made up."""

from __future__ import annotations

import pytest

from tidepool.sinks.bulk_index import BulkIndexWriter, bulk_bodies, failed_items

ANSWER = {"errors": True, "items": [
    {"index": {"_id": "a", "status": 201}}, {"delete": {"_id": "b", "status": 404, "result": "not_found"}},
    {"index": {"_id": "c", "status": 400, "error": {"type": "mapper_parsing_exception"}}}]}


def transport(status_of):
    """An index that answers with a status for each document and remembers nothing."""
    class Index:
        def send(self, body):
            import json
            items = []
            for line in body.splitlines():
                for action, target in json.loads(line).items():
                    if action in ("index", "delete"):
                        status = status_of.get(target["_id"], 200)
                        items.append({action: {"_id": target["_id"], "status": status} | ({"error": {"type": "made up"}} if status >= 400 else {})})
            return {"errors": True, "items": items}
    return Index()


def test_bodies_and_failed_items():
    assert list(bulk_bodies([("a", "{}"), ("b", None), ("c", "{}")], "i", 2)) == [
        '{"index": {"_index": "i", "_id": "a"}}\n{}\n{"delete": {"_index": "i", "_id": "b"}}\n',
        '{"index": {"_index": "i", "_id": "c"}}\n{}\n']
    assert [(i, s) for i, s, _ in failed_items(ANSWER)] == [("c", 400)]
    assert list(failed_items({"errors": False, "items": []})) == list(failed_items(None)) == []


def test_refused_documents_are_listed_and_other_failures_fail_the_batch(spark, tmp_path):
    docs = spark.createDataFrame([(f"d{i}", "{}") for i in range(40)], "id string, body string").repartition(4)
    writer = BulkIndexWriter(transport({"d3": 400, "d7": 413}), "i", 5, refused=f"{tmp_path}/refused")
    writer(docs, 0)
    assert {(r.id, r.status) for r in spark.read.parquet(f"{tmp_path}/refused").collect()} == {("d3", 400), ("d7", 413)}
    for status in (429, 503):
        with pytest.raises(RuntimeError, match="1 documents were not written, among them 'd5'"):
            BulkIndexWriter(transport({"d3": 400, "d5": status}), "i", 5, refused=f"{tmp_path}/{status}")(docs, 0)
    with pytest.raises(RuntimeError, match="'d3'"):
        BulkIndexWriter(transport({"d3": 400}), "i")(docs, 0)
