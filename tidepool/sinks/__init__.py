"""Sinks: line folders, idempotent keyed upserts and bulk search-index writes."""

from tidepool.sinks.bulk_index import (BulkIndexWriter, FileTransport, HttpTransport, bulk_bodies,
                                       failed_items)
from tidepool.sinks.lines import LineSink, write_lines
from tidepool.sinks.upsert import UpsertSink

__all__ = ["BulkIndexWriter", "FileTransport", "HttpTransport", "LineSink", "UpsertSink", "bulk_bodies",
           "failed_items", "write_lines"]
