"""Text renderings that downstream consumers key on, so their exact form matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tuple_text(*cols: Column) -> Column:
    """Render values as ``(a,b,c)``: comma-separated, no spaces, nulls as ``null``."""
    pattern = "(" + ",".join(["%s"] * len(cols)) + ")"
    return F.format_string(pattern, *cols)


def window_label(start_ms: Column, end_ms: Column, n: Column) -> Column:
    """The window report line, e.g. ``Window: TimeWindow{start=0, end=5000}count: 2``.

    Bounds are epoch milliseconds; there is no space before ``count:``.
    """
    return F.format_string("Window: TimeWindow{start=%d, end=%d}count: %d", start_ms, end_ms, n)


def document_body(text: Column) -> Column:
    """The JSON body ``{"data": text}`` stored for a search document."""
    return F.to_json(F.struct(text.alias("data")))


# Search indexes reject document ids that are empty or longer than this many UTF-8 bytes.
MAX_ID_BYTES = 512


def valid_document_id(text: Column) -> Column:
    """True when ``text`` can serve as a search document id."""
    size = F.octet_length(text)
    return (size > 0) & (size <= MAX_ID_BYTES)
