"""Column expressions shared by the operators: field splitting, strict integer
parsing, tokenizing, rendering and epoch-millisecond time arithmetic."""

from tidepool.functions.fields import field, split_fields, strict_int, strict_long
from tidepool.functions.render import document_body, tuple_text, window_label
from tidepool.functions.text import WORD_SEPARATOR, tokens
from tidepool.functions.time import floor_ms, hour_start, ms_to_ts, ts_to_ms

__all__ = [
    "WORD_SEPARATOR", "document_body", "field", "floor_ms", "hour_start", "ms_to_ts",
    "split_fields", "strict_int", "strict_long", "tokens", "ts_to_ms", "tuple_text",
    "window_label",
]
