"""DataFrame operators: bucketed ordered scans, sessions, tumbling and count
windows, watermark lateness, connected components, heavy hitters and index merges."""

from tidepool.operators.components import connected_components
from tidepool.operators.count_windows import count_window_average, count_window_tails, row_positions
from tidepool.operators.frequent_items import heavy_hitters
from tidepool.operators.index import documents, id_rejects, upsert_index
from tidepool.operators.lateness import trace_watermark
from tidepool.operators.rows import fail_on_reason, keep_rows
from tidepool.operators.scan import bucketed_scan
from tidepool.operators.sessions import overlap_groups, sessionize
from tidepool.operators.windows import tumbling_aggregate, tumbling_count, tumbling_sum

__all__ = [
    "bucketed_scan", "connected_components", "count_window_average", "count_window_tails",
    "documents", "fail_on_reason", "heavy_hitters", "id_rejects", "keep_rows", "overlap_groups", "row_positions", "sessionize",
    "trace_watermark", "tumbling_aggregate", "tumbling_count", "tumbling_sum", "upsert_index",
]
