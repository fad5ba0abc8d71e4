"""Feed schemas, feed readers and table writers."""

from pantry.sources.batches import latest_rows, read_batches, write_batch
from pantry.sources.feeds import FEED_SCHEMAS, read_feed
from pantry.sources.store import read_table, replace_table, table_exists
from pantry.sources.tables import (
    append_rows, load_typed, materialize, refresh_table, release, retype_column, scan_table, update_columns,
)

__all__ = ["latest_rows", "read_batches", "write_batch", "FEED_SCHEMAS", "read_feed", "read_table", "replace_table",
           "table_exists", "append_rows", "load_typed", "materialize", "refresh_table",
           "release", "retype_column", "scan_table", "update_columns"]
