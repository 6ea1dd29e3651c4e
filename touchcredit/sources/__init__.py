"""Readers for the canonical tables and raw exports, and table sinks."""

from touchcredit.sources.tables import read_table, web_events, ad_spend, table_path
from touchcredit.sources.exports import read_export, read_event_export, read_spend_export
from touchcredit.sources.sinks import replace_table, write_csv, checkpoint_dir, cut_lineage

__all__ = [
    "read_table", "web_events", "ad_spend", "table_path",
    "read_export", "read_event_export", "read_spend_export",
    "replace_table", "write_csv", "checkpoint_dir", "cut_lineage",
]
