"""Structured Streaming jobs over landing folders of delivered rows."""

from ferroflow.streaming.jobs import (
    new_sheet_rows,
    read_deliveries,
    read_stream_output,
    stream_cell_quality,
    stream_clean_indicators,
    stream_dashboard_refresh,
    stream_override_apply,
)

__all__ = [
    "new_sheet_rows",
    "read_deliveries",
    "read_stream_output",
    "stream_cell_quality",
    "stream_clean_indicators",
    "stream_dashboard_refresh",
    "stream_override_apply",
]
