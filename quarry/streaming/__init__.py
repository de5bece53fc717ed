"""Structured Streaming: file-stream replay, keyed result tables and the streaming jobs."""

from quarry.streaming.sources import stream_csv
from quarry.streaming.sinks import UpdateTable, drain, start_query, stream_to_files

__all__ = ["UpdateTable", "drain", "start_query", "stream_csv", "stream_to_files"]
