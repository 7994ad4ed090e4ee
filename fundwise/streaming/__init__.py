"""Structured Streaming: landed pages applied as micro-batches to the warehouse."""

from fundwise.streaming.ingest import PAGES_SCHEMA, StreamSink, stream_api, stream_ingest

__all__ = ["PAGES_SCHEMA", "StreamSink", "stream_api", "stream_ingest"]
