"""Readers for message logs (batch and streaming) and lake tables."""

from changelake.sources.messages import (
    MESSAGE_SCHEMA,
    distinct_messages,
    read_change_batch,
    read_change_stream,
    read_parquet,
    read_source_table,
    read_table,
    route_topics,
    snapshot_events,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "distinct_messages",
    "read_change_batch",
    "read_change_stream",
    "read_parquet",
    "read_source_table",
    "read_table",
    "route_topics",
    "snapshot_events",
]
