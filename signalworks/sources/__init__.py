"""Readers for landed source tables and text payloads."""

from signalworks.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]
