"""Readers and writers: stored tables, tick messages, feed frames and sinks."""

from tailrisk.sources.tables import read_table, SCHEMAS

__all__ = ["read_table", "SCHEMAS"]
