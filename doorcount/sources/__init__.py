"""Readers of the input tables and landed envelopes, and table writers."""

from doorcount.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
