"""Readers and writers for the project's tables and files."""

from lotprice.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
