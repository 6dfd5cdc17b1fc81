"""Readers: named Parquet tables, CSV extracts, delta folders and JDBC."""

from ledgerflow.sources.tables import read_table, SourceTables

__all__ = ["read_table", "SourceTables"]
