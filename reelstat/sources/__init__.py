"""Readers and writers: typed tables from Parquet or headerless CSV."""

from reelstat.sources.tables import conform, load_tables, read_positional_parquet, read_table, table_path

__all__ = ["conform", "load_tables", "read_positional_parquet", "read_table", "table_path"]
