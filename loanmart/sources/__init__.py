"""Data sources and sinks: landing tables, uploaded files and the Parquet warehouse."""
