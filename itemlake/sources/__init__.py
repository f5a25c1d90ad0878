"""Data sources and sinks: feeds, Parquet tables, SQL databases and cursors."""
