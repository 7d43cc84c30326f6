"""Data sources and sinks: feeds, Parquet tables, databases and exports."""
