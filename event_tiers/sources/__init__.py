"""Sources and sinks: the message log and Parquet tables (Delta where installed)."""
