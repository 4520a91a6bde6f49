"""Sources and sinks: Parquet tables, headed CSV exports and raw feed lines."""
