"""Sources and sinks: declared schemas, Parquet and CSV tables, and restart-safe updates."""
