"""Sources and sinks: Parquet tables, CSV sheets, the versioned store and shared scratch space."""
