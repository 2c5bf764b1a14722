"""Sources and sinks: raw feeds (Parquet or CSV), CSV export, partitioned Parquet datasets."""
