"""Table and file sinks: series CSV files, Parquet tables replaced whole or by partition, appends."""
