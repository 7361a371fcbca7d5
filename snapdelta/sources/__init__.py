"""Sources and sinks: Parquet tables, exact delimited text, partitioned
snapshot tables and their maintenance."""
