"""Sources and sinks: landed vendor tables and files, and the partitioned Parquet lake."""
