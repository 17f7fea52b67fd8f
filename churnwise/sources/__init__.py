"""Sources and sinks: input tables, the Parquet warehouse, CSV in and out."""
