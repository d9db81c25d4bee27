"""Sources and sinks: Parquet inputs, JSON-lines files, HTTP, JDBC and the warehouse."""
