"""Sources and sinks: Parquet tables, CSV drops, JDBC databases."""
