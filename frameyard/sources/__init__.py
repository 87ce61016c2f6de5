"""Sources and sinks: CSV feeds, Parquet tables, a JDBC store and the versioned table store."""
