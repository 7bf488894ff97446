"""Sources and sinks: declared schemas, Parquet and CSV readers, the versioned
table store and the JDBC export."""
