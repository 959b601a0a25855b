"""Data sources: Parquet copies of the databases, JDBC connections and log files."""
