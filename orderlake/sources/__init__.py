"""Readers and writers: the Parquet lake, seed CSV lines, JDBC databases, the catalog."""
