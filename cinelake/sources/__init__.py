"""Readers and writers: Parquet, CSV, JSON lines, JDBC and versioned tables. Paths are Hadoop URIs."""
