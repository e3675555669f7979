"""Sinks: CSV and JSON-lines exports, partitioned Parquet, versioned keyed tables and JDBC."""
