"""Data sources and sinks: JDBC databases, Spark catalog tables and files."""
