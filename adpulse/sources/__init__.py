"""Readers and writers: text and Parquet logs, dictionaries, report sinks, JDBC and key-value push."""
