"""Readers and writers: Parquet and JDBC tables, text files, CSV dumps and the message topic."""
