"""Predefined queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Plans never modify the data directory. A plan that writes data uses a new directory under
``spark.checkpoint.dir`` and reads its result back from there. Timestamps are returned as ``timestamp_ntz`` in UTC.

Where a plan can be expressed in plain SQL, an accompanying ``*_SQL`` constant holds the equivalent DuckDB
query over views named after the tables. The tests check each plan's output against that reference query.
"""
