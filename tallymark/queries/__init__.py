"""Built-in queries over a folder of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write files accept an ``output`` folder, which defaults to a new one in shared scratch storage.
If a query is expressible in SQL, ``sql/<function name>.sql`` holds an independent DuckDB version as a cross-check.
"""
