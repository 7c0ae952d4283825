"""Built-in analytical queries over a directory of raw Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Where a query can be expressed in SQL, the matching
``*_sql`` module holds an independent DuckDB reference implementation that the tests compare against.
"""
