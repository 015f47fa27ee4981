"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the tables defined in `reeltally.sources.tables`. Queries that run a job pass it
scratch directories and return its stored output. The ``*_sql`` modules define the expected
results in DuckDB SQL, and the tests compare each query with its reference SQL.
"""
