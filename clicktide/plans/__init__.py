"""Named queries over a directory of stored feeds.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds one
``<feed>.parquet`` file or directory per feed. Where the result can be expressed in SQL, a ``*_SQL``
constant next to the query holds the DuckDB reference query that the tests compare it against.
"""
