"""Runnable batch jobs and queries.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
