"""Predefined jobs over a directory of Parquet datasets, each a function of `(spark, data_dir)`.

Jobs that write tables create a new schema under `spark.checkpoint.dir` and return the written
data. Each `*_SQL` constant is the equivalent DuckDB reference query, run over views named after
the datasets; the tests compare the two results.
"""
