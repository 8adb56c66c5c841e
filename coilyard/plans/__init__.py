"""Runnable jobs. Each takes a SparkSession and the input data directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory in the shared workspace.
Each ``x_sql`` module holds the DuckDB reference queries that the jobs in module ``x`` are tested against.
"""
