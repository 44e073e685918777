"""Predefined jobs. Each takes a SparkSession and a Parquet data directory, and returns a DataFrame.

Jobs that write output also take `output_dir`. Rerunning with the same directory resumes or
overwrites the previous run. If it is omitted, output goes to scratch storage, which lasts for the
lifetime of the application.

The `sql` directory holds reference DuckDB queries that the tests compare job results against.
"""
