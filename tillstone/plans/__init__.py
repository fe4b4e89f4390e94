"""The shop's Spark jobs, with one package per domain.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs that
write tables also take an `output` directory, which defaults to a new one under `spark.checkpoint.dir`.
Each package's `sql` module provides DuckDB SQL reference implementations of its jobs for the tests.
"""
