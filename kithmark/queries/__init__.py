"""Entry points for every job and analysis, each taking a Spark session and a data directory.

The directory contains the Parquet tables defined in :mod:`kithmark.sources.tables`. Batch and
streaming jobs run end to end, with their files and stores in the application's scratch directory.
Array columns are returned as comma-separated strings.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries, written for
clarity rather than scale. The tests compare the results of the two.
"""
