"""Batch jobs that read from input paths and write to output paths.

Inputs are text (or JSON) files, directories or glob patterns. A path ending in ``.parquet`` is
instead read as a table with one row per line (or file). Unless documented otherwise, rerunning a
job overwrites its previous output. Each job returns the data it wrote.
"""
