"""Operators for benchmark run logs, records and statistics.

Timing statistics include only successful runs with a finite execution time. Retries count as
separate runs, and name matching is exact and case-sensitive.
"""
