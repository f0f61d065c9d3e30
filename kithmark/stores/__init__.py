"""Result stores that are updated incrementally from batch or streaming input.

Each store uses a single directory. Its methods are safe to retry after an interruption at any
point; no input is lost or double-counted.
"""
