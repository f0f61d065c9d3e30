"""Structured Streaming jobs that incrementally update the stores as files arrive.

Late data is never dropped, so there are no watermarks. Each job commits a micro-batch to its store
under the batch ID; on restart, Spark replays the batch and the store skips any writes it has
already committed. Every function returns the started query.
"""
