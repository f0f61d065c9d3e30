"""Write web archives (WARC 1.1), make whole-file gzip archives seekable, and read records through an index.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially. The normaliser
decompresses it once and writes each record as a separate gzip member, with a sidecar index of member offsets. This
allows random access to any record and parallel reads of a single archive.

Tasks open archives through ``pyarrow.fs``, so they must be stored on a shared filesystem, HDFS, S3, GCS or Azure.
"""

from kithmark.llm.warc.normalising import list_archives, normalise_archives, read_index
from kithmark.llm.warc.reading import read_records, resolve_revisits
from kithmark.llm.warc.writing import write_archives

__all__ = [
    "list_archives",
    "normalise_archives",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_archives",
]
