"""Rewrite archives with one gzip member per record, and build an index of the members."""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from kithmark.llm.batches import map_batches
from kithmark.llm.warc.files import RECORD_END, new_file, open_file, read_header
from kithmark.plans.partitioning import MAX_TASKS
from kithmark.plans.scratch import materialize, save
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths

INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_id string, record_type string, url string"
)
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_CHUNK_BYTES = 1024 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def list_archives(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the ``path`` of every ``*.warc.gz`` in the given files, directories or glob patterns."""
    return spark.read.load(
        filesystem.as_list(paths), "binaryFile", pathGlobFilter="*.warc.gz"
    ).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, salvage: bool = False, level: int = 1
) -> DataFrame:
    """Rewrite each distinct ``path`` into ``folder``; return its ``source``, ``path``, ``records`` and ``error``.

    Each archive is decompressed in one streaming pass by its own task, which buffers one compressed record at a time.
    Headers and blocks are preserved byte for byte and in order. The input may have any number of gzip members with
    arbitrary boundaries. A JSON Lines sidecar index is written next to each output archive. Output names depend only
    on the source path, so retries and reruns overwrite the same files.

    A corrupt archive fails the job. With ``salvage``, the records before the corruption are kept and ``error``
    describes the failure. An archive without records stays empty. Null paths and other columns are ignored.
    """
    sources = save(archives.select("path").dropna().distinct())
    output_dir = filesystem.qualify_path(archives.sparkSession, folder)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
            path = f"{output_dir}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
            count, error = _rewrite_archive(source, path, salvage, level)
            yield pa.record_batch(
                {
                    "source": [source],
                    "path": [path],
                    "records": [count],
                    "error": pa.array([error], pa.string()),
                }
            )

    schema = "source string, path string, records bigint, error string"
    return materialize(
        map_batches(
            _repartition_by_archive(sources.rows, sources.count),
            rewrite_partition,
            schema,
        )
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the sidecar index of each ``path``.

    Returns one row per record with ``path``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url``.
    """

    def read_sidecars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path + INDEX_SUFFIX) as file, io.BufferedReader(
                file
            ) as sidecar:
                while lines := sidecar.readlines(_CHUNK_BYTES):
                    yield pa.record_batch(
                        {
                            "path": [path] * len(lines),
                            "entry": pa.array(lines, pa.string()),
                        }
                    )

    entries = map_batches(
        archives.select("path").dropna(), read_sidecars, "path string, entry string"
    )
    return entries.select(
        "path", from_json("entry", _INDEX_SCHEMA, {"mode": "FAILFAST"}).alias("e")
    ).select("path", "e.*")


def _repartition_by_archive(archives: DataFrame, n_archives: int) -> DataFrame:
    return archives.repartitionByRange(min(max(n_archives, 1), MAX_TASKS), "path")


def _rewrite_archive(
    source: str, path: str, salvage: bool, level: int
) -> tuple[int, str | None]:
    count = offset = 0
    # Close the sidecar last so that it never references an archive that does not exist yet.
    with open_file(source) as file, new_file(path + INDEX_SUFFIX) as sidecar, new_file(
        path
    ) as archive:
        members = _iter_gzip_members(gzip.GzipFile(fileobj=file, mode="rb"), level)
        try:
            for fields, member in members:
                entry = {
                    name: fields.get(field) for name, field in _INDEXED_FIELDS.items()
                }
                sidecar.write(
                    json.dumps(
                        {"offset": offset, "length": len(member), **entry}
                    ).encode()
                    + b"\n"
                )
                archive.write(member)
                count, offset = count + 1, offset + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            if not salvage:
                raise ValueError(
                    f"{source} is damaged after {count} records: {exc}"
                ) from exc
            return count, str(exc)
    return count, None


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the record as a gzip member. Only Content-Length delimits a block."""
    while parsed_header := read_header(stream):
        header, fields = parsed_header
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
            if not chunk:
                raise EOFError("a record is cut off")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )
