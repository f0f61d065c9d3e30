"""Write pages to WARC archives, deduplicating payloads with revisit records."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from kithmark.llm.batches import map_batches
from kithmark.llm.expressions import text_or_empty
from kithmark.llm.warc.files import PAGE_ID_FIELD, RECORD_END, new_file
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import materialize, save
from kithmark.sources import filesystem

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = 1024**3,
    level: int = 1,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row; return each archive's ``path`` and ``records``.

    Each archive is a single gzip stream that rolls over after ``archive_bytes`` of uncompressed records. Among pages
    with an identical payload of at least ``min_revisit_bytes``, the one with the largest id is a ``response`` and the
    rest are ``revisit`` records that refer to it. The returned DataFrame is the manifest of valid archives: a failed
    task may leave orphaned archives in ``folder``.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. A page without an id is always a
    response. Duplicate rows are written again with the same record id. Other columns are ignored, and empty input
    produces no archives.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
        F.length(payload).alias("length"),
    )
    originals = save(
        hashed_pages.filter(col("length") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("lowest"))
        .filter("lowest < original")
        .drop("lowest")
    )
    is_revisit = col("page_id") < col("original")
    records_df = skew_aware_join(
        hashed_pages, originals, ["digest"], "left"
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(is_revisit, b"").otherwise(col("payload")),
        }
    )
    output_dir = filesystem.qualify_path(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(warc_date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
            count = bytes_written = 0
            with new_file(path) as file, gzip.GzipFile(
                "", "wb", level, file, mtime=0
            ) as stream:
                for record in chain([first_record], records):
                    count, bytes_written = count + 1, bytes_written + stream.write(
                        record
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path], "records": [count]})

    return materialize(
        map_batches(records_df, write_partition, "path string, records bigint")
    )


def _record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    length: int,
    original: int | None,
) -> bytes:
    block = _HTTP_HEADER.format(length).encode() + payload
    revisit = (
        {}
        if original is None
        else {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
        }
    )
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **revisit,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id that any task can compute and that is stable across retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"
