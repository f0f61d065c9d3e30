"""Read WARC records by byte offset."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from kithmark.llm.batches import MAX_BATCH_BYTES, map_batches
from kithmark.llm.warc.files import PAGE_ID_FIELD, open_file, read_header
from kithmark.plans.partitioning import skew_aware_join, estimate_task_count
from kithmark.plans.scratch import materialize, save

_RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n|\Z")


def read_records(index: DataFrame, task_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Fetch the record for each row of a full or filtered index, using ``path``, ``offset`` and ``length``.

    Returns ``record_id``, ``record_type``, ``url``, ``page_id`` and ``refers_to`` (null if absent), all ``headers``
    keyed by lowercase name, and the ``payload``: the record block, minus the HTTP header if it is an HTTP message.
    Records are range-partitioned into tasks of about ``task_bytes`` each, so large archives are read in parallel.
    Rows with a null path, offset or length are ignored, and duplicate rows are fetched again.
    """
    entries = save(
        index.select("path", "offset", "length").dropna(), size=F.sum("length")
    )
    n_tasks = estimate_task_count(
        index.sparkSession, entries.measures["size"] or 0, task_bytes
    )
    sorted_entries = entries.rows.repartitionByRange(
        n_tasks, "path", "offset"
    ).sortWithinPartitions("path", "offset")
    headers = col("headers")
    return map_batches(
        sorted_entries,
        _fetch_record_batches,
        "headers map<string, string>, payload binary",
    ).select(
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
    )


def resolve_revisits(records: DataFrame, **exprs: Column) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``original`` and ``exprs`` for each record, resolving revisits.

    ``exprs`` are named expressions over the columns of :func:`read_records`, defaulting to the ``payload`` itself.
    A revisit takes their values from the referenced record, whose page id becomes its ``original``. If that record
    is missing, they are null. Expressions are evaluated before any shuffle, so a digest is much cheaper than the
    full payload.
    """
    exprs = exprs or {"payload": col("payload")}
    values = struct(*(expr.alias(name) for name, expr in exprs.items()))
    df = materialize(
        records.select(
            "record_id",
            "refers_to",
            "page_id",
            "url",
            "record_type",
            values.alias("own"),
        )
    )
    referenced_ids = save(
        df.filter("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    originals = skew_aware_join(
        df, referenced_ids, ["record_id"], "left_semi"
    ).dropDuplicates(["record_id"])
    lookup = save(
        originals.selectExpr(
            "record_id AS refers_to", "page_id AS original", "own AS borrowed"
        )
    )
    resolved = when(col("record_type") == "revisit", col("borrowed")).otherwise(
        col("own")
    )
    return skew_aware_join(df, lookup, ["refers_to"], "left").select(
        "page_id",
        "url",
        "record_type",
        "original",
        *(resolved[name].alias(name) for name in exprs)
    )


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, batch_bytes = [], 0
    for path, group in groupby(entries, lambda entry: entry["path"]):
        with open_file(path) as file:
            for entry in group:
                member = gzip.decompress(file.read_at(entry["length"], entry["offset"]))
                records.append(_parse_record(member))
                batch_bytes += len(member)
                if batch_bytes >= MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    _, fields = read_header(stream)
    block = stream.read(int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "headers": fields,
        "payload": (
            block[_END_OF_HTTP_HEADER.search(block).end() :] if is_http else block
        ),
    }
