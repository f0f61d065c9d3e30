"""Round-trip tests between pages and WARC archives. The sample archives are synthetic; some are corrupt on purpose."""

import gzip
import json
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from kithmark.llm import queries, queries_sql, warc
from tests.llm.support import (
    assert_matches_sql,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.comparing import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE_TEXT = "é" * 500


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nNote: one\r\n two\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    b"\r\n\r\n" + make_warc_record(9, b"within"),
    bytes(range(256)) * 10_000,
    b"last",
]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def members(data: bytes) -> list[bytes]:
    decompressed_members = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed_members


def normalise(spark, tmp_path: Path, data: bytes, **options):
    source_path = tmp_path / "in put" / "100%.warc.gz"
    source_path.parent.mkdir(exist_ok=True)
    source_path.write_bytes(data)
    return warc.normalise_archives(
        warc.list_archives(spark, str(source_path.parent)),
        str(tmp_path / "out"),
        **options,
    )


@pytest.mark.parametrize(
    "cut", [None, 150], ids=["one stream", "members cut within a record"]
)
def test_writes_one_gzip_member_per_record_with_sidecar_index(spark, tmp_path, cut):
    uncompressed = b"".join(RECORDS)
    data = gzip.compress(uncompressed[:cut]) + (
        gzip.compress(uncompressed[cut:]) if cut else b""
    )
    for _ in range(2):
        archives_df = normalise(spark, tmp_path, data)
    archive_path, sidecar_path = sorted((tmp_path / "out").iterdir())
    archive_bytes = archive_path.read_bytes()
    assert members(archive_bytes) == RECORDS
    entries = [json.loads(line) for line in sidecar_path.read_text().splitlines()]
    assert [
        gzip.decompress(archive_bytes[e["offset"] : e["offset"] + e["length"]])
        for e in entries
    ] == RECORDS

    index_df = warc.read_index(archives_df)
    selected_rows = warc.read_records(
        index_df.filter("record_id = '<urn:x:1>'")
    ).collect()
    assert [(row.payload, row.headers["note"]) for row in selected_rows] == [
        (BLOCKS[1], "one two")
    ]
    assert [
        row.payload
        for row in sorted(warc.read_records(index_df, task_bytes=2_000).collect())
    ] == BLOCKS


@pytest.mark.parametrize(
    "data, intact",
    [
        (gzip.compress(b"".join(RECORDS))[:2_000], 2),
        (gzip.compress(b"".join(RECORDS)[:-6]), 3),
        (gzip.compress(RECORDS[0] + b"junk\r\n"), 1),
        (gzip.compress(b"WARC/1.0\r\nContent-Length: x\r\n\r\n"), 0),
        (b"not compressed", 0),
    ],
    ids=["stream cut", "block cut", "junk", "no length", "no gzip"],
)
def test_salvage_recovers_records_before_corruption(spark, tmp_path, data, intact):
    (archive,) = normalise(spark, tmp_path, data, salvage=True).collect()
    assert archive.records == intact and archive.error
    assert (
        members(next((tmp_path / "out").glob("*.warc.gz")).read_bytes())
        == RECORDS[:intact]
    )


def test_corrupt_input_fails_job_and_leaves_no_archive(spark, tmp_path):
    with pytest.raises(PythonException, match="damaged after 1 records"):
        normalise(spark, tmp_path, gzip.compress(RECORDS[0] + b"junk"))
    assert not list((tmp_path / "out").glob("*.warc.gz*"))


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text(1, 400_000)
    pages = [
        (1, "http://a/é b\r\nWARC-Type: x", LARGE_TEXT),
        *[(5, "http://b", LARGE_TEXT)] * 2,
        (None, "http://c", LARGE_TEXT),
        (6, None, None),
        (7, "http://d", "\r\n\r\nWARC/1.1\r\n\x00"),
        (8, "http://e", long_text),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, pages), "payload", "digest", "original"
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "written"), archive_bytes=1_500
    )
    assert archives_df.count() > 2
    assert all(
        len(members(path.read_bytes())) == 1
        for path in (tmp_path / "written").iterdir()
    )
    null_path_df = table(spark, "path string, records long", [(None, 0)])
    listing_df = with_conflicting_columns(
        archives_df.union(archives_df).union(null_path_df), "source"
    )
    records_df = warc.read_records(
        warc.read_index(warc.normalise_archives(listing_df, str(tmp_path / "out")))
    )
    expected = [
        (
            1,
            "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x",
            "revisit",
            5,
            LARGE_TEXT.encode(),
        ),
        *(
            (page_id, url or "about:blank", "response", None, (html or "").encode())
            for page_id, url, html in pages[1:]
        ),
    ]
    assert_same_rows(warc.resolve_revisits(records_df), expected)


def test_archive_round_trip_matches_reference_sql(spark, small_dir, tmp_path):
    payloads = [LARGE_TEXT, LARGE_TEXT[:-1] + "e", "", None] * 3
    corpus_dir = write_corpus(
        str(tmp_path), pages=[(n - 4, None, html) for n, html in enumerate(payloads)]
    )
    for data_dir in (corpus_dir, small_dir):
        assert_matches_sql(
            queries.archive_round_trip(spark, data_dir),
            queries_sql.ARCHIVED_PAYLOADS,
            data_dir,
        )
