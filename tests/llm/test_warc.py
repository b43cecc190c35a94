import gzip
import io
import tracemalloc
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import pytest

from coinwake.llm.queries import warc_round_trip
from coinwake.llm.warc import (
    list_archives,
    pages_to_chunks,
    extract_page_id,
    read_archives,
    write_archives,
)
from coinwake.llm.warc_format import read_chunks, write_record
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic record that mimics the output of a third-party crawler.
EXTERNAL_WARC_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def build_warc_record(payload: bytes) -> bytes:
    record = {
        "record_type": "response",
        "record_id": "urn:a",
        "target_uri": "http://a/",
        "payload_bytes": len(payload),
    }
    stream = io.BytesIO()
    write_record(
        stream,
        record | {"payload_digest": sha256(payload).hexdigest()},
        [payload],
        "2024-01-01T00:00:00Z",
        1,
    )
    return stream.getvalue()


def test_round_trip_with_small_chunks_and_archives(spark, tmp_path, no_broadcasts):
    duplicate_html = "é" * 50
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 9
    pages = [
        (5, "http://a/5", duplicate_html),
        (-2, "http://a/\r\nWARC-Type: forged", duplicate_html),
        (None, "http://a/none", duplicate_html),
        (7, None, None),
        (8, "", ""),
        (9, "http://a/9", "x" * 99),
        (10, "http://a/10", "x" * 99),
        (11, "http://a/" + "long" * 50_000, embedded_warc),
        (12, "http://a/12", "😀" * 4_000),
    ]
    chunks = pages_to_chunks(
        with_conflicting_columns(spark.createDataFrame(pages + pages[:2], PAGE_SCHEMA)),
        chunk_bytes=37,
    )
    manifest = write_archives(
        chunks, str(tmp_path / "two words"), archive_bytes=700
    ).collect()
    assert len(manifest) > 2 and sum(file.records for file in manifest) == len(pages)
    assert {Path(file.archive).name: file.bytes for file in manifest} == {
        path.name: path.stat().st_size for path in (tmp_path / "two words").iterdir()
    }

    loaded_chunks = read_archives(list_archives(spark, str(tmp_path)), chunk_bytes=64)
    rows = loaded_chunks.withColumns(
        {"page": extract_page_id("record_id"), "original": extract_page_id("refers_to")}
    )
    actual = {}
    for page_id, page_chunks in groupby(
        rows.orderBy("page", "chunk_no").collect(), lambda row: row.page
    ):
        payload = b""
        for chunk in page_chunks:
            payload += chunk.data
            assert (
                len(chunk.data) <= 64
                and chunk.running_digest == sha256(payload).hexdigest()
                and not chunk.error
            )
        assert chunk.is_last
        actual[page_id] = (
            chunk.record_type,
            chunk.original,
            payload,
            chunk.payload_bytes,
            chunk.payload_digest,
        )
    for page_id, _, html in pages:
        payload = (html or "").encode()
        expected = (
            ("revisit", -2, b"")
            if page_id in (5, None)
            else ("response", None, payload)
        )
        assert actual[page_id] == (*expected, len(payload), sha256(payload).hexdigest())


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk = bytes(range(256)) * 256
    num_chunks = 1024
    digest = sha256()
    for _ in range(num_chunks):
        digest.update(chunk)
    record = {
        "record_type": "response",
        "record_id": "urn:big",
        "target_uri": None,
        "payload_digest": digest.hexdigest(),
    }
    tracemalloc.start()
    with open(tmp_path / "big.warc.gz", "wb") as stream:
        write_record(
            stream,
            record | {"payload_bytes": len(chunk) * num_chunks},
            [chunk] * num_chunks,
            "2024-01-01T00:00:00Z",
            1,
        )
    with gzip.open(tmp_path / "big.warc.gz") as stream:
        last_chunks = [
            (row["chunk_no"], row["running_digest"], row["error"])
            for row in read_chunks(stream, len(chunk))
            if row["is_last"]
        ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        last_chunks == [(num_chunks - 1, digest.hexdigest(), None)]
        and peak_bytes < len(chunk) * num_chunks / 16
    )


def test_reports_corruption_and_keeps_valid_records(spark, tmp_path):
    # The corruption in these files is intentional.
    compressed = build_warc_record(b"sound payload")
    uncompressed = gzip.decompress(compressed)
    files = {
        "foreign.warc": (EXTERNAL_WARC_RECORD * 2, [False, False]),
        "empty.warc": (b"", []),
        "altered.warc": (
            uncompressed.replace(b"sound", b"wrong") + uncompressed,
            [True, False],
        ),
        "short.warc": (uncompressed + uncompressed[:-9], [False, True]),
        "junk.warc": (uncompressed + b"junk", [False, True]),
        "no-length.warc": (EXTERNAL_WARC_RECORD.replace(b": 5", b": -5"), [True]),
        "cut.warc.gz": (compressed + compressed[:40], [False, True]),
        "junk.warc.gz": (compressed + b"junk", [False, True]),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_archives(
        spark.createDataFrame(
            [(str(tmp_path / name),) for name in files], "archive string"
        )
    ).collect()
    for name, (_, expected_errors) in files.items():
        assert [
            bool(row.error) for row in rows if Path(row.archive).name == name
        ] == expected_errors, name
    assert {
        (row.record_id, bytes(row.data)) for row in rows if "foreign" in row.archive
    } == {("urn:x", b"hello")}


def test_write_record_rejects_missing_chunk():
    record = {
        "record_type": "response",
        "record_id": "urn:a",
        "target_uri": None,
        "payload_bytes": 9,
        "payload_digest": "",
    }
    with pytest.raises(ValueError, match="do not add up"):
        write_record(io.BytesIO(), record, [b"short"], "2024-01-01T00:00:00Z", 1)


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = write_archives(
        pages_to_chunks(spark.createDataFrame([], PAGE_SCHEMA)), str(tmp_path)
    )
    assert read_archives(archives).collect() == [] and not list(tmp_path.iterdir())


def test_round_trip_query_matches_source_pages(spark, sample_dir, sample_rows):
    first_id_by_payload, expected = {}, []
    for page in sorted(sample_rows("pages"), key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        page_id = page["page_id"]
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(warc_round_trip(spark, sample_dir).collect()) == expected
