"""Read and write WARC archives using a table of payload chunks.

The table has one row per ``record_id`` and ``chunk_no``, with a size-limited slice of the payload in ``data``. Every
row repeats the record metadata: ``record_type``, ``target_uri``, ``refers_to``, and the ``payload_bytes`` and
hexadecimal SHA-256 ``payload_digest`` of the full payload. This lets Spark stream payloads of any size to or from an
archive without loading them fully into memory.

Tasks access archives through pyarrow file systems, so the directory must be on storage shared by all executors.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coinwake.llm.columns import sanitize_text
from coinwake.llm.steps import store, store_for_join, configure_arrow_batch_size
from coinwake.llm.warc_format import read_chunks, write_record

CHUNK_BYTES = 1 << 20

_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "chunk_no": pa.int32(),
        "data": pa.binary(),
        "running_digest": pa.string(),
        "is_last": pa.bool_(),
        "error": pa.string(),
    }
)


def pages_to_chunks(
    pages: DataFrame, min_revisit_bytes: int = 100, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each ``page_id, url, html`` row into the chunks of one record, with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes the response,
    and the others become revisit records that refer to it and carry no data. Null HTML is an empty payload, and null
    ids sort last. Rows that match on all three columns map to the same record. Use ``extract_page_id`` to recover the
    page id from a record id.
    """
    records = pages.select(
        "page_id",
        F.expr(
            "concat('urn:page:', ifnull(string(page_id), ''), ':', hex(xxhash64(url, 0, html))) AS record_id"
        ),
        sanitize_text("url").alias("target_uri"),
        F.expr("binary(ifnull(html, '')) AS payload"),
    ).selectExpr(
        "*",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    digests = store(
        records.where(F.col("payload_bytes") >= min_revisit_bytes).select(
            "page_id", "record_id", "payload_digest"
        )
    )
    responses = digests.groupBy("payload_digest").agg(
        F.expr(
            "min(struct(page_id IS NULL, page_id, record_id)).record_id AS refers_to"
        ),
        F.count("*").alias("copies"),
    )
    revisits = digests.join(
        store(responses.where("copies > 1")), "payload_digest"
    ).where("record_id != refers_to")
    last_chunk_sql = f"if(refers_to IS NULL, int(greatest(payload_bytes - 1, 0) div {chunk_bytes}), 0)"
    return (
        records.join(
            store_for_join(revisits.select("record_id", "refers_to").distinct(), "160"),
            "record_id",
            "left",
        )
        .selectExpr("*", f"explode(sequence(0, {last_chunk_sql})) AS chunk_no")
        .selectExpr(
            "record_id",
            "if(refers_to IS NULL, 'response', 'revisit') AS record_type",
            "target_uri",
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "chunk_no",
            f"substring(payload, chunk_no * {chunk_bytes} + 1, if(refers_to IS NULL, {chunk_bytes}, 0)) AS data",
        )
    )


def extract_page_id(record_id_col: str) -> F.Column:
    """Extract the page id from a column of record ids generated by ``pages_to_chunks``, or null if there is none."""
    return F.regexp_extract(record_id_col, "^urn:page:(-?[0-9]+):", 1).try_cast("long")


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    archive_bytes: int = 1 << 30,
    level: int = 3,
    date: datetime | None = None,
) -> DataFrame:
    """Write a chunk table of responses and revisits as ``.warc.gz`` files, and return ``archive, records, bytes``.

    Files roll over once they reach ``archive_bytes``. Each is moved to its final name only when complete, and a
    retried task writes the same files. Other files in the directory are left untouched. Chunks are deduplicated, and
    a missing target URI defaults to ``about:blank``. An empty table produces no files.
    """
    configure_arrow_batch_size(chunks.sparkSession)
    write_partition = partial(
        _write_files,
        stem=f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}",
        archive_bytes=archive_bytes,
        level=level,
        date=f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return store(
        sorted_chunks.mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list a directory's WARC files in an ``archive`` column, without opening them."""
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("_metadata.file_path").alias("archive"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the gzipped or uncompressed files listed in the ``archive`` column into a chunk table.

    The payload excludes any HTTP headers. Each chunk also includes its ``archive``, the ``running_digest`` of the
    payload through that chunk, and ``is_last``. ``error`` is set on the last chunk of a payload that does not match
    its SHA-256 digest. A corrupt file yields the valid records before the corruption, followed by one error row.
    """
    paths = archives.select("archive").dropna().distinct()
    partitioned = paths.repartition(max(paths.count(), 1))
    return partitioned.mapInArrow(
        partial(_read_files, chunk_bytes=chunk_bytes),
        from_arrow_schema(_READ_CHUNK_SCHEMA),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    stem: str,
    archive_bytes: int,
    level: int,
    date: str,
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    unique_rows = (
        next(duplicates)
        for _, duplicates in groupby(rows, itemgetter("record_id", "chunk_no"))
    )
    records = (chunks for _, chunks in groupby(unique_rows, itemgetter("record_id")))
    for file_index, first_record in enumerate(records):
        archive = f"{stem}-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
        fs, path = FileSystem.from_uri(archive)
        parent_dir, _, filename = path.rpartition("/")
        staging_path = f"{parent_dir}/.{filename}.{TaskContext.get().taskAttemptId()}"
        fs.create_dir(parent_dir)
        with fs.open_output_stream(
            staging_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record_count, chunks in zip(count(1), chain([first_record], records)):
                first_chunk = next(chunks)
                write_record(
                    stream,
                    first_chunk,
                    map(itemgetter("data"), chain([first_chunk], chunks)),
                    date,
                    level,
                )
                if (file_bytes := stream.tell()) >= archive_bytes:
                    break
        fs.move(staging_path, path)
        yield pa.record_batch(
            {"archive": [archive], "records": [record_count], "bytes": [file_bytes]}
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        for row in _read_file(archive, chunk_bytes):
            rows.append(row | {"archive": archive})
            buffered_bytes += (
                512 + len(row.get("data", b"")) + len(row.get("target_uri", ""))
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _READ_CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_CHUNK_SCHEMA)


def _read_file(archive: str, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    fs, path = FileSystem.from_uri(archive)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        try:
            yield from read_chunks(
                gzip.open(raw) if raw.peek().startswith(_GZIP_MAGIC) else raw,
                chunk_bytes,
            )
        except gzip.BadGzipFile as error:
            yield {"is_last": True, "error": str(error)}
