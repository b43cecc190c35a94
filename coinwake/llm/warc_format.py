"""Read and write WARC 1.1 records as streams of size-limited chunks, without buffering entire payloads."""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_DIGEST_PREFIX = "sha256:"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Larger headers are treated as corrupt, so a file with no line breaks is never loaded fully into memory.
_MAX_HEADER_BYTES = 64 << 20


def write_record(
    stream: BinaryIO,
    record: dict[str, Any],
    chunks: Iterable[bytes],
    date: str,
    level: int,
) -> None:
    """Write a response or revisit record as a separate gzip member to allow random access by offset."""
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["payload_bytes"],
        },
    )
    is_revisit = record["record_type"] == "revisit"
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{_escape_uri(record['record_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(record["target_uri"] or "about:blank"),
        "WARC-Payload-Digest": _DIGEST_PREFIX + record["payload_digest"],
        **(
            {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": f"<{_escape_uri(record['refers_to'])}>",
            }
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    stream.write(
        compressor.compress(_format_headers("WARC/1.1", headers) + http_headers)
    )
    remaining_bytes = headers["Content-Length"] - len(http_headers)
    for chunk in chunks:
        stream.write(compressor.compress(chunk))
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise ValueError(
            f"the chunks of {record['record_id']} do not add up to its length"
        )
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield chunk table rows from an uncompressed stream. On corrupt input, yield an ``error`` row and stop."""
    record = {}
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.isspace():
                continue
            record = {}
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not begin with a WARC version")
            headers, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
            record = _describe(headers)
            for chunk in _read_block(stream, headers, chunk_bytes):
                yield record | chunk
    except (ValueError, EOFError, zlib.error) as error:
        yield record | {"is_last": True, "error": str(error)}


def _escape_uri(uri: str) -> str:
    """Percent-encode characters that would break a header line."""
    return re.sub(r"[\x00-\x20<>\x7f]+", lambda match: quote(match[0]), uri)


def _format_headers(start_line: str, headers: dict[str, Any]) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse ``name: value`` lines until a blank line or ``max_bytes``. Return the headers and the byte count."""
    headers, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers, bytes_read


def _parse_declared_digest(headers: dict[str, str]) -> str | None:
    match = re.fullmatch(
        f"{_DIGEST_PREFIX}([0-9a-f]{{64}})",
        headers.get("warc-payload-digest", "").lower(),
    )
    return match and match[1]


def _describe(headers: dict[str, str]) -> dict[str, Any]:
    column_to_header = {
        "record_id": "warc-record-id",
        "target_uri": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    uris = {
        column: headers[name].strip("<> ")
        for column, name in column_to_header.items()
        if name in headers
    }
    return uris | {
        "record_type": headers.get("warc-type"),
        "payload_digest": _parse_declared_digest(headers),
    }


def _read_block(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[dict[str, Any]]:
    """Yield a record's payload as one or more chunks, each with the running digest through that chunk."""
    if (
        not headers.get("content-length", "").isdecimal()
        or len(headers["content-length"]) > 18
    ):
        raise ValueError("a record has no valid length")
    remaining_bytes = int(headers["content-length"])
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, bytes_read = _read_header_fields(
            stream, min(remaining_bytes, _MAX_HEADER_BYTES)
        )
        remaining_bytes -= bytes_read
    is_revisit = headers.get("warc-type") == "revisit"
    http_length = http_headers.get("content-length", "")
    size = (
        remaining_bytes
        if not is_revisit
        else int(http_length) if re.fullmatch("[0-9]{1,18}", http_length) else None
    )

    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(remaining_bytes, 1), chunk_bytes)):
        expected_bytes = min(chunk_bytes, remaining_bytes - start)
        data = stream.read(expected_bytes)
        is_last = start + expected_bytes == remaining_bytes
        if (
            len(data) < expected_bytes
            or is_last
            and stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise ValueError("a record does not end where its length says")
        digest.update(data)
        is_corrupt = (
            is_last
            and not is_revisit
            and _parse_declared_digest(headers) not in (None, digest.hexdigest())
        )
        yield {
            "payload_bytes": size,
            "chunk_no": chunk_no,
            "data": data,
            "running_digest": digest.hexdigest(),
            "is_last": is_last,
            "error": "the payload does not match its digest" if is_corrupt else None,
        }
