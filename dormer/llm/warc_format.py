"""Streaming reader and writer for WARC 1.1 files (ISO 28500), one payload chunk at a time."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_RECORD = b"\r\n\r\n"

# Headers are fully buffered, so cap their size to keep unterminated ones from exhausting memory.
_MAX_HEADER_BYTES = 16 << 20


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def percent_encode_url(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def write_record(
    file: BinaryIO,
    headers: Mapping[str, object],
    block_bytes: int,
    block: Iterable[bytes],
) -> int:
    """Append a record as its own gzip member and return its size. Null headers are omitted."""
    fields = {**headers, "Content-Length": block_bytes}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return write_member(file, chain([f"WARC/1.1\r\n{lines}\r\n".encode()], block))


def write_member(file: BinaryIO, chunks: Iterable[bytes]) -> int:
    """Append a record's bytes and terminator as one gzip member and return the compressed size."""
    compressor = zlib.compressobj(wbits=31)
    size = sum(file.write(compressor.compress(chunk)) for chunk in chunks)
    return size + file.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield payload chunks from a decompressed archive. See `warc.read_warc` for the fields."""
    for record_no in count():
        while (version := file.readline(64)) in (b"\r\n", b"\n"):
            pass
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"record {record_no} does not begin with a WARC version")
        headers, head = _read_headers(file, _MAX_HEADER_BYTES)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"record {record_no} does not state its length")

        remaining = int(headers["content-length"])
        http_headers = None
        if headers.get("content-type", "").startswith("application/http"):
            http_headers, http_head = _read_headers(file, remaining)
            head = head + http_head
            remaining = remaining - len(http_head)
        record = {
            "record_no": record_no,
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
        }
        for chunk in _read_payload_chunks(file, remaining, chunk_bytes):
            if chunk["chunk_no"] == 0:
                chunk["head"] = version + head
            if chunk["is_last"]:
                chunk |= {"headers": headers, "http_headers": http_headers}
                chunk["digest_matches"] = _digest_matches(
                    headers, chunk["running_digest"]
                )
            yield record | chunk


def _read_headers(file: BinaryIO, max_bytes: int) -> tuple[dict[str, str], bytes]:
    """Parse headers up to a blank line or `max_bytes`, and return them with the raw bytes read.

    Names are lowercased and the values of repeated headers are joined. An HTTP status or request
    line is stored under the empty key.
    """
    headers: dict[str, str] = {}
    name, buffer = "", bytearray()
    while line := file.readline(min(max_bytes, _MAX_HEADER_BYTES) - len(buffer)):
        buffer += line
        if len(buffer) >= _MAX_HEADER_BYTES:
            raise ValueError("a record's headers do not end")
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        field, colon, value = text.partition(":")
        if colon and field.split() == [field]:
            name, sep = field.lower(), ", "
        else:
            value, sep = text, " "
        headers[name] = (
            headers[name] + sep + value.strip() if name in headers else value.strip()
        )
    return headers, bytes(buffer)


def _read_payload_chunks(file: BinaryIO, size: int, chunk_bytes: int) -> Iterator[dict]:
    digest = hashlib.sha1()
    for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(offset + chunk_bytes, size)
        data = file.read(end - offset)
        if len(data) < end - offset:
            raise ValueError("the last record is cut off")
        digest.update(data)
        yield {
            "chunk_no": chunk_no,
            "is_last": end == size,
            "data": data,
            "running_bytes": end,
            "running_digest": encode_base32(digest.digest()),
        }


def _digest_matches(headers: Mapping[str, str], digest: str) -> bool | None:
    algorithm, _, declared = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm != "SHA1" or headers.get("warc-type") == "revisit":
        return None
    return declared in (digest, base64.b32decode(digest).hex().upper())
