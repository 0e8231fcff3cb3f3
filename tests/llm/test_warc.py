"""Tests for chunked WARC reads and writes, using synthetic pages and corrupt files."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from dormer.llm.queries import archived_pages
from dormer.llm.storage import create
from dormer.llm.warc import (
    list_captures,
    read_records,
    read_warc,
    write_chunks,
    write_warc,
)
from dormer.llm.warc_format import read_chunks, write_record
from tests.llm.support import prose, stored, add_conflicting_columns
from tests.support import collect_sorted_rows, table, utc

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
CAPTURE_TIME = utc(2026, 1, 2)


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compute_reference_captures(pages, min_revisit_bytes=0):
    """Return the expected captures. `pages` must be distinct and in ascending ID order."""
    first_id_by_payload, captures = {}, []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        captures.append((page_id, len(payload), sha1(payload), *type_and_ref))
        first_id_by_payload.setdefault(payload, page_id)
    return captures


def test_edge_case_pages_round_trip(spark, any_size, tmp_path):
    long_html = prose("page", 5000)
    pages = [
        (1, "http://a.example/é x\r\nWARC-Type: forged", long_html),
        (2, None, None),
        (3, "", ""),
        (4, "http://b.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀"),
        (5, "http://c.example/", "x" * 2000),
        *(
            (page_id, f"http://copy.example/{page_id}", long_html)
            for page_id in range(6, 30)
        ),
        (None, "http://d.example/", "x" * 2000),
    ]
    pages_df = add_conflicting_columns(
        table(spark, PAGES_SCHEMA, [*pages, pages[0]]), "payload", "record_id", "copy"
    )
    folder = tmp_path / "with a space%20"
    index = write_warc(
        pages_df, str(folder), CAPTURE_TIME, chunk_bytes=1000, file_bytes=3000
    ).toArrow()
    chunks = read_warc(spark, str(folder), chunk_bytes=700)
    assert collect_sorted_rows(
        list_captures(chunks).select(CAPTURE_COLUMNS)
    ) == compute_reference_captures(pages)

    assert len(index) == len(pages) and len(index["file"].unique()) > 3
    (entry,) = (row for row in index.to_pylist() if row["page_id"] == 1)
    member = (folder / entry["file"]).read_bytes()[entry["offset"] :][: entry["size"]]
    header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\nWARC-Type: forged" not in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith(b"\r\n\r\n" + long_html.encode() + b"\r\n\r\n")

    record_chunks = chunks.filter(chunks["record_id"] == entry["record_id"])
    payload = b""
    for chunk in record_chunks.orderBy("chunk_no").collect():
        payload += chunk.data
        assert len(chunk.data) <= 700 and chunk.running_digest == sha1(payload)
    assert payload == long_html.encode() and chunk.digest_matches


def test_indexed_read_splits_file_across_partitions_and_reads_only_requested_records(
    spark, tmp_path
):
    pages = [(None, None, None), *((n, f"u{n}", prose(n % 10, 400)) for n in range(12))]
    folder = tmp_path / "with a space%20"
    index = write_warc(table(spark, PAGES_SCHEMA, pages), str(folder), CAPTURE_TIME)
    (warc_path,) = folder.glob("*.warc.gz")

    def collect_sorted_chunks(chunks):
        return chunks.orderBy("record_no", "chunk_no").collect()

    scanned = collect_sorted_chunks(
        read_warc(spark, str(folder), chunk_bytes=700).filter("record_no > 0")
    )
    dirty_index = index.union(index).union(index.withColumn("offset", F.lit(None)))
    fetched = read_records(
        add_conflicting_columns(dirty_index, "archive", "data"),
        str(folder),
        chunk_bytes=700,
    )
    assert collect_sorted_chunks(fetched) == scanned
    assert fetched.select(F.spark_partition_id()).distinct().count() > 1
    assert read_records(index.limit(0), str(folder)).isEmpty()

    first, *_, last = index.orderBy("offset").collect()
    warc_path.write_bytes(bytes(last.offset) + warc_path.read_bytes()[last.offset :])
    intact_chunks = read_records(
        index.filter(f"offset = {last.offset}"), str(folder), chunk_bytes=700
    )
    assert collect_sorted_chunks(intact_chunks) == [
        chunk for chunk in scanned if chunk.record_id == last.record_id
    ]
    with pytest.raises(PythonException, match="cannot read"):
        read_records(
            index.filter(index.record_no == first.record_no), str(folder)
        ).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "large"), (4, "u", "large")]
    write_warc(
        table(spark, PAGES_SCHEMA, pages),
        str(tmp_path / "a"),
        CAPTURE_TIME,
        min_revisit_bytes=5,
    )
    captures = list_captures(read_warc(spark, str(tmp_path / "a")))
    assert collect_sorted_rows(
        captures.select(CAPTURE_COLUMNS)
    ) == compute_reference_captures(pages, 5)


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert write_warc(
        table(spark, PAGES_SCHEMA, []), str(tmp_path / "a"), CAPTURE_TIME
    ).isEmpty()
    assert list_captures(read_warc(spark, str(tmp_path / "a"))).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path / "a"), CAPTURE_TIME)


def test_reads_uncompressed_third_party_files_and_skips_uncommitted_files(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nContent-Length: 2\r\n"
    (tmp_path / "other.warc").write_bytes(record + b"\r\nhi\r\n\r\n")
    with pytest.raises(RuntimeError), create(tmp_path.as_uri(), "lost.warc") as file:
        file.write(record)
        raise RuntimeError("the executor is lost")
    chunks = read_warc(spark, str(tmp_path)).selectExpr(
        "record_type", "headers.note", "data"
    )
    assert collect_sorted_rows(chunks) == [("resource", "two lines", b"hi")]


def write_third_party_archive(folder):
    """Write records with third-party formatting, two sharing an ID, and return their bytes."""
    http_header = b"HTTP/1.0 200 OK\nSet-Cookie: a\nSet-Cookie: \xe9\n\n"
    header_template = b"WARC/1.0\r\nwarc-type: %b\r\nWARC-Record-ID: <urn:%b>\r\nContent-Length: %d\r\n"
    blocks = [
        (b"request", b""),
        (b"response", http_header),
        (b"response", http_header + bytes(range(256)) * 40),
    ]
    records = [
        header_template % (record_type, record_type, len(block))
        + b"Content-Type: application/http\r\n\r\n%b" % block
        for record_type, block in blocks
    ]
    folder.mkdir()
    (folder / "other.warc").write_bytes(b"\r\n\r\n".join([*records, b""]))
    return [record + b"\r\n\r\n" for record in records]


def test_write_chunks_preserves_selected_records_byte_for_byte(spark, tmp_path):
    _, *responses = write_third_party_archive(tmp_path / "in")
    chunks = read_warc(spark, str(tmp_path / "in"), chunk_bytes=999)
    selected = add_conflicting_columns(
        chunks.filter("record_type = 'response'"), "page_id", "size"
    )
    index = write_chunks(
        selected.union(selected).orderBy("running_digest"),
        str(tmp_path / "out"),
        CAPTURE_TIME,
    )
    members = (
        (tmp_path / "out" / row.file).read_bytes()[row.offset :][: row.size]
        for row in index.collect()
    )
    assert sorted(map(gzip.decompress, members), key=len) == responses
    assert write_chunks(chunks.limit(0), str(tmp_path / "none"), CAPTURE_TIME).isEmpty()


@pytest.mark.parametrize(
    "harm",
    [
        lambda chunks: chunks.filter("chunk_no != 3"),
        lambda chunks: chunks.filter("NOT is_last"),
        lambda chunks: chunks.withColumn(
            "data", F.expr("IF(chunk_no = 3, NULL, data)")
        ),
        lambda chunks: chunks.withColumn("head", F.lit(None).cast("binary")),
    ],
    ids=["middle", "end", "data", "head"],
)
def test_write_chunks_rejects_incomplete_record(spark, tmp_path, harm):
    write_third_party_archive(tmp_path / "in")
    chunks = read_warc(spark, str(tmp_path / "in"), chunk_bytes=999).filter(
        "record_no = 2"
    )
    with pytest.raises(Exception, match="chunk .*is lost"):
        write_chunks(harm(chunks), str(tmp_path / "out"), CAPTURE_TIME)
    assert not list((tmp_path / "out").glob("*.warc.gz"))


def test_large_record_is_streamed_with_bounded_memory():
    buffer, chunk_data = io.BytesIO(), bytes(1 << 16)
    tracemalloc.start()
    write_record(
        buffer, {"WARC-Payload-Digest": "sha1:WRONG"}, 1 << 26, [chunk_data] * 1024
    )
    buffer.seek(0)
    (last,) = (
        chunk for chunk in read_chunks(gzip.open(buffer), 1 << 16) if chunk["is_last"]
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (last["chunk_no"], last["running_bytes"]) == (1023, 1 << 26)
    assert last["digest_matches"] is False
    assert peak < 1 << 21


@pytest.mark.parametrize(
    "damaged",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_corrupt_record_raises_value_error(damaged):
    with pytest.raises(ValueError, match="record"):
        list(read_chunks(io.BytesIO(damaged), 4))


def test_sample_page_captures_match_reference(spark, data_dir):
    pages = [tuple(row.values()) for row in stored(data_dir, "pages")]
    assert collect_sorted_rows(
        archived_pages(spark, data_dir).select(CAPTURE_COLUMNS)
    ) == compute_reference_captures(pages)
