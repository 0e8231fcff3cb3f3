"""Read and write WARC archives as chunk DataFrames, so no record has to fit in memory.

Payloads move between Spark and the files as (record_id, chunk_no, data) rows. The reader computes
a running SHA-1 across chunks, and the writer verifies its output stream the same way.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dormer.llm.storage import create, new_folder, open_members, open_stream
from dormer.llm.tasks import generate_rows, iter_slices
from dormer.llm.warc_format import (
    REVISIT_PROFILE,
    encode_base32,
    percent_encode_url,
    read_chunks,
    write_member,
    write_record,
)
from dormer.operators.lookup import lookup
from dormer.operators.sizing import get_shuffle_partitions
from dormer.sources.files import qualify_path
from dormer.sources.scratch import materialize

# Streams one record's chunk rows to a file and returns the record's index entry.
type _RecordWriter = Callable[[pa.NativeFile, Iterator[dict]], dict]

CHUNK_BYTES = 64 << 10
FILE_BYTES = 1 << 30

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "head": pa.binary(),
        "data": pa.binary(),
        "running_bytes": pa.int64(),
        "running_digest": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "digest_matches": pa.bool_(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "file": pa.string(),
        "record_no": pa.int64(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARCINFO_PAYLOAD = b"software: dormer\r\nformat: WARC File Format 1.1\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write pages (page_id, url, html) to a new folder as `.warc.gz` files of about `file_bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    page_id (nulls last, ties broken by record ID) is written as a response and the rest as revisits
    of it. A null html becomes an empty payload and a null url becomes about:blank. The record ID is
    derived from all three columns, so duplicate rows produce one record. Other columns are ignored.

    Returns an index of each record's file, number, offset and size. The index is written last, to
    `<path>/index`, and serves as the completion marker. Empty input produces no archives and an
    empty index.
    """
    folder = new_folder(pages.sparkSession, path)
    records = _build_records(pages)
    revisits = _find_revisits(
        records.filter(F.col("payload_bytes") >= min_revisit_bytes)
    )

    # Payloads are shuffled only once, by record ID, so heavily duplicated content causes no skew.
    row_number = F.row_number().over(Window.partitionBy("record_id").orderBy("page_id"))
    deduplicated = (
        records.withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy", "content")
    )
    joined = deduplicated.join(revisits.hint("merge"), "record_id", "left")
    chunks = _split_into_chunks(joined.sortWithinPartitions("record_id"), chunk_bytes)
    write = partial(_write_capture, date=_format_warc_date(captured_at))
    return _write_partitions(
        chunks, ["record_id"], write, folder, captured_at, file_bytes
    )


def write_chunks(
    chunks: DataFrame, path: str, written_at: datetime, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write `read_warc` rows to a new folder, to filter, merge or resize archives.

    Records are copied byte for byte and never fully loaded by Spark or Python, so they may exceed
    a task's memory. Rows may be in any order; duplicate rows and extra columns are ignored. A
    missing chunk or a running digest mismatch fails the job. Null `data` is treated as empty.

    Returns the index, as `write_warc` does. Empty input produces no archives and an empty index.
    """
    folder = new_folder(chunks.sparkSession, path)
    key_cols = ["archive", "record_no"]
    page_id = "try_cast(headers['warc-page-id'] AS bigint) AS page_id"
    content_cols = "head", "coalesce(data, X'') AS data", "running_digest"
    rows = chunks.selectExpr(
        *key_cols, "record_id", page_id, "chunk_no", "is_last", *content_cols
    )
    ordered = rows.repartition(*key_cols).sortWithinPartitions(*key_cols, "chunk_no")
    return _write_partitions(
        ordered, key_cols, _copy_record, folder, written_at, file_bytes
    )


def read_warc(
    spark: SparkSession, path: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the payloads of all `.warc` and `.warc.gz` files under a path in `chunk_bytes` chunks.

    Each row has archive, record_no, record_id, record_type, chunk_no and `data`, plus the
    `running_bytes` and `running_digest` (base32 SHA-1) of the payload so far. An empty payload
    produces one empty chunk. On the first chunk, `head` holds the bytes preceding the payload.
    The `is_last` row has the record's `headers` and `http_headers`, keyed by lowercase name, and
    `digest_matches` if there is a declared SHA-1 to verify.

    Each file is read by a single task. A corrupt file fails the job with an error naming the file.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = spark.read.load(path, "binaryFile", **options).select("path")
    return generate_rows(
        files, partial(_read_archives, chunk_bytes=chunk_bytes), _CHUNK_SCHEMA, "data"
    )


def read_records(
    entries: DataFrame, path: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the records for the given entries of a folder's index, in the `read_warc` schema.

    Only those records' byte ranges are read, and one file may be split across many tasks.
    Duplicate entries, entries with a null location field and extra columns are ignored. Empty
    input returns no rows.
    """
    locations = (
        entries.select("file", "offset", "size", "record_no").dropna().distinct()
    )
    # Set the partition count, or Spark would size tasks by the tiny entries, not by their records.
    partitioned = locations.repartitionByRange(
        get_shuffle_partitions(locations), "file", "offset"
    )
    ordered = partitioned.sortWithinPartitions("file", "offset")
    folder = qualify_path(entries.sparkSession, path)
    read_partition = partial(
        _read_indexed_records, folder=folder, chunk_bytes=chunk_bytes
    )
    return generate_rows(ordered, read_partition, _CHUNK_SCHEMA, "data")


def list_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to (a page_id),
    record_id, url and n_chunks. Size and digest are computed from the bytes actually read. A
    revisit takes them from the response it refers to, or has nulls if that is not in `chunks`.
    """
    last_chunks = chunks.filter("is_last AND record_type IN ('response', 'revisit')")
    captures = materialize(
        last_chunks.selectExpr(
            "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
            "running_bytes",
            "running_digest",
            "record_type",
            "record_id",
            "headers['warc-target-uri'] AS url",
            "chunk_no + 1 AS n_chunks",
            "IF(record_type = 'revisit', headers['warc-refers-to'], NULL) AS original_id",
        )
    )
    payload_info = F.struct("page_id", "running_bytes", "running_digest")
    is_response = F.col("record_type") == "response"
    responses = captures.filter(is_response).groupBy(
        F.col("record_id").alias("original_id")
    )
    originals = materialize(responses.agg(F.min(payload_info).alias("original")))
    resolved_info = F.when(is_response, payload_info).otherwise(F.col("original"))
    return lookup(captures, originals, ["original_id"]).select(
        "page_id",
        resolved_info["running_bytes"].alias("payload_bytes"),
        resolved_info["running_digest"].alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "record_id",
        "url",
        "n_chunks",
    )


def _build_records(pages: DataFrame) -> DataFrame:
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(binary(html), X'') AS payload",
    )
    # Identify payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    metadata_cols = {
        "content": F.sha2("payload", 256),
        "payload_bytes": F.length("payload"),
    }
    record_hash = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    record_id = F.regexp_replace(
        record_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
    return payloads.withColumns(metadata_cols).withColumn("record_id", record_id)


def _find_revisits(records: DataFrame) -> DataFrame:
    """Return the records that duplicate another's payload, with the original's ID and URL."""
    keys = materialize(records.select("record_id", "page_id", "url", "content"))
    original = F.min(
        F.struct(F.isnull("page_id").alias("nameless"), "page_id", "record_id", "url")
    )
    groups = keys.groupBy("content").agg(
        original.alias("original"), F.count("*").alias("pages")
    )
    duplicates = lookup(
        keys, materialize(groups.filter("pages > 1")), ["content"], "inner"
    )
    revisits = duplicates.filter("record_id != original.record_id")
    original_cols = "original.record_id AS original_id", "original.url AS original_url"
    return revisits.selectExpr("record_id", *original_cols).distinct()


def _split_into_chunks(records: DataFrame, size: int) -> DataFrame:
    """Explode each response payload into one row per chunk. A revisit gets one empty chunk."""
    starts = f"sequence(1, greatest(payload_bytes, 1), {size})"
    slices = f"transform({starts}, start -> substring(payload, start, {size}))"
    chunks = F.expr(f"IF(original_id IS NULL, {slices}, array(X''))")
    chunked = records.withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "chunks": chunks}
    )
    exploded = chunked.select("*", F.posexplode("chunks").alias("chunk_no", "data"))
    return exploded.drop("payload", "chunks")


def _write_partitions(
    chunks: DataFrame,
    record: Sequence[str],
    write: _RecordWriter,
    folder: str,
    timestamp: datetime,
    file_bytes: int,
) -> DataFrame:
    """Write chunks already sorted within partitions, grouped by the key columns in `record`."""
    options = {
        "folder": folder,
        "date": _format_warc_date(timestamp),
        "file_bytes": file_bytes,
    }
    write_partition = partial(_write_archives, record=record, write=write, **options)
    generate_rows(chunks, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return chunks.sparkSession.read.parquet(f"{folder}/index")


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    record: Sequence[str],
    write: _RecordWriter,
    folder: str,
    date: str,
    file_bytes: int,
) -> Iterator[dict]:
    slices = (batch[rows] for batch in batches for rows in iter_slices(batch["data"]))
    chunks = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    records = (
        record_chunks for _, record_chunks in groupby(chunks, itemgetter(*record))
    )
    for file_no, first_record in enumerate(records):
        filename = f"pages-{TaskContext.get().partitionId():08d}-{file_no:05d}.warc.gz"
        with create(folder, filename) as file:
            offset = _write_warcinfo(file, filename, f"{folder}/{filename}", date)
            for record_no, record_chunks in enumerate(
                chain([first_record], records), 1
            ):
                entry = write(file, record_chunks)
                yield {
                    **entry,
                    "file": filename,
                    "record_no": record_no,
                    "offset": offset,
                }
                offset += entry["size"]
                if offset >= file_bytes:
                    break


def _write_warcinfo(file: pa.NativeFile, filename: str, uri: str, date: str) -> int:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, uri).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return write_record(file, headers, len(_WARCINFO_PAYLOAD), [_WARCINFO_PAYLOAD])


def _write_capture(file: pa.NativeFile, chunks: Iterator[dict], date: str) -> dict:
    record = next(chunks)
    headers = {
        "WARC-Type": "revisit" if record["original_id"] else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode_url(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(record['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % record["payload_bytes"]
    if record["original_id"]:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record["original_id"],
            "WARC-Refers-To-Target-URI": percent_encode_url(record["original_url"]),
            "WARC-Refers-To-Date": date,
        }
        size = write_record(file, headers, len(http_header), [http_header])
    else:
        block = chain(
            [http_header], _verify_digest(chain([record], chunks), record["sha1"])
        )
        size = write_record(
            file, headers, len(http_header) + record["payload_bytes"], block
        )
    return {
        "record_id": record["record_id"],
        "page_id": record["page_id"],
        "size": size,
    }


def _verify_digest(chunks: Iterator[dict], expected_digest: bytes) -> Iterator[bytes]:
    digest = hashlib.sha1()
    for chunk in chunks:
        digest.update(chunk["data"])
        yield chunk["data"]
    if digest.digest() != expected_digest:
        raise ValueError("the chunks of a record do not add up to its payload")


def _copy_record(file: pa.NativeFile, chunks: Iterator[dict]) -> dict:
    entry = {}

    def iter_verified_bytes() -> Iterator[bytes]:
        digest = hashlib.sha1()
        for expected_no, (chunk_no, group) in enumerate(
            groupby(chunks, itemgetter("chunk_no"))
        ):
            chunk = next(group)
            digest.update(chunk["data"])
            in_sequence = chunk_no == expected_no and bool(chunk["head"]) == (
                chunk_no == 0
            )
            if (
                not in_sequence
                or encode_base32(digest.digest()) != chunk["running_digest"]
            ):
                raise ValueError(
                    f"chunk {expected_no} of {chunk['record_id']} is lost or altered"
                )
            yield (chunk["head"] or b"") + chunk["data"]
        if not chunk["is_last"]:
            raise ValueError(f"the last chunk of {chunk['record_id']} is lost")
        entry.update(record_id=chunk["record_id"], page_id=chunk["page_id"])

    size = write_member(file, iter_verified_bytes())
    return {**entry, "size": size}


def _read_archives(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[dict]:
    for archive in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_stream(archive) as file, _wrap_read_errors(archive):
            for chunk in read_chunks(file, chunk_bytes):
                yield {"archive": archive, **chunk}


def _read_indexed_records(
    batches: Iterator[pa.RecordBatch], folder: str, chunk_bytes: int
) -> Iterator[dict]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for filename, file_entries in groupby(entries, itemgetter("file")):
        archive = f"{folder}/{filename}"
        with open_members(archive) as open_member, _wrap_read_errors(archive):
            for entry in file_entries:
                for chunk in read_chunks(
                    open_member(entry["offset"], entry["size"]), chunk_bytes
                ):
                    yield {**chunk, "archive": archive, "record_no": entry["record_no"]}


@contextmanager
def _wrap_read_errors(archive: str) -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read {archive}: {error}") from error
