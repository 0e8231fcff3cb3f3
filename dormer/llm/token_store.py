"""On-disk token ID store with per-document compression and a shared zstandard dictionary.

Short documents compress poorly on their own, while block compression requires decompressing a
whole block to read one document. With a dictionary trained on serialised ID arrays, each document
is a small frame that can be read with a single seek. A store is a directory containing:

    dictionary.zstd        the shared dictionary
    shard-*.tokens         consecutive documents, sorted by ascending doc_id
    manifest/              Parquet, one row per shard; written last as the commit marker

Shard layout (little-endian):

    header    magic, bytes per token ID (2 or 4), SHA-256 of the dictionary
    frames    one zstandard frame per document
    index     per document: doc_id, non-null flag, offset, size, token count, CRC-32 of token IDs
    footer    index offset, document count, magic
"""

import hashlib
import os
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dormer.llm.buffers import get_list_offsets
from dormer.llm.byte_bpe import ByteBpe
from dormer.llm.sampling import sample_by_hash
from dormer.llm.storage import create, new_folder, open_seekable
from dormer.llm.tasks import generate_rows, iter_slices, sanitize_text_column
from dormer.operators.sizing import get_shuffle_partitions
from dormer.sources.files import qualify_path

_DICTIONARY_FILE = "dictionary.zstd"
_MAGIC = b"DRMTOK01"
_HEADER_FORMAT = "<8sB32s"
_FOOTER_FORMAT = "<QQ8s"
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
        ("crc32", "<u4"),
    ]
)

# Longer documents gain little from a dictionary, so they are excluded from its training sample.
_MAX_SAMPLE_BYTES = 8192

_SHARD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
        "dictionary_sha256": pa.string(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids_crc32": pa.int64(),
        "stored_bytes": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
    }
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: ByteBpe,
    *,
    end_id: int,
    sample_documents: int = 1000,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
    shard_documents: int = 250_000,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, write a new store and return its manifest.

    The dictionary is trained on the short documents in a sample of at most `sample_documents`, and
    is empty if there are too few. A null or empty text is stored as just `end_id`. Rows are sorted
    by doc_id (nulls last) with ties broken by text hash, and duplicates are preserved. Empty input
    produces a store with no shards. Columns other than doc_id and text are ignored.
    """
    folder = new_folder(docs.sparkSession, path)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    id_width = 2 if max(tokenizer.largest_id, end_id) < 1 << 16 else 4

    sample_df = sample_by_hash(docs, sample_documents).select(
        sanitize_text_column("text").alias("text")
    )
    short_texts = sample_df.filter(
        F.octet_length("text") <= _MAX_SAMPLE_BYTES
    ).toArrow()["text"]
    token_arrays = _encode_texts(short_texts.combine_chunks().sort(), tokenizer, end_id)
    serialised = [ids.astype(f"<u{id_width}").tobytes() for ids in token_arrays]
    dictionary = _train_dictionary(serialised, dictionary_bytes, level)
    with create(folder, _DICTIONARY_FILE) as file:
        file.write(dictionary)

    # Sort before encoding, because range partitioning evaluates its input twice.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    writer = _ShardWriter(
        folder, tokenizer, end_id, id_width, dictionary, level, shard_documents
    )
    shards_df = generate_rows(
        sorted_df.withColumn("text", sanitize_text_column("text")),
        writer,
        _SHARD_SCHEMA,
    )

    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    token_offset = F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    shards_df.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a store as rows of doc_id, start, n_tokens, ids_crc32, stored_bytes and token_ids.

    `start` is the document's global token offset, and `ids_crc32` is computed over the decompressed
    IDs as 32-bit integers. If `doc_ids` is given, only the matching shards and frames are read. The
    job fails if a shard is corrupt or was written with a different dictionary.
    """
    folder = qualify_path(spark, path)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    n_partitions = min(max(manifest_df.count(), 1), get_shuffle_partitions(manifest_df))
    requested_ids = None if doc_ids is None else np.array(doc_ids, np.int64)
    read_partition = partial(_read_shards, folder=folder, wanted=requested_ids)
    return generate_rows(
        manifest_df.repartition(n_partitions),
        read_partition,
        _DOCUMENT_SCHEMA,
        payload="token_ids",
    )


@dataclass(frozen=True)
class _ShardWriter:
    """Encodes, compresses and writes a sorted partition, yielding one manifest row per shard."""

    folder: str
    tokenizer: ByteBpe
    end_id: int
    width: int
    dictionary: bytes
    level: int
    shard_documents: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        documents = self._encoded(batches)
        for shard_index, first_doc in enumerate(documents):
            filename = (
                f"shard-{TaskContext.get().partitionId():08d}-{shard_index:05d}.tokens"
            )
            remaining_docs = islice(documents, self.shard_documents - 1)
            with create(self.folder, filename) as file:
                summary = self._write(file, chain([first_doc], remaining_docs))
            yield {"file": filename, **summary}

    def _encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_arrays = _encode_texts(
                    batch["text"][row_slice], self.tokenizer, self.end_id
                )
                yield from zip(batch["doc_id"][row_slice].to_pylist(), token_arrays)

    def _write(
        self, file: pa.NativeFile, documents: Iterable[tuple[int, np.ndarray]]
    ) -> dict:
        compression_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            self.level, compression_dict, write_dict_id=False
        )
        digest = hashlib.sha256(self.dictionary)
        offset = file.write(
            struct.pack(_HEADER_FORMAT, _MAGIC, self.width, digest.digest())
        )
        entries = []
        for doc_id, ids in documents:
            size = file.write(compressor.compress(ids.astype(f"<u{self.width}")))
            id_fields = doc_id or 0, doc_id is not None
            entries.append((*id_fields, offset, size, len(ids), _compute_checksum(ids)))
            offset += size

        index = np.array(entries, _INDEX_ENTRY_DTYPE)
        trailer = index.tobytes() + struct.pack(
            _FOOTER_FORMAT, offset, len(index), _MAGIC
        )
        doc_ids = index["doc_id"][index["has_id"]].tolist()
        return {
            "first_doc_id": min(doc_ids, default=None),
            "last_doc_id": max(doc_ids, default=None),
            "n_documents": len(index),
            "n_tokens": int(index["n_tokens"].sum()),
            "n_bytes": offset + file.write(trailer),
            "dictionary_sha256": digest.hexdigest(),
        }


def _encode_texts(
    texts: pa.Array, tokenizer: ByteBpe, end_id: int
) -> Iterator[np.ndarray]:
    encoded = tokenizer.encode(texts)
    offsets = get_list_offsets(encoded)
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
    return (
        ids[start:stop] for start, stop in pairwise(offsets + np.arange(len(offsets)))
    )


def _compute_checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    # A dictionary only saves space if its training data is many times larger than it is.
    size = min(size, sum(map(len, samples)) // 10)
    if size < 1024 or len(samples) < 10:
        return b""
    options = {"k": 64, "d": 6, "level": level, "split_point": 1.0}
    return zstandard.train_dictionary(size, samples, **options).as_bytes()


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[dict]:
    with open_seekable(f"{folder}/{_DICTIONARY_FILE}") as file:
        dictionary = file.read()
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        min_id = shard["first_doc_id"]
        max_id = shard["last_doc_id"]
        if wanted is None or (
            min_id is not None and np.any((min_id <= wanted) & (wanted <= max_id))
        ):
            with open_seekable(f"{folder}/{shard['file']}") as file:
                yield from _read_shard(file, shard, dictionary, wanted)


def _read_shard(
    file: BinaryIO, shard: dict, dictionary: bytes, wanted: np.ndarray | None
) -> Iterator[dict]:
    header_magic, id_width, digest = struct.unpack(
        _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
    )
    file.seek(-struct.calcsize(_FOOTER_FORMAT), os.SEEK_END)
    index_offset, n_documents, footer_magic = struct.unpack(
        _FOOTER_FORMAT, file.read(struct.calcsize(_FOOTER_FORMAT))
    )
    if header_magic != _MAGIC or footer_magic != _MAGIC:
        raise ValueError(f"{shard['file']} is not a complete shard")
    if digest != hashlib.sha256(dictionary).digest():
        raise ValueError(f"{shard['file']} was written with another dictionary")

    file.seek(index_offset)
    index = np.frombuffer(
        file.read(n_documents * _INDEX_ENTRY_DTYPE.itemsize), _INDEX_ENTRY_DTYPE
    )
    token_offsets = (
        shard["start"]
        + np.cumsum(index["n_tokens"], dtype=np.int64)
        - index["n_tokens"]
    )
    selection = (
        slice(None)
        if wanted is None
        else index["has_id"] & np.isin(index["doc_id"], wanted)
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for entry, token_offset in zip(
        index[selection].tolist(), token_offsets[selection].tolist()
    ):
        doc_id, has_id, offset, size, _, expected_crc32 = entry
        file.seek(offset)
        ids = np.frombuffer(decompressor.decompress(file.read(size)), f"<u{id_width}")
        if (crc32 := _compute_checksum(ids)) != expected_crc32:
            raise ValueError(f"{shard['file']} is damaged at byte {offset}")
        yield {
            "doc_id": doc_id if has_id else None,
            "start": token_offset,
            "n_tokens": len(ids),
            "ids_crc32": crc32,
            "stored_bytes": size,
            "token_ids": ids.astype(np.int32),
        }
