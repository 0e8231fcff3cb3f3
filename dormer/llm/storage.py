"""Direct file I/O from Spark tasks, on any file system that PyArrow supports."""

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from dormer.sources.files import qualify_path, hadoop_path

_BUFFER_BYTES = 256 << 10


def new_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI for tasks. Fail if the path exists."""
    file_system, location = hadoop_path(spark, path)
    if file_system.exists(location):
        raise FileExistsError(f"{path} already exists")
    file_system.mkdirs(location)
    return qualify_path(spark, path)


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by renaming a temporary file on success.

    A failed task leaves only a hidden temporary file, and a retried task overwrites the same
    target. Readers never see duplicate rows in either case.
    """
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def open_stream(address: str) -> BinaryIO:
    """Open a file for sequential reading, decompressing it if its name ends in `.gz`."""
    file_system, path = _resolve_filesystem(address)
    return io.BufferedReader(file_system.open_input_stream(path), _BUFFER_BYTES)


def open_seekable(address: str) -> BinaryIO:
    """Open a file for random access, without decompression."""
    file_system, path = _resolve_filesystem(address)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def open_members(address: str) -> Iterator[Callable[[int, int], BinaryIO]]:
    """Open a gzip file once and yield a function that decompresses a member by offset and size."""
    file_system, path = _resolve_filesystem(address)
    with file_system.open_input_file(path) as file:

        def open_member(offset: int, size: int) -> BinaryIO:
            decompressed = pa.CompressedInputStream(
                file.get_stream(offset, size), "gzip"
            )
            return io.BufferedReader(decompressed, _BUFFER_BYTES)

        yield open_member


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow, which expects percent-encoding and `s3` instead of `s3a`."""
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
