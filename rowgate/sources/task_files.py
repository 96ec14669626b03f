"""Direct file I/O from tasks, for files that Spark would skip or misread."""

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowgate.sources.folders import Location

_BATCH_BYTES = 4 * 1024 * 1024


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder, which must be absent or empty, and return its fully qualified path."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create_folder()
    return folder.qualified()


def list_folder(path: str, recursive: bool = False) -> list[tuple[str, bool]]:
    """Return ``(relative_path, is_file)`` for each entry in a folder, including hidden ones."""
    fs, fs_path = _resolve_filesystem(path)
    entries = fs.get_file_info(FileSelector(fs_path, recursive=recursive))
    return sorted(
        (posixpath.relpath(entry.path, fs_path), entry.is_file) for entry in entries
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``path`` must be an absolute Spark-style path."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent folders as needed."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(posixpath.dirname(fs_path))
    return fs.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by moving a completed temporary file into place.

    A failed attempt leaves at most a hidden temporary file, and a retried task overwrites its own
    output.
    """
    fs, fs_path = _resolve_filesystem(path)
    temp_name = f".draft-{uuid4().hex}"
    with create_file(posixpath.join(posixpath.dirname(path), temp_name)) as stream:
        yield stream
    fs.move(posixpath.join(posixpath.dirname(fs_path), temp_name), fs_path)


def expand_rows(
    df: DataFrame, expand: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map each row through ``expand(**row)``, emitting Arrow batches of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for result in expand(**row):
                    buffer.append(result)
                    buffer_size += sum(
                        len(v) for v in result.values() if isinstance(v, (str, bytes))
                    )
                    if buffer_size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(expand_batches, spark_schema)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, authority, fs_path = re.fullmatch(
        r"(?:([\w+.-]+):(//[^/]*)?)?(/.*)", path
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return FileSystem.from_uri(f"{scheme}:{authority or '//'}{quote(fs_path)}")
