"""Basic file operations on any Hadoop-compatible file system available to the Spark session."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder identified by a Spark path: ``s3a://...``, ``hdfs://...`` or local."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/_{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. Never overwrites an existing target."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def delete(self) -> None:
        """Recursively delete this path. Use only on paths the caller named and created in this run."""
        self._files.delete(self._path, True)


def file_bytes(df: DataFrame, up_to: int) -> int | None:
    """Return the total size of a DataFrame's input files, or None as soon as it exceeds ``up_to``."""
    total_bytes = 0
    for file in df.inputFiles():
        total_bytes += Location(df.sparkSession, unquote(file)).size()
        if total_bytes > up_to:
            return None
    return total_bytes
