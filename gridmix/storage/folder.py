"""Read and write small text files on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_of = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_of(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._root)

    def has(self, name: str) -> bool:
        """Return whether an entry exists, without listing the folder."""
        return self._files.exists(self._path_of(self._root, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._path_of(self._root, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def create_empty(self) -> None:
        """Create the folder, raising ``FileExistsError`` if it exists and is not empty."""
        if self.names("*"):
            raise FileExistsError(f"{self.uri} is not empty")
        self._files.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        """Return the contents of a file as text."""
        stream = self._files.open(self._path_of(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_path = self._path_of(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_of(self._root, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"cannot publish {name} in {self.uri}")
