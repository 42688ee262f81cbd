"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists. File system errors propagate to the caller."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree, or 0 if it is missing."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def touch(self) -> None:
        """Create an empty file, raising an error if the path already exists."""
        self._files.create(self._path, False).close()


class OwnedFolder(Location):
    """A directory created by this process, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        self.path = path

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._files.deleteOnExit(self._path)
