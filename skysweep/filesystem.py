"""Basic file operations for any Hadoop-compatible storage that Spark can read."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so Python tasks and Spark resolve the same path."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a text file atomically. The target must not already exist."""
        temp_path = f"{path}.draft"
        stream = self._files.create(self._path(temp_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)
