"""Helpers for small metadata files and folder listings on any file system Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession

from swathmart.functions.times import utc_now


def new_run_path(parent: str) -> str:
    """Return a unique output path for a run under `parent`. Paths sort chronologically."""
    return f"{parent}/run-{utc_now():%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


class Files:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI that resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or `[]` if the folder doesn't exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a UTF-8 file, failing if the path already exists."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a binary file, failing if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.pending-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except FileExistsError:
            self.remove(temp_path)
            raise

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            error_type = FileExistsError if self.exists(destination) else OSError
            raise error_type(f"could not move {source} to {destination}")

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they don't exist."""
        self._fs.mkdirs(self._path(folder))

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Callers must pass only paths they created."""
        self._fs.delete(self._path(path), True)
        self._fs.cancelDeleteOnExit(self._path(path))

    def remove_at_exit(self, path: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path(path))
