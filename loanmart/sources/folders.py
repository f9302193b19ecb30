"""A minimal Hadoop FileSystem wrapper for commits, usable on any storage Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. Supports listing, creating and renaming, but not deleting."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._handle)

    def make(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._files.mkdirs(self._handle)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        return sorted(path.getName() for path in self._matches(pattern))

    def names_holding(self, pattern: str, marker: str) -> list[str]:
        """Return the sorted names of subdirectories that match `pattern` and contain `marker`."""
        return sorted(
            path.getParent().getName() for path in self._matches(f"{pattern}/{marker}")
        )

    def empty_files(self) -> list[tuple[str, int]]:
        """Recursively list non-hidden zero-byte files as (path, modification time in ms)."""
        results, root = [], self.qualified_path
        statuses = self._files.listFiles(self._handle, True)
        while statuses.hasNext():
            if (status := statuses.next()).getLen() == 0:
                path = status.getPath().toString()
                if not any(
                    hidden in path.removeprefix(root) for hidden in ("/_", "/.")
                ):
                    results.append((path, status.getModificationTime()))
        return results

    def rename_to(self, target: Folder) -> None:
        """Atomically rename this directory. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop moved this directory inside it.
        if (target / self._handle.getName()).exists():
            raise FileExistsError(target.path)

    def write_note(self, name: str, text: str = "") -> None:
        """Create a small text file in this directory. Fails if the file already exists."""
        stream = self._files.create((self / name)._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it doesn't exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._files.open(file._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _matches(self, pattern: str) -> list:
        statuses = self._files.globStatus((self / pattern)._handle) or ()
        return [status.getPath() for status in statuses]
