"""Directory operations on any Spark-accessible file system. Never deletes or overwrites data."""

import re
import uuid
from collections.abc import Callable, Iterator
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


class Folder:
    """A directory path, which may not exist yet, on a file system with atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    @property
    def _absolute(self) -> JavaObject:
        return self._files.makeQualified(self._location)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        if not self.exists():
            return []
        apache = self.spark._jvm.org.apache
        statuses = self._files.listStatus(
            self._location, apache.hadoop.fs.GlobFilter(pattern)
        )
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch all paths as one string to avoid a slow Py4J round trip per entry.
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(
            f",{listing}".split(f",{self._absolute.toString().rstrip('/')}/")[1:]
        )

    def file_names(self) -> Iterator[str]:
        """Yield file names lazily, for directories too large to list in memory."""
        statuses = self._files.listStatusIterator(self._location)
        while statuses.hasNext():
            status = statuses.next()
            if status.isFile():
                yield status.getPath().getName()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI for this directory, with mount points resolved."""
        uri = self._files.resolvePath(self._location).toUri().toASCIIString()
        return re.sub(r"\As3[an]:", "s3:", uri)

    def is_open_to_arrow(self) -> bool:
        """Return whether PyArrow can access this directory. It may lack a driver or credentials."""
        try:
            fs, path = FileSystem.from_uri(self.arrow_uri())
            return fs.get_file_info(path).type == FileType.Directory
        except (ArrowException, OSError):
            return False

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def create_file(self, name: str, text: str = "") -> bool:
        """Write a small file unless it already exists. Return whether it was written."""
        file = self / name
        try:
            stream = self._files.create(file._location, False)
        except Py4JJavaError:
            if file.exists():
                return False
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return True

    def read_file(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._files.open(file._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Self) -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def fill(self, write_fn: Callable[[Self], None]) -> None:
        """Create and populate this directory atomically.

        ``write_fn`` writes to a hidden sibling staging directory, which is then renamed. If the
        process dies before the rename, that directory is ignored and a retry uses a new one.
        """
        if self.exists():
            raise FileExistsError(self.path)
        parent = self._absolute.getParent().toString()
        staging_dir = (
            type(self)(self.spark, parent) / f"_partial-{self.name}-{uuid.uuid4().hex}"
        )
        write_fn(staging_dir)
        staging_dir.move_to(self)
