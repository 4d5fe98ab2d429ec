"""Folder listing and metadata file I/O on any file system configured in Spark."""

from __future__ import annotations

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._class("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def has(self, name: str = "") -> bool:
        """Return whether the entry exists, or whether the folder does if no name is given."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the non-hidden entries of the folder or one of its subfolders."""
        # Join the paths in the JVM to avoid three Py4J calls per entry.
        statuses = self._fs.listStatus(self._child(subfolder))
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._class("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (line.rpartition("/")[2] for line in listing.splitlines())
        return [name for name in names if not name.startswith(".")]

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._fs.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically write a small text file unless it exists. Return whether it was written."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_text(temp_name, text)
        file_context_cls = self._class("org.apache.hadoop.fs.FileContext")
        rename_option_cls = self._class("org.apache.hadoop.fs.Options$Rename")
        no_overwrite = self._gateway.new_array(rename_option_cls, 0)
        try:
            file_context = file_context_cls.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(
                self._qualified(temp_name), self._qualified(name), no_overwrite
            )
        except Py4JJavaError as error:
            self.remove(temp_name)
            if (
                error.java_exception.getClass().getSimpleName()
                == "FileAlreadyExistsException"
            ):
                return False
            raise
        return True

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Only use this on entries the caller created in this run."""
        if not name:
            raise ValueError("the folder itself is never removed")
        self._fs.delete(self._child(name), True)

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _qualified(self, name: str):
        return self._fs.makeQualified(self._child(name))

    def _child(self, name: str):
        return self._path.suffix(f"/{name}") if name else self._path


def companion_path(path: str, suffix: str) -> str:
    """Return a companion table's path, e.g. ``/data/store_quarantine`` for ``/data/store``."""
    return f"{path.rstrip('/')}_{suffix}"
