"""Directory operations for any filesystem that Spark can write to.

These handle only file metadata and small marker files, never table data.
"""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._hadoop.Path(str(path))
        self._system = self._root.getFileSystem(self._settings)

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including the scheme, in the form Spark accepts."""
        return self._system.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size_of(self, name: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the file does not exist."""
        return (
            self._system.getFileStatus(self._entry(name)).getLen()
            if self.exists(name)
            else None
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"_{uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. Both names may include subdirectories."""
        target = self._entry(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target):
            raise FileExistsError(target.toString())
        self._move(self._entry(name), target)

    def replace(self, name: str, source: str) -> None:
        """Move the file at ``source`` to ``name`` in this directory, overwriting if it exists."""
        target = self._entry(name)
        source = self._hadoop.Path(source)
        if self._system.exists(target):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._settings
            )
            context.rename(source, target, options)
        else:
            self._move(source, target)

    def create(self, name: str = ".") -> None:
        """Create the directory, or the named subdirectory, if it does not exist."""
        self._system.mkdirs(self._entry(name))

    def _move(self, source: JavaObject, target: JavaObject) -> None:
        if not self._system.rename(source, target):
            raise OSError(f"Could not rename {source} to {target}")

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop.Path(self._root, name)


class TemporaryFolder(Folder):
    """A temporary directory with a unique, random name under ``parent``.

    It is deleted when the ``with`` block exits, or otherwise on application shutdown. No other
    directory is ever deleted.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        self._system.deleteOnExit(self._root)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)
