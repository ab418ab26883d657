"""File operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file under a folder once, oldest first.

    `maxFileAge` is raised because Spark by default ignores files a week older than the newest, as redeliveries often are.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="1000000d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


class Folder:
    """A Hadoop FileSystem wrapper for one folder. File names are relative to that folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(self._hadoop_path(self.path))

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri_path(self) -> str:
        """The folder's absolute path, URI-encoded as it appears in Spark's input file paths."""
        return self._root.toUri().getRawPath()

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local disk or mounted network share (the `file` scheme)."""
        return self._root.toUri().getScheme() == "file"

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the folder does not exist."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def move(self, name: str, target: str) -> None:
        """Rename a file or folder to the full path `target`, which must be on the same file system and not exist."""
        destination = self._hadoop_path(target)
        if not self._files.exists(destination.getParent()):
            self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._hadoop_path(self / name), destination
        ):
            raise OSError(f"cannot move {self / name} to {target}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f".{uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self / temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.contains(name):
            return None
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()


class TemporaryFolder:
    """A uniquely named folder owned by the current run. The library never deletes any other folders."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}_{uuid4().hex}"
        self.path = parent / self.name
        self._parent = parent

    def remove(self) -> None:
        self._parent._files.delete(self._parent._hadoop_path(self.path), True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
