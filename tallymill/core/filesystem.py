"""File operations missing from the DataFrame API, for any filesystem that Spark can read."""

from collections.abc import Collection, Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its filesystem scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of the first non-empty data file at ``path``.

    ``path`` may be a file, directory or glob. Returns empty bytes if there is no such file.
    """
    fs, pattern = _resolve_path(spark, path)

    def walk_files(statuses) -> Iterator:
        for status in statuses:
            if status.isFile():
                yield status
            else:
                children = fs.listStatus(status.getPath())
                yield from walk_files(
                    s for s in children if s.getPath().getName()[0] not in "._"
                )

    first_file = next(
        (s for s in walk_files(fs.globStatus(pattern) or []) if s.getLen()), None
    )
    if first_file is None:
        return b""
    stream = fs.open(first_file.getPath())
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


class ManagedDirectories:
    """Creates and tracks directories, and only ever deletes those it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: set[str] = set()

    def create(self, directory: str) -> None:
        """Create a directory, raising ``FileExistsError`` if the path already exists."""
        fs, hadoop_path = _resolve_path(self._spark, directory)
        if fs.exists(hadoop_path):
            raise FileExistsError(directory)
        fs.mkdirs(hadoop_path)
        self._folders.add(directory)

    def remove(self, keep: Collection[str] = ()) -> None:
        """Delete the directories created by this instance, except those in ``keep``."""
        for directory in self._folders.difference(keep):
            fs, hadoop_path = _resolve_path(self._spark, directory)
            fs.delete(hadoop_path, True)
            self._folders.remove(directory)
