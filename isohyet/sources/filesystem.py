"""File utilities built on the Hadoop FileSystem API, so they support any URI Spark can read."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
MAX_BYTES_PER_TRIGGER = 256 * 2**30


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark's readers and writers resolve it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder URI, skipping empty ones."""
    return "/".join([folder.rstrip("/"), *filter(None, segments)])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of a folder recursively; 0 if the path does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(("_", "."))


def find_first_file(spark: SparkSession, folder: str) -> str | None:
    """Search a folder recursively, stopping at the first data file. Return its URI, or None if there is none."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)

    def search(parent) -> str | None:
        for status in file_system.listStatus(parent):
            path = status.getPath()
            if not is_hidden(path.getName()):
                if file_uri := (
                    search(path) if status.isDirectory() else path.toUri().toString()
                ):
                    return file_uri
        return None

    return search(hadoop_path) if file_system.exists(hadoop_path) else None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. ``new_path`` must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def glob_in(folder: str, pattern: str) -> str:
    """Build a glob for a folder's entries, escaping any wildcard characters in the folder path."""
    return join(re.sub(r"([*?\[\]{}\\])", r"\\\1", folder), pattern)


def list_entry_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names that match a glob pattern, or an empty list if the folder does not exist."""
    return sorted(
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    )


def has_entries(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in a folder matches a glob pattern."""
    return len(_glob_status(spark, folder, pattern)) > 0


def stream_reader(
    spark: SparkSession, max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER
) -> DataStreamReader:
    """Return a streaming reader that processes each file once, regardless of its age on arrival."""
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_bytes_per_trigger
    )


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = resolve_hadoop_path(spark, glob_in(folder, pattern))
    return file_system.globStatus(hadoop_path) or []
