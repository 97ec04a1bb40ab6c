"""Copy byte ranges of files in parallel on the executors.

Spark's readers return lines or whole files, and its writers terminate every line. Copying exact byte ranges requires
Arrow's file systems, which support local and mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from posixpath import dirname
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_BUFFER_BYTES, _PROBE_BYTES = 8 * 2**20, 2**16
# Readers strip a byte-order mark (BOM) at the start of a file, so never split right before one.
_LINE_END_PATTERN = re.compile(rb"\n(?!\xef\xbb\xbf)")


class ByteRange(NamedTuple):
    """A byte range of a ``source`` file. The lines that start within it make up the entire ``target`` file.

    Both paths are relative to their base folders. Lines are never split, so each target can be read line by line.
    """

    source: str
    start: int
    length: int
    target: str


def open_folder_filesystem(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a folder, given its fully qualified Hadoop URI."""
    base_fs, path = fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@")
    )
    return fs.SubTreeFileSystem(path, base_fs)


def copy_ranges(
    spark: SparkSession, ranges: Sequence[ByteRange], source_uri: str, target_uri: str
) -> None:
    """Copy each byte range in a separate task. Task retries are idempotent."""
    range_table = pa.Table.from_pylist(
        [{"task": task_id, **split._asdict()} for task_id, split in enumerate(ranges)]
    )
    tasks = (
        spark.createDataFrame(range_table)
        .repartitionById(len(ranges), F.col("task").cast("int"))
        .drop("task")
    )
    tasks.mapInArrow(partial(_copy, source_uri, target_uri), tasks.schema).write.format(
        "noop"
    ).mode("append").save()


def _copy(
    source_uri: str, target_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    src_fs = open_folder_filesystem(source_uri)
    dst_fs = open_folder_filesystem(target_uri)
    for batch in batches:
        for split in (ByteRange(**row) for row in batch.to_pylist()):
            dst_fs.create_dir(dirname(split.target))
            with src_fs.open_input_file(split.source) as src, dst_fs.open_output_stream(
                split.target, None
            ) as dst:
                start, end = _next_line_start(src, split.start), _next_line_start(
                    src, split.start + split.length
                )
                for offset in range(start, end, _BUFFER_BYTES):
                    dst.write(src.read_at(min(_BUFFER_BYTES, end - offset), offset))
        yield batch


def _next_line_start(file: pa.NativeFile, position: int) -> int:
    if position == 0:
        return 0
    for offset in range(position - 1, file.size(), _PROBE_BYTES):
        match = _LINE_END_PATTERN.search(file.read_at(_PROBE_BYTES + 3, offset))
        if match and match.start() < _PROBE_BYTES:
            return offset + match.end()
    return file.size()


# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
