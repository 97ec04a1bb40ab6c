"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from isohyet.sources import filesystem


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="isohyet-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return filesystem.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute the rows once and read them back to truncate their lineage.

    They are stored as Parquet, so later steps can still prune columns and the planner knows their actual size.
    """
    return _write_and_read(rows, new_folder(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the staged data when the context exits."""
    scratch_copy = ScratchCopy(rows.sparkSession, label)
    try:
        yield scratch_copy.store(rows)
    finally:
        scratch_copy.remove()


@contextmanager
def hidden_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory name under ``parent`` that readers ignore, and delete the directory on exit."""
    staging_name = f".staging-{uuid.uuid4().hex}"
    try:
        yield staging_name
    finally:
        fs, path = filesystem.resolve_hadoop_path(
            spark, filesystem.join(parent, staging_name)
        )
        fs.delete(path, True)


class ScratchCopy:
    """A dedicated temporary directory for one intermediate result."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._own_folder = new_folder(spark, label)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows and read them back."""
        return _write_and_read(rows, self._own_folder)

    def remove(self) -> None:
        """Delete the stored data. It must not be read afterwards."""
        fs, path = filesystem.resolve_hadoop_path(self._spark, self._own_folder)
        fs.delete(path, True)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
