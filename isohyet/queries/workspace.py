"""Isolated folders and namespaces for a single query run."""

import uuid
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.dates import epoch_microseconds
from isohyet.plans.archive import Archive
from isohyet.sources import filesystem, landing
from isohyet.sources.lakehouse import Lakehouse
from isohyet.sources.scratch import new_folder
from isohyet.sources.tables import LAYERS
from isohyet.streaming.runner import StreamRunner


class Workspace:
    """An isolated, initially empty deployment in the cluster's shared storage."""

    def __init__(self, spark: SparkSession):
        root = new_folder(spark, "workspace")
        suffix = uuid.uuid4().hex[:12]
        namespaces = {layer: f"{layer}_{suffix}" for layer in LAYERS}
        self.lakehouse = Lakehouse(
            spark, filesystem.join(root, "tables"), namespaces=namespaces
        )
        self.landing_folder = filesystem.join(root, "landing")
        self.archive = Archive(filesystem.join(root, "archive"), prefix="/raw/weather/")
        self.runner = StreamRunner(filesystem.join(root, "progress"))

    @classmethod
    def with_landed(
        cls, lines: DataFrame, in_order: bool = True, compress: bool = False
    ) -> "Workspace":
        """Create a workspace and write ``lines`` as files in its landing folder."""
        workspace = cls(lines.sparkSession)
        landing.write_files(lines, workspace.landing_folder, in_order, compress)
        return workspace

    def land_in_deliveries(
        self, lines: DataFrame, num_batches: int = 3, compress: bool = False
    ) -> Iterator[DataFrame]:
        """Write ``lines`` as complete landing files, batched in arrival order, and yield a stream after each batch.

        Only file names and arrival times are collected to the driver, as with any file source's directory listing.
        """
        arrivals = lines.groupBy("file_name").agg(
            F.min(epoch_microseconds(F.col("landed_at"))).alias("at")
        )
        file_names = [
            name for _, name in sorted(arrivals.select("at", "file_name").collect())
        ]
        for start, end in pairwise(
            len(file_names) * i // num_batches for i in range(num_batches + 1)
        ):
            batch_lines = lines.filter(F.col("file_name").isin(file_names[start:end]))
            landing.write_files(
                batch_lines, self.landing_folder, in_order=False, compress=compress
            )
            yield landing.stream_lines(lines.sparkSession, self.landing_folder)
