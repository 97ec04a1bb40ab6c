"""Archive and restore exact copies of the raw files."""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.operators.frames import create_local_df
from isohyet.sources import filesystem, landing
from isohyet.sources.byte_copy import ByteRange, copy_ranges, open_folder_filesystem
from isohyet.sources.scratch import hidden_folder

log = logging.getLogger(__name__)

# Maps each entry of a raw folder to its files, in read order.
Listing = Mapping[str, Sequence[fs.FileInfo]]


class CopySizeMismatchError(RuntimeError):
    """Raised when a copy would differ in size from its source."""


@dataclass(frozen=True)
class Archive:
    """A raw file archive under a key prefix in a folder or object store. Archiving is disabled if ``root`` is unset.

    Each file is stored as a folder of parts of at most ``piece_bytes``; concatenating them in name order gives the
    original bytes. Compressed parts are not splittable and are copied whole.
    """

    root: str | None = None
    prefix: str = "raw/weather"
    piece_bytes: int = 256 * 2**20

    @property
    def folder(self) -> str:
        """The folder that contains the archived files."""
        if not self.root:
            raise ValueError("No archive is configured.")
        return filesystem.join(self.root, self.prefix.strip("/"))

    def store(
        self, spark: SparkSession, landing_folder: str, only_changed: bool = False
    ) -> None:
        """Copy the raw files to the archive byte for byte, overwriting only their own keys.

        With ``only_changed``, a file is skipped without being read if its archived copy has the same size and is
        at least as recent. This keeps the cost of a daily run proportional to the new data.
        """
        if not self.root:
            log.info("No archive is configured, so the raw files are not copied")
            return
        self._copy(spark, landing_folder, self.folder, only_changed)

    def inventory(self, spark: SparkSession) -> DataFrame:
        """Return each archived file's key, line count (computed from its content) and uncompressed size in bytes."""
        listing = _list_files(filesystem.absolute_uri(spark, self.folder))
        uncompressed = {
            entry: [part for part in parts if not _is_compressed(part)]
            for entry, parts in listing.items()
        }
        size_rows = [
            (landing.file_name_of_entry(entry), _size(parts))
            for entry, parts in uncompressed.items()
        ]
        sizes = create_local_df(spark, size_rows, "file_name string, bytes bigint")
        if any(_is_compressed(part) for parts in listing.values() for part in parts):
            decompressed = landing.read_lines(spark, self.folder).filter(
                F.col("piece").endswith(landing.COMPRESSED_SUFFIX)
            )
            sizes = sizes.union(
                decompressed.select("file_name", F.octet_length("line_text") + 1)
            )
        sizes_by_file = sizes.groupBy("file_name")
        key = F.concat_ws("/", F.lit(self.prefix.strip("/") or None), "file_name")
        return (
            sizes_by_file.agg(F.sum("bytes").alias("byte_count"))
            .join(_count_lines_by_file(spark, self.folder), "file_name", "left")
            .select(key.alias("archive_key"), "file_name", "line_count", "byte_count")
            .fillna(0, ["line_count"])
        )

    def restore(self, spark: SparkSession, landing_folder: str) -> None:
        """Restore every archived file under its original name and verify its size and line count."""
        self._copy(spark, self.folder, landing_folder)
        archived = _count_lines_by_file(spark, self.folder)
        restored = _count_lines_by_file(spark, landing_folder)
        if mismatch := archived.join(restored, archived.columns, "left_anti").first():
            raise CopySizeMismatchError(
                f"{mismatch.file_name} was not restored with its {mismatch.line_count} lines."
            )

    def _copy(
        self, spark: SparkSession, source: str, target: str, only_changed: bool = False
    ) -> None:
        """Copy files to a hidden staging folder and verify them against their listed sizes before moving them into place."""
        source, target = filesystem.absolute_uri(
            spark, source
        ), filesystem.absolute_uri(spark, target)
        existing = _list_files(target)
        to_copy = {
            landing.entry_for_copy(entry): parts
            for entry, parts in _list_files(source).items()
        }
        if only_changed:
            to_copy = {
                entry: parts
                for entry, parts in to_copy.items()
                if not _is_up_to_date(existing.get(entry), parts)
            }
        if conflicts := [
            entry
            for entry in existing
            if entry not in to_copy and landing.entry_for_copy(entry) in to_copy
        ]:
            raise CopySizeMismatchError(
                f"A copy would double {', '.join(conflicts)}, which {target} already holds."
            )
        if not to_copy:
            return
        ranges = [
            chunk
            for entry, parts in to_copy.items()
            for chunk in self._ranges(entry, parts, existing.get(entry, ()))
        ]
        with hidden_folder(spark, target) as staging_name:
            staging = filesystem.join(target, staging_name)
            copy_ranges(spark, ranges, source, staging)
            copies = _list_files(staging)
            if mismatched := [
                entry
                for entry, parts in to_copy.items()
                if _size(copies.get(entry, ())) != _size(parts)
            ]:
                raise CopySizeMismatchError(
                    f"The copies of {', '.join(mismatched)} are not as long as their listed originals."
                )
            target_fs = open_folder_filesystem(target)
            for entry, parts in copies.items():
                if entry in existing or filesystem.exists(
                    spark, filesystem.join(target, entry)
                ):
                    for part in parts:
                        target_fs.move(f"{staging_name}/{part.path}", part.path)
                else:
                    filesystem.rename(
                        spark,
                        filesystem.join(staging, entry),
                        filesystem.join(target, entry),
                    )

    def _ranges(
        self, entry: str, parts: Sequence[fs.FileInfo], old_parts: Sequence[fs.FileInfo]
    ) -> Iterator[ByteRange]:
        """Yield the byte ranges to write under a key. Leftover parts of an older, larger copy are truncated to zero bytes."""
        target_paths = []
        for part in parts:
            size = max(part.size, 1)
            length, suffix = (
                (size, landing.COMPRESSED_SUFFIX)
                if _is_compressed(part)
                else (self.piece_bytes, "")
            )
            for start in range(0, size, length):
                target_paths.append(f"{entry}/part-{len(target_paths):08d}{suffix}")
                yield ByteRange(
                    part.path, start, min(length, part.size - start), target_paths[-1]
                )
        for stale_path in {part.path for part in old_parts}.difference(target_paths):
            yield ByteRange(parts[0].path, 0, 0, stale_path)


def _list_files(folder_uri: str) -> Listing:
    """List file metadata (path, size, mtime) by entry: about one record per few hundred megabytes of raw data."""
    entries = defaultdict(list)
    files = open_folder_filesystem(folder_uri).get_file_info(
        fs.FileSelector("", allow_not_found=True, recursive=True)
    )
    for file in sorted(files, key=lambda file: file.path):
        entry, *subpath = file.path.split("/")
        if (
            file.is_file
            and landing.is_raw_entry(entry)
            and not any(map(filesystem.is_hidden, subpath))
        ):
            entries[entry].append(file)
    return dict(entries)


def _size(parts: Sequence[fs.FileInfo]) -> int:
    return sum(part.size for part in parts)


def _is_compressed(part: fs.FileInfo) -> bool:
    return part.path.endswith(landing.COMPRESSED_SUFFIX)


def _is_up_to_date(
    target_parts: Sequence[fs.FileInfo] | None, source_parts: Sequence[fs.FileInfo]
) -> bool:
    if not target_parts or _size(target_parts) != _size(source_parts):
        return False
    return min(part.mtime_ns for part in target_parts) >= max(
        part.mtime_ns for part in source_parts
    )


def _count_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return (
        landing.read_lines(spark, folder)
        .groupBy("file_name")
        .agg(F.count("*").alias("line_count"))
    )
