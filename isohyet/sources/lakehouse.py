"""Read and write the declared tables by name through a Spark catalog.

Writes never delete old files until the new ones are complete. For plain file formats this relies on Spark's dynamic
partition overwrite, which stages the output and commits it once every task has succeeded. To give unpartitioned
tables the same guarantee, each table directory is itself a ``table=<name>`` partition of its parent directory.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.schemas import to_ddl
from isohyet.sources import filesystem
from isohyet.sources.scratch import staged
from isohyet.sources.tables import BY_LOAD, BY_LOCATION, Table

_FILE_FORMATS = ("parquet", "orc")
# Readings repeat long URLs, with too many distinct values for dictionary encoding.
_COMPRESSION = "zstd"
_TABLE_LEVEL = "table"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Lakehouse:
    """Catalog-backed storage for the declared tables.

    Plain file formats use external tables under ``location``, which are registered again if they are missing from
    the session's catalog. Other formats, such as Iceberg or Delta, are managed by their catalog plugin.
    ``namespaces`` maps layers to namespaces and defaults to the layer name. A table partitioned by location uses
    ``location_buckets`` on its first write or a full overwrite, and otherwise keeps its existing bucket count.
    Each table is expected to have one writer at a time.
    """

    spark: SparkSession
    location: str
    catalog: str = "spark_catalog"
    namespaces: Mapping[str, str] = field(default_factory=dict)
    table_format: str = "parquet"
    location_buckets: int = 4

    def name(self, table: Table) -> str:
        """Return the fully qualified table name, quoted for use in SQL."""
        return f"{self._namespace(table)}.{_quote_identifier(table.name)}"

    def folder(self, table: Table) -> str:
        """Return the table's data directory."""
        return filesystem.join(
            self._family_folder(table), f"{_TABLE_LEVEL}={table.name}"
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, by this session or an earlier one."""
        return self._is_registered(table) or self._has_files(table)

    def has_rows(self, table: Table) -> bool:
        """Return whether the table exists and is not empty."""
        if self._is_plain and table.partitioning:
            # Empty partitions produce no files, so a file listing is enough.
            return (
                filesystem.find_first_file(self.spark, self.folder(table)) is not None
            )
        return self.exists(table) and not self.read(table).isEmpty()

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the table's declared columns. ``where`` may also reference partition columns for partition pruning."""
        return self.read_stored(table, where).select(*table.columns)

    def read_stored(self, table: Table, where: Column | None = None) -> DataFrame:
        """Like ``read``, but include the partition columns."""
        if not self._is_registered(table) and self._has_files(table):
            self.create(table)
        df = self.spark.table(self.name(table))
        return df if where is None else df.filter(where)

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist, preserving any existing data."""
        for table in tables:
            if not self._is_registered(table):
                self._discover(table)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        where: Column | None = None,
        grouped: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table, or the partitions matching the partition filter ``where``, and return the new rows.

        A failed write leaves the old rows intact, so ``df`` may be derived from the table itself. Set ``grouped``
        to skip the shuffle when the rows are already clustered by partition.
        """
        output_df = self.lay_out(table, df, anew=where is None, grouped=grouped)
        if not self._is_plain:
            self._replace_in_plugin(table, output_df, where)
        elif table.partitioning:
            previous_files = self._data_files(table)
            self.swap_in(table, output_df)
            self._clear_leftovers(table, previous_files, where)
        else:
            self._write_family(
                [table],
                output_df.withColumn(_TABLE_LEVEL, F.lit(table.name)),
                whole=True,
            )
        return self.read(table, where)

    def replace_partitions(
        self, table: Table, df: DataFrame, grouped: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of other partitions untouched."""
        self.swap_in(table, self.lay_out(table, df, grouped=grouped))

    def swap_in(self, table: Table, output_df: DataFrame) -> None:
        """Like ``replace_partitions``, for rows that already match the stored schema and are clustered for writing."""
        name = self.name(table)
        if self._is_plain and not self.exists(table):
            # Register after writing, so a failed first write does not leave an empty table that looks valid.
            self._write_family(
                [table],
                output_df.withColumn(_TABLE_LEVEL, F.lit(table.name)),
                whole=False,
            )
            return
        self.create(table)
        if self._is_plain:
            self._set_overwrite_mode(table, "dynamic")
            # A streaming micro-batch has its own session, so refresh the cached table metadata in both sessions.
            output_df.sparkSession.catalog.refreshTable(name)
            output_df.write.insertInto(name, overwrite=True)
            self.spark.catalog.refreshTable(name)
        else:
            output_df.writeTo(name).overwritePartitions()

    def split_into(
        self,
        df: DataFrame,
        condition: Column,
        tables: tuple[Table, Table],
        whole: bool = False,
    ) -> None:
        """Compute ``df`` once, writing rows that match ``condition`` to the first table and the rest to the second.

        The tables must share a family. Overwrites the partitions written to, or both tables in full if ``whole`` is set.
        """
        matched_table, unmatched_table = tables
        routed_df = df.withColumn(
            _TABLE_LEVEL,
            F.when(condition, matched_table.name).otherwise(unmatched_table.name),
        )
        if self._is_plain:
            columns = _cast_expressions(
                {**matched_table.columns, **unmatched_table.stored_columns}
            )
            self._write_family(
                tables,
                routed_df.selectExpr(*columns, _quote_identifier(_TABLE_LEVEL)),
                whole,
            )
            return
        write = self.replace if whole else self.replace_partitions
        with staged(routed_df, "split-rows") as staged_df:
            for table in tables:
                write(table, staged_df.filter(F.col(_TABLE_LEVEL) == table.name))

    def clear(self, table: Table) -> None:
        """Truncate the table if it exists."""
        if self.exists(table):
            self.create(table)
            self._clear(table, {})

    def write_load(self, table: Table, df: DataFrame, load_id: str) -> DataFrame:
        """Write ``df`` to the ``load_id`` partition of a load-partitioned table and return that partition's rows."""
        self.replace_partitions(table, df.withColumn(BY_LOAD.column, F.lit(load_id)))
        return self.read_load(table, load_id)

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows of one load."""
        return self.read(table, F.col(BY_LOAD.column) == load_id)

    def append(self, table: Table, df: DataFrame, grouped: bool = False) -> None:
        """Append rows to the table."""
        self.create(table)
        self.lay_out(table, df, grouped=grouped).write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def with_partitions(
        self, table: Table, df: DataFrame, anew: bool = False
    ) -> DataFrame:
        """Add the table's partition columns, reusing its existing bucket count unless ``anew`` is set."""
        num_buckets = self.location_buckets
        if BY_LOCATION in table.partitioning and not anew and self.exists(table):
            num_buckets = self._stored_buckets(table) or num_buckets
        expressions = {
            spec.column: F.expr(spec.expression.format(n=num_buckets))
            for spec in table.partitioning
        }
        return df.withColumns(expressions)

    def lay_out(
        self, table: Table, df: DataFrame, anew: bool = False, grouped: bool = False
    ) -> DataFrame:
        """Conform ``df`` to the stored schema and cluster it so each partition gets a few evenly sized files."""
        typed_df = self.with_partitions(table, df, anew).selectExpr(
            *_cast_expressions(table.stored_columns)
        )
        # Rows arrive already clustered by load or file. Unlike a repartition, a rebalance splits skewed partitions.
        is_clustered = grouped or all(
            spec.expression == spec.column for spec in table.partitioning
        )
        return (
            typed_df
            if is_clustered
            else typed_df.hint("rebalance", *table.partition_columns)
        )

    @property
    def _is_plain(self) -> bool:
        return self.table_format in _FILE_FORMATS

    def _namespace(self, table: Table) -> str:
        return f"{_quote_identifier(self.catalog)}.{_quote_identifier(self.namespaces.get(table.layer, table.layer))}"

    def _namespace_folder(self, table: Table) -> str:
        return filesystem.join(
            self.location, self.namespaces.get(table.layer, table.layer)
        )

    def _family_folder(self, table: Table) -> str:
        return filesystem.join(
            self._namespace_folder(table), table.family or table.name
        )

    def _is_registered(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _has_files(self, table: Table) -> bool:
        return self._is_plain and filesystem.exists(self.spark, self.folder(table))

    def _data_files(self, table: Table) -> set[str]:
        return (
            set(self.read_stored(table).inputFiles())
            if self._has_files(table)
            else set()
        )

    def _stored_buckets(self, table: Table) -> int | None:
        if self._is_plain:
            sample_file = filesystem.find_first_file(self.spark, self.folder(table))
            bucket = (
                sample_file
                and _parse_partition_values(table, sample_file)[BY_LOCATION.column]
            )
        else:
            (bucket,) = self.read_stored(table).select(BY_LOCATION.column).first() or [
                None
            ]
        return bucket and int(bucket.rpartition("-")[2])

    def _location_clause(self, path: str) -> str:
        # The catalog would resolve a relative path against its own warehouse directory.
        return (
            f"LOCATION {_quote_literal(filesystem.absolute_uri(self.spark, path))}"
            if self._is_plain
            else ""
        )

    def _create_namespace(self, table: Table) -> None:
        location = self._location_clause(self._namespace_folder(table))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace(table)} {location}"
        )

    def _discover(self, table: Table) -> None:
        """Register the table if needed and sync its catalog metadata with its data directory."""
        if not self._is_registered(table):
            self._create_namespace(table)
            partitioned_by = (
                f"PARTITIONED BY ({', '.join(table.partition_columns)})"
                if table.partitioning
                else ""
            )
            options = (
                f"OPTIONS (compression '{_COMPRESSION}')" if self._is_plain else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({to_ddl(table.stored_columns)}) USING {self.table_format} "
                f"{options} {partitioned_by} {self._location_clause(self.folder(table))}"
            )
        if table.partitioning and self._has_files(table):
            self.spark.catalog.recoverPartitions(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def _replace_in_plugin(
        self, table: Table, output_df: DataFrame, where: Column | None
    ) -> None:
        writer = output_df.writeTo(self.name(table))
        if where is not None:
            self.create(table)
            writer.overwrite(where)
            return
        self._create_namespace(table)
        if table.partitioning:
            writer = writer.partitionedBy(*map(F.col, table.partition_columns))
        writer.using(self.table_format).createOrReplace()

    def _write_family(
        self, tables: Sequence[Table], df: DataFrame, whole: bool
    ) -> None:
        previous_files = [
            self._data_files(table) if whole else set() for table in tables
        ]
        writer = df.write.format(self.table_format).partitionBy(
            _TABLE_LEVEL, *tables[0].partition_columns
        )
        writer = writer.options(
            partitionOverwriteMode="dynamic", compression=_COMPRESSION
        )
        writer.mode("overwrite").save(self._family_folder(tables[0]))
        for table, files in zip(tables, previous_files):
            self._discover(table)
            self._clear_leftovers(table, files)

    def _clear_leftovers(
        self, table: Table, previous_files: Collection[str], where: Column | None = None
    ) -> None:
        """Truncate stale partitions, which received no rows in the completed write and still hold their old files."""
        current_files = self._data_files(table) if previous_files else set()
        stale_files = current_files.intersection(previous_files)
        if stale_files and stale_files == current_files and where is None:
            self._clear(table, {})
        elif stale_files:
            partitions = {
                path.rpartition("/")[0]: _parse_partition_values(table, path)
                for path in stale_files
            }.values()
            string_schema = pa.schema(
                dict.fromkeys(table.partition_columns, pa.string())
            )
            partitions_df = self.spark.createDataFrame(
                pa.Table.from_pylist(list(partitions), string_schema)
            )
            typed_df = partitions_df.selectExpr(
                "struct(*) AS spelled", *_cast_expressions(table.partition_columns)
            )
            for row in (
                (typed_df if where is None else typed_df.filter(where))
                .select("spelled")
                .collect()
            ):
                self._clear(table, row.spelled.asDict())

    def _clear(self, table: Table, partition: Mapping[str, str | None]) -> None:
        if not self._is_plain:
            self.spark.sql(f"DELETE FROM {self.name(table)}")
            return
        self._set_overwrite_mode(table, "static")
        values = ", ".join(
            f"{column} = {_quote_literal(value)}" for column, value in partition.items()
        )
        nulls = ", ".join(
            "NULL" for column in table.stored_columns if column not in partition
        )
        partition_clause = f"PARTITION ({values})" if partition else ""
        self.spark.sql(
            f"INSERT OVERWRITE {self.name(table)} {partition_clause} SELECT {nulls} WHERE false"
        )

    def _set_overwrite_mode(self, table: Table, mode: str) -> None:
        # insertInto ignores writer options, and the session-wide setting would affect other jobs' writes.
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET SERDEPROPERTIES ('partitionOverwriteMode' = '{mode}')"
        )


def _cast_expressions(columns: Mapping[str, str]) -> list[str]:
    return [
        f"CAST(`{name}` AS {sql_type}) AS `{name}`"
        for name, sql_type in columns.items()
    ]


def _parse_partition_values(table: Table, file_uri: str) -> dict[str, str | None]:
    # Partition values are escaped twice: once in the directory name and again in the URI.
    segments = file_uri.split("/")[-1 - len(table.partitioning) : -1]
    values = (unquote(unquote(segment).partition("=")[2]) for segment in segments)
    return {
        name: None if value == _NULL_PARTITION else value
        for name, value in zip(table.partition_columns, values)
    }


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
