"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters and projections from recomputing it.

    When Catalyst pushes a predicate through a projection, it inlines the projected expression at every
    reference. It cannot push the predicate through a generator, so the value is exploded from a one-element array.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    """Create a single-row DataFrame. Unlike ``createDataFrame``, this does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame with a DDL schema. Uses Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union named feeds and add a ``feed`` column with each row's source."""
    unioned = union_by_name(
        df.withColumn("feed", F.lit(name)) for name, df in feeds.items()
    )
    return unioned.select(
        *(column for column in unioned.columns if column != "feed"), "feed"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of the key columns."""

    def pack_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", F.struct(*keys)).drop(*keys)

    return (
        pack_join_key(left)
        .join(pack_join_key(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )
