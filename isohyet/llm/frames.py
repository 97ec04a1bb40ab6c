"""DataFrame helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from isohyet.operators.frames import with_column_computed_once
from isohyet.sources.scratch import materialize

# Vectorized code needs tens of bytes of memory per byte of text, so input is sliced to roughly this size.
SLICE_BYTES = 2**19
_ROW_BYTES = 256

# Broadcast threshold, in rows, for tables of fixed-width keys (tens of megabytes).
BROADCAST_ROWS = 500_000
# Each Bloom filter block is a row of this many 64-bit words. The false positive rate is about 0.1% at the target
# number of keys per block, and about one third at the maximum.
_BLOCK_WORDS = 8
_USUAL_BLOCK_KEYS = 32
_MOST_BLOCK_KEYS = 128

HOT_GROUP_ROWS = 1_000
HOT_GROUPS = 4_096


def text_or_empty(text: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(text).cast("string")), F.lit(""))


def with_arrow_columns(
    df: DataFrame, compute: Callable[..., Sequence], columns: str, *inputs: Column
) -> DataFrame:
    """Add or replace ``columns``, given as a DDL schema, using an Arrow UDF.

    ``compute`` takes a slice of each input as an Arrow array and returns the values of each column. The first
    input, which must hold texts or lists, determines the slice sizes. All other columns stay in the JVM.
    """
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slices(arrays[0]):
            results = zip(
                compute(*(array[row_slice] for array in arrays)), fields, strict=True
            )
            values = [pa.array(result, field.type) for result, field in results]
            chunks.append(pa.StructArray.from_arrays(values, fields=fields))
        return pa.concat_arrays(chunks)

    result_col = temp_column_name()
    result_df = with_column_computed_once(
        df, result_col, F.arrow_udf(compute_batch, schema)(*inputs)
    )
    return result_df.withColumns(
        {field: F.col(result_col)[field] for field in schema.names}
    ).drop(result_col)


def slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of texts or lists into slices of about ``SLICE_BYTES``. Individual values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES)
    split_points = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast a materialized table of fixed-width keys up to ``BROADCAST_ROWS`` rows. Larger tables are shuffled."""
    return F.broadcast(keys_df) if keys_df.count() <= BROADCAST_ROWS else keys_df


class KeySet:
    """A materialized column of non-null, fixed-width keys for exact filtering of wide rows with minimal shuffling.

    Up to ``BROADCAST_ROWS`` keys are broadcast. Larger sets use a split-block Bloom filter of at most that many
    rows, and only the rows that pass it are shuffled. If the keys exceed the filter's capacity, all rows are shuffled.
    """

    def __init__(self, keys_df: DataFrame):
        (self._key,), count = keys_df.columns, keys_df.count()
        self._keys = F.broadcast(keys_df) if count <= BROADCAST_ROWS else keys_df
        use_bloom_filter = BROADCAST_ROWS < count <= BROADCAST_ROWS * _MOST_BLOCK_KEYS
        self._blocks = (
            min(count // _USUAL_BLOCK_KEYS + 1, BROADCAST_ROWS)
            if use_bloom_filter
            else 0
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        candidates_df = self._sifted(df, passing=True) if self._blocks else df
        return candidates_df.join(self._keys, self._key, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (anti join)."""
        if not self._blocks:
            return df.join(self._keys, self._key, "left_anti")
        false_positives_df = self._sifted(df, passing=True).join(
            self._keys, self._key, "left_anti"
        )
        return false_positives_df.unionByName(self._sifted(df, passing=False))

    def _sifted(self, df: DataFrame, passing: bool) -> DataFrame:
        block_col = temp_column_name()
        block_id = F.pmod(F.xxhash64(self._key), F.lit(self._blocks))
        bits = {
            temp_column_name(): F.pmod(F.hash(F.lit(seed), self._key), F.lit(64))
            for seed in range(_BLOCK_WORDS)
        }
        masks = {
            word: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            for word, bit in bits.items()
        }
        bloom_df = self._keys.groupBy(block_id.alias(block_col)).agg(
            *(F.bit_or(masks[word]).alias(word) for word in bits)
        )
        might_contain = reduce(
            and_, (F.getbit(word, bit).eqNullSafe(1) for word, bit in bits.items())
        )
        probed_df = df.join(F.broadcast(bloom_df), block_id == F.col(block_col), "left")
        return probed_df.where(might_contain if passing else ~might_contain).drop(
            block_col, *bits
        )


def join_skewed_groups(
    df: DataFrame, groups_df: DataFrame, key: str, size: str
) -> DataFrame:
    """Left-join ``df`` to a narrow table with one row per group, handling skewed join keys.

    The ``HOT_GROUPS`` largest groups by ``size`` are broadcast, and their rows are salted for the shuffle.
    No remaining group can hold more than ``1 / HOT_GROUPS`` of the rows.
    """
    # Filter nulls explicitly, or Spark would infer the filter on only one branch and compute the groups twice.
    cold_df = groups_df.where(F.isnotnull(key)).select(
        key, F.struct(*groups_df.drop(key).columns).alias("_cold")
    )
    hot_df = cold_df.withColumnRenamed("_cold", "_hot").where(
        F.col("_hot")[size] >= HOT_GROUP_ROWS
    )
    top_hot_df = hot_df.orderBy(F.col("_hot")[size].desc(), key).limit(HOT_GROUPS)
    # A null salt leaves the hash unchanged, so rows of other groups are still partitioned by key alone.
    salt = F.when(F.isnotnull("_hot"), F.xxhash64(F.spark_partition_id(), *df.columns))
    return (
        df.join(F.broadcast(top_hot_df), key, "left")
        .withColumn("_route", F.xxhash64(key, salt))
        .join(cold_df.withColumn("_route", F.xxhash64(key)), [key, "_route"], "left")
        .withColumn("_group", F.coalesce("_hot", "_cold"))
        .select(*df.columns, "_group.*")
    )


def row_key(key: str, text: Column | str) -> Column:
    """Build a composite key of id and content hash to distinguish rows with duplicate or null ids."""
    return F.struct(
        F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("content")
    )


def filter_kept_rows(
    documents: DataFrame, flagged_df: DataFrame, key: str, text: Column | str
) -> DataFrame:
    """Return the documents marked ``kept`` in ``flagged_df``, which has one row per input row, keyed by ``row_key``.

    Rows with the same id and text are deduplicated. Texts are shuffled only when ``KeySet`` requires it.
    """
    key_stats_df = flagged_df.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("repeats")
    )
    affected_keys_df = materialize(
        key_stats_df.where(~F.col("kept") | (F.col("repeats") > 1)), "contested-rows"
    )
    keyed_df = documents.select(
        row_key(key, text).alias("row_key"), F.struct("*").alias("row")
    )
    retained_df = KeySet(affected_keys_df.select("row_key")).outside(keyed_df)
    duplicate_keys_df = affected_keys_df.where("kept").select("row_key")
    if not duplicate_keys_df.isEmpty():
        retained_df = retained_df.union(
            KeySet(duplicate_keys_df).within(keyed_df).dropDuplicates(["row_key"])
        )
    return retained_df.select("row.*")
