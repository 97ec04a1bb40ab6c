"""Seeded global shuffle of a corpus into shards balanced by row count. No Python runs on the executors.

This is the two-pass external shuffle of Rao (1961) and Sandelius (1962). Records are partitioned by a seeded hash
into buckets that fit in task memory, and each bucket is permuted with a Fisher-Yates shuffle. Concatenating the
buckets gives a uniformly random permutation. Records cross the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.llm.frames import broadcast_if_small
from isohyet.operators.frames import with_column_computed_once
from isohyet.operators.ordering import number_large_groups
from isohyet.sources.scratch import materialize

BUCKET_BYTES = 32 * 2**20
# Estimated per-record overhead, excluding text. This also bounds the number of records in a bucket.
_RECORD_BYTES = 256
# Duplicate records share a hash. Salt any hash whose records exceed this fraction of a bucket to avoid skew.
_HOT_KEY_FRACTION = 0.125


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``: the shard id and the contiguous row index within it, both zero-based.

    Shard sizes differ by at most one row. The order depends on the ids, texts and parameters, and not on
    partitioning. Rows with null ids, null or empty texts and texts larger than a bucket are assigned normally.
    Rows with the same id and text each get their own slot. Empty input returns no rows.
    ``documents`` is scanned three times, so it must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("There must be one shard at least.")
    records = documents.select(
        F.struct("*").alias("record"),
        F.xxhash64(F.lit(seed), key, text).alias("draw"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + _RECORD_BYTES).alias(
            "bytes"
        ),
    )
    key_stats = records.groupBy("draw").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    is_hot_key = (F.col("rows") > 1) & (
        F.col("bytes") > _HOT_KEY_FRACTION * bucket_bytes
    )
    row_count, byte_count, hot_key_count = key_stats.agg(
        F.sum("rows"), F.sum("bytes"), F.count_if(is_hot_key)
    ).first()
    if hot_key_count:
        records = _salt_hot_keys(
            records, materialize(key_stats.filter(is_hot_key).select("draw"), "floods")
        )

    num_buckets = max(num_shards, math.ceil((byte_count or 0) / bucket_bytes))
    bucketed = records.select(
        "record", "draw", F.pmod("draw", F.lit(num_buckets)).cast("int").alias("bucket")
    )
    shuffled = _assign_shuffle_positions(bucketed, num_buckets, seed)

    total_rows = row_count or 1
    shard = _int_div(F.col("position") * num_shards, total_rows)
    slot = F.col("position") - _int_div(
        shard * total_rows + (num_shards - 1), num_shards
    )
    record = (
        F.col("record").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return shuffled.select(record.alias("record")).select("record.*")


def write_shards(
    documents: DataFrame, output_dir: str, num_shards: int, **options
) -> DataFrame:
    """Write the result of ``assign_shards`` as Parquet and read it back. ``output_dir`` must not already exist.

    Each ``shard=<number>`` partition has one file per bucket. Reading the files in name order gives slot order.
    """
    sharded = assign_shards(documents, num_shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _salt_hot_keys(records: DataFrame, hot_keys: DataFrame) -> DataFrame:
    hot_keys = broadcast_if_small(hot_keys)
    numbered = number_large_groups(
        records.join(hot_keys, "draw", "left_semi"), ["draw"], ["bytes"]
    )
    salted = numbered.withColumn("draw", F.xxhash64("draw", "position")).select(
        *records.columns
    )
    return records.join(hot_keys, "draw", "left_anti").unionByName(salted)


def _assign_shuffle_positions(
    records: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Return each ``record`` with its ``position`` in the global permutation.

    A bucket's permutation needs only its size, not its contents. It is generated as one row per record and
    co-partitioned with the records, then the two are paired by row number, which avoids a join.
    """
    cumulative_window = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sizes = records.groupBy("bucket").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn(
        "offset", F.sum("size").over(cumulative_window) - F.col("size")
    ).repartitionById(num_buckets, "bucket")
    positions = fisher_yates(sizes, seed).select(
        "bucket",
        F.col("item").alias("draw"),
        (F.col("offset") + F.col("place")).alias("position"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", F.isnull("position")).orderBy("draw")
    )
    return (
        records.unionByName(positions, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .withColumn("arrival", row_number)
        .select(
            "record",
            F.max("position")
            .over(Window.partitionBy("bucket", "arrival"))
            .alias("position"),
        )
        .filter(F.isnotnull("record"))
    )


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """For each ``bucket`` of ``size`` items, return one row per ``item`` with its shuffled index in ``place``.

    Step ``i`` swaps item ``i`` with the item at a seeded random index in [0, i]. Spark arrays are immutable, so the
    swaps are traced instead, giving the same result in O(n log n). An item stays at its index until a later step
    picks it as the swap target, then moves to that step's index, and so on. Pointer doubling finds the final index.
    """
    size = F.col("size")

    def get_swap_index(step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1)

    def build_move(access: Column, next_access: Column) -> Column:
        index = _int_div(access, size)
        next_step = F.when(_int_div(next_access, size) == index, next_access % size)
        return F.struct(
            index.alias("place"),
            (access % size).alias("step"),
            next_step.cast("int").alias("onward"),
        )

    def build_permutation(pointers: Column) -> Column:
        return F.transform(
            F.filter("moves", lambda move: move.place == get_swap_index(move.step)),
            lambda move: F.struct(
                move.step.alias("item"),
                F.coalesce(pointers[move.onward], move.place).alias("place"),
            ),
        )

    # Each step accesses two indices. Encoding an access as index * size + step sorts them by index, then by step.
    steps = F.sequence(F.lit(0), size - 1)
    accesses = F.array_union(
        F.transform(steps, lambda step: get_swap_index(step) * size + step),
        F.transform(steps, lambda step: step * size + step),
    )
    traced = with_column_computed_once(buckets, "visits", F.sort_array(accesses))
    traced = with_column_computed_once(
        traced,
        "moves",
        F.zip_with("visits", F.slice("visits", 2, F.size("visits")), build_move),
    )
    step_index_moves = F.filter("moves", lambda move: move.place == move.step)
    initial_pointers = F.transform(
        step_index_moves, lambda move: F.coalesce(move.onward, move.place.cast("int"))
    )
    rounds = F.sequence(F.lit(0), F.floor(F.log2(size)))
    permutation = F.aggregate(
        rounds,
        initial_pointers,
        lambda acc, _: F.transform(acc, lambda i: acc[i]),
        build_permutation,
    )
    return traced.select(*buckets.columns, F.inline(permutation))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
