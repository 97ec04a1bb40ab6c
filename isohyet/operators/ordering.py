"""Skew-aware ranking, row numbering and reduction for groups that may be too large for one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from isohyet.operators.frames import join_null_safe, create_local_df
from isohyet.operators.packing import with_packed_measures
from isohyet.sources.scratch import materialize

RowNumberer = Callable[..., DataFrame]

LARGE_GROUP_ROWS = 100_000
# Expected number of sampled rows for a group of LARGE_GROUP_ROWS, enough to detect it reliably.
_SAMPLE_HITS = 100

# The number of readings a task can sort in memory, and the minimum that justifies a separate task.
RANGE_ROWS, _LEAST_RANGE_ROWS = 500_000, 5_000
# The sample size, and the minimum occurrences in it for a hot key. Their ratio bounds the number of hot keys.
_PROBE_ROWS, _FREQUENT_HITS = 100_000, 5


def first_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, optionally with their row number in the ``rank`` column.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("_rank", row_number).filter(F.col("_rank") <= count)
    return top_rows.withColumnRenamed("_rank", rank) if rank else top_rows.drop("_rank")


def reduce_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    row_count: int | None = None,
    range_rows: int = RANGE_ROWS,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Range-partition by ``keys`` into partitions of about ``range_rows`` rows, then reduce the rows of each key.

    Adjacent keys hold similar data, so range partitioning compresses far better than hash partitioning, both in the
    shuffle and in the output files. ``reducer`` must group by all ``keys``, preserve the columns and accept its own
    output, because hot keys are pre-reduced to avoid skew. They are detected by sampling, which affects only the plan,
    not the result. The input is scanned several times, and counted unless ``row_count`` is given.

    If ``reducer`` sorts, set ``spread_by`` to the columns that distinguish rows within a key. Hot keys are then
    salted across partitions of bounded size, instead of being pre-reduced in their input partitions.
    """
    row_count = rows.count() if row_count is None else row_count
    if row_count > range_rows:
        rows = _pre_reduce_hot_keys(
            rows, keys, reducer, row_count, range_rows, spread_by
        )
    num_partitions = task_count(rows.sparkSession, row_count, range_rows)
    return reducer(
        with_packed_measures(
            rows, lambda packed: packed.repartitionByRange(num_partitions, *keys)
        )
    )


def reduce_by_hash(
    rows: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    row_count: int,
    rows_per_task: int = RANGE_ROWS,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``reduce_by_range``, but hash-partitioned, so that later steps on the same keys need no shuffle.

    With ``spread_by``, all rows of a large table are shuffled before they are reduced, since the size of an input
    partition depends on the session's split settings and the files' row groups.
    """
    if row_count <= rows_per_task:
        return reducer(rows)
    rows = _pre_reduce_hot_keys(
        rows, keys, reducer, row_count, rows_per_task, spread_by
    )
    return reducer(
        rows.repartition(task_count(rows.sparkSession, row_count, rows_per_task), *keys)
    )


def _pre_reduce_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    row_count: int,
    rows_per_task: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Reduce only the hot keys. With ``spread_by``, first salt them into buckets of a tenth of ``rows_per_task``."""
    rows_per_bucket = max(1, rows_per_task // 10)
    other_rows, hot_rows = split_hot_keys(
        rows, keys, row_count, rows_per_bucket, size="_key_rows"
    )
    if spread_by:
        # Unlike a sequence number, a hash gives a row the same salt when its task is retried. Including the input
        # partition ID spreads identical rows from different partitions across buckets.
        salt = F.pmod(
            F.xxhash64(*spread_by, F.spark_partition_id()),
            F.ceil(F.col("_key_rows") / rows_per_bucket),
        )
        num_partitions = task_count(rows.sparkSession, row_count, rows_per_task)
        hot_rows = hot_rows.withColumn("_piece", salt).repartition(
            num_partitions, *keys, "_piece"
        )
    return other_rows.unionByName(reducer(hot_rows.drop("_key_rows", "_piece")))


def task_count(
    spark: SparkSession, row_count: int, rows_per_task: int = RANGE_ROWS
) -> int:
    """Return a task count that averages at most ``rows_per_task`` rows per task, increased if cores would be idle."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _LEAST_RANGE_ROWS
    )
    return max(1, usable_cores, math.ceil(row_count / rows_per_task))


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int,
    min_rows: int,
    size: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split the input into ``(other_rows, hot_rows)`` by sampled key frequency, with at most 20,000 hot keys.

    A hot key has an estimated ``min_rows`` rows or more. ``size`` names an optional ``hot_rows`` column for the estimate.
    """
    key_hash = F.xxhash64(*keys)
    fraction = _PROBE_ROWS / max(row_count, _PROBE_ROWS)
    sample_counts = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(key_hash).count()
    )
    hot_key_counts = sample_counts.filter(
        F.col("count") >= max(_FREQUENT_HITS, fraction * min_rows)
    ).collect()
    if hot_key_counts:
        hot_keys = F.broadcast(
            create_local_df(
                rows.sparkSession, hot_key_counts, "_hash bigint, _hits bigint"
            )
        )
        other_rows, hot_rows = (
            rows.join(hot_keys, key_hash == F.col("_hash"), how)
            for how in ("left_anti", "inner")
        )
    else:
        other_rows = rows
        hot_rows = rows.limit(0).withColumn("_hits", F.lit(0))
    if size:
        hot_rows = hot_rows.withColumn(size, F.col("_hits") / fraction)
    return other_rows, hot_rows.drop("_hash", "_hits")


def count_by_range(
    rows: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Count the rows per key into ``count_column``, using ``reduce_by_range``."""
    ones = rows.select(*keys, F.lit(1).cast("bigint").alias(count_column))
    return reduce_by_range(
        ones,
        keys,
        lambda counts: counts.groupBy(*keys).agg(
            F.sum(count_column).alias(count_column)
        ),
    )


def number_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: str | None = None,
    carry: str | None = None,
) -> DataFrame:
    """Number each group's rows in order with a window, which processes each group in a single task.

    Adds a 1-based ``position`` and ``group_size``. With ``weight``, a row counts that many times
    and ``position`` is the running total. With ``carry``, ``previous`` and ``following`` hold that column's
    lag and lead values, and ``final`` its value in the group's last row.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    size = F.sum(weight) if weight else F.count("*")
    columns = {
        "position": size.over(_running_window(window)),
        "group_size": size.over(_unbounded_window(window)),
    }
    if carry:
        columns |= {
            "previous": F.lag(carry).over(window),
            "following": F.lead(carry).over(window),
            "final": F.last(carry).over(_unbounded_window(window)),
        }
    return rows.withColumns(columns)


def number_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: str | None = None,
    carry: str | None = None,
) -> DataFrame:
    """Compute the same result as ``number_small_groups``, distributing each group across the cluster.

    The rows are split into range partitions of about equal size and numbered within each. Where a group spans
    a partition boundary, the results are then adjusted using aggregates from the group's other partitions.
    """
    # The input partition ID breaks ties, so that even a large run of identical rows is split across partitions.
    partitioned = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_origin")
        # Hash partitioning could assign several ranges to the same task.
        .repartitionById(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
        )
    )
    partition_keys = [*keys, "_slice"]
    numbered = materialize(
        number_small_groups(partitioned, partition_keys, order, weight, carry), "slices"
    )

    adjusted_columns = {
        "position": F.col("position") + F.coalesce("_offset", F.lit(0)),
        "group_size": F.coalesce("_total", "group_size"),
    }
    if carry:
        is_first_in_partition = F.col("position") == (F.col(weight) if weight else 1)
        is_last_in_partition = F.col("position") == F.col("group_size")
        adjusted_columns |= {
            "previous": F.when(is_first_in_partition, F.col("_before")).otherwise(
                F.col("previous")
            ),
            "following": F.when(is_last_in_partition, F.col("_after")).otherwise(
                F.col("following")
            ),
            "final": F.when(F.isnotnull("_total"), F.col("_final")).otherwise(
                F.col("final")
            ),
        }
    boundary_groups = F.broadcast(_boundary_group_context(numbered, keys, carry))
    joined = join_null_safe(numbered, boundary_groups, partition_keys, "left")
    return joined.withColumns(adjusted_columns).select(*numbered.columns).drop("_slice")


def _boundary_group_context(
    numbered: DataFrame, keys: Sequence[str], carry: str | None
) -> DataFrame:
    """Compute per-partition offsets, totals and boundary values for groups that span several partitions.

    Only a partition's first and last group can cross a boundary, so the result has at most two rows per
    shuffle partition, regardless of the data size.
    """
    window = Window.partitionBy(*keys).orderBy("_slice")
    aggregates = [F.max("position").alias("_size")]
    context_columns = [
        (F.sum("_size").over(_running_window(window)) - F.col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(_unbounded_window(window)).alias("_total"),
    ]
    if carry:
        aggregates += [
            F.min_by(carry, "position").alias("_first"),
            F.max_by(carry, "position").alias("_last"),
        ]
        context_columns += [
            F.lag("_last").over(window).alias("_before"),
            F.lead("_first").over(window).alias("_after"),
            F.last("_last").over(_unbounded_window(window)).alias("_final"),
        ]
    partition_stats = (
        numbered.groupBy(*keys, "_slice")
        .agg(*aggregates)
        .select(*keys, "_slice", "_size", *context_columns)
    )
    return partition_stats.filter(F.col("_size") < F.col("_total"))


def _running_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, RowNumberer], DataFrame],
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Apply ``transform`` to all rows, passing it the row-numbering function suited to their group size.

    Large groups are detected by sampling the non-null ``keys``. This affects only the plan, not the result.
    Small groups are already partitioned by key when passed to ``transform``, so they need no further shuffle.
    """
    fraction = min(1.0, _SAMPLE_HITS / large_group_rows)
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    large_group_keys = sample_counts.filter(
        F.col("count") >= fraction * large_group_rows
    ).select(*keys)
    if large_group_keys.isEmpty():
        return transform(rows.repartition(*keys), number_small_groups)
    large_group_keys = materialize(large_group_keys, "large-groups")
    small_groups = rows.join(large_group_keys, list(keys), "left_anti").repartition(
        *keys
    )
    large_groups = rows.join(large_group_keys, list(keys), "left_semi")
    return transform(small_groups, number_small_groups).unionByName(
        transform(large_groups, number_large_groups)
    )


def add_global_rank(
    rows: DataFrame, columns: Sequence[str], order: Sequence[Column], rank: str
) -> DataFrame:
    """Add each row's rank across the whole table. ``order`` holds the sort expressions for ``columns``.

    Ties share a rank and leave a gap, as in SQL ``RANK``. Only the distinct values are ranked, as one large group.
    """
    value_counts = (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("_ties"))
        .withColumn("_group", F.lit(0))
    )
    ranks = number_large_groups(value_counts, ["_group"], order, weight="_ties").select(
        *columns, (F.col("position") - F.col("_ties") + 1).alias(rank)
    )
    return join_null_safe(rows, ranks, columns).select(rank, *rows.columns)
