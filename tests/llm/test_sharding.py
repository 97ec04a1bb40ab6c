"""Tests for the external shuffle, comparing it with a reference Fisher-Yates shuffle and reading shards back."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from isohyet.llm import queries
from isohyet.llm.sharding import assign_shards, fisher_yates, write_shards
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_documents_from_texts,
    table,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    positions = sorted(to_tuples(sharded_df.select("shard", "slot")))
    counts = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert np.ptp([counts[shard] for shard in range(num_shards)]) <= 1


def test_fisher_yates_matches_sequential_reference(spark):
    buckets_df = table(enumerate([*range(1, 40), 5000]), "bucket int, size long")
    steps_df = buckets_df.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("step")
    )
    shuffled = {}
    for bucket, step, draw in sorted(
        to_tuples(steps_df.withColumn("draw", F.xxhash64(F.lit(3), "bucket", "step")))
    ):
        items, swap_index = shuffled.setdefault(bucket, []), draw % (step + 1)
        items.append(step)
        items[step], items[swap_index] = items[swap_index], items[step]
    expected = [
        (bucket, item, position)
        for bucket, items in shuffled.items()
        for position, item in enumerate(items)
    ]
    assert_same_rows(
        fisher_yates(buckets_df, seed=3).select("bucket", "item", "place"), expected
    )


def test_shuffle_order_depends_on_seed_not_input_order(spark):
    def get_shuffled_ids(df, seed):
        return [
            doc_id
            for *_, doc_id in sorted(
                to_tuples(assign_shards(df, 3, seed).select("shard", "slot", "doc_id"))
            )
        ]

    documents_df = make_documents_from_texts(["same text"] * 2000)
    baseline_ids = get_shuffled_ids(documents_df, 1)
    assert (
        baseline_ids
        == get_shuffled_ids(documents_df.repartition(5), 1)
        != get_shuffled_ids(documents_df, 2)
    )
    assert abs(np.corrcoef(baseline_ids, range(2000))[0, 1]) < 0.1


def test_edge_case_rows_are_written_intact_in_slot_order(spark, tmp_path):
    documents_df = with_conflicting_columns(
        make_documents_df([*EDGE_CASE_ROWS, *enumerate("abcdefghijklmnopq")])
    )
    written_df = write_shards(
        documents_df.withColumn("shard", F.lit("old")),
        f"{tmp_path}/shards",
        4,
        bucket_bytes=200_000,
    )
    assert_same_rows(written_df.drop("shard", "slot"), documents_df)
    assert_shards_balanced_and_contiguous(written_df, 4)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents_df, f"{tmp_path}/shards", 4)


def test_heavily_duplicated_row_is_distributed_across_buckets(spark):
    sharded_df = assign_shards(
        make_documents_df([(1, "same")] * 1500 + [*enumerate("ab" * 250)]),
        2,
        bucket_bytes=60_000,
    )
    assert_shards_balanced_and_contiguous(sharded_df, 2)
    partition_sizes = Counter(to_tuples(sharded_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 400


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    written_df = write_shards(
        make_documents_from_texts(["a"] * count), f"{tmp_path}/shards", 5
    )
    assert written_df.count() == count
    assert_shards_balanced_and_contiguous(written_df, 5)


def test_plan_shuffles_records_once_without_python_udfs_or_joins(spark):
    plan = (
        assign_shards(make_documents_from_texts("abc"), 2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.partition("Union")[0].count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas|Join", plan)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    result_df = queries.shuffled_shards(spark, sample_dir)
    documents = to_tuples(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in documents
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
    assert_shards_balanced_and_contiguous(result_df, queries.SHARDS)
