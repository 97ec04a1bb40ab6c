"""Fold assignment and bounded training samples for classifiers."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from isohyet.llm.frames import text_or_empty
from isohyet.sources.scratch import staged


def in_fold(num_folds: int, fold: int, key: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    key: str,
    text: str,
) -> DataFrame:
    """Sample distinct, untruncated texts with a binary ``label``, capped at ``max_rows`` and ``max_bytes`` in total.

    Texts with the smallest hashes (``draw``) are selected, so the sample is independent of partitioning and
    duplicates count once. Null labels and ids are ignored. Conflicting labels are resolved by majority vote, with
    ties going to 1. Selection uses only hashes and lengths, so only the sampled texts are shuffled.
    """
    texts = documents.select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    texts = texts.withColumn("draw", F.xxhash64("text"))
    votes = labels.select(
        F.col(key).alias("id"), (F.col(label).cast("int") > 0).cast("int").alias("vote")
    ).dropna()
    candidates = (
        texts.select("id", "draw", F.octet_length("text").alias("bytes"))
        .join(votes.groupBy("id").agg(F.avg("vote").alias("vote")), "id")
        .groupBy("draw")
        .agg(
            F.max("bytes").alias("bytes"),
            (F.avg("vote") >= 0.5).cast("int").alias("label"),
        )
    )
    selected, remaining_bytes = [], max_bytes
    for row in _collect_smallest_hashes(candidates, max_rows):
        if row.bytes <= remaining_bytes:
            remaining_bytes -= row.bytes
            selected.append({"draw": row.draw, "label": row.label})
    table = pa.Table.from_pylist(
        selected, pa.schema({"draw": pa.int64(), "label": pa.int32()})
    )
    sample_labels = F.broadcast(documents.sparkSession.createDataFrame(table))
    return texts.drop("id").join(sample_labels, "draw").dropDuplicates(["draw"])


def _collect_smallest_hashes(candidates: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` rows with the smallest hashes, in ascending order.

    A plain limit would fetch that many rows from every partition. Hashes are uniform, so the row count gives a hash
    cutoff that retains enough rows with a margin of ten standard deviations. That filter runs on the executors.
    """
    with staged(candidates, "draws") as staged_df:
        oversample_size = max_rows + 10 * math.isqrt(max_rows) + 100
        hash_cutoff = (2**64 - 1) * oversample_size // max(
            staged_df.count(), oversample_size
        ) - 2**63
        return (
            staged_df.filter(F.col("draw") <= hash_cutoff)
            .orderBy("draw")
            .limit(max_rows)
            .collect()
        )
