"""Exact deduplication by inserting full texts into Patricia tries.

Each map task first pre-aggregates its duplicates, so even a text that makes up a third of the corpus is emitted only
once per trie the task fills. The partial results are partitioned by length and content hash and merged again. A trie
that exceeds its memory limit spills by subtree: to the shuffle on the map side, and to the output on the reduce side,
where strings arrive in byte order, so every subtree off the latest string's path is final.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.frames import join_skewed_groups, row_key, filter_kept_rows
from isohyet.llm.patricia import DedupEntry, PatriciaTrie
from isohyet.sources.scratch import materialize

TRIE_BYTES = 32 * 2**20
_DEDUP_ENTRY_SCHEMA = "string binary, owner long, copies long"
# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s++|(?<! ))"


def find_exact_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return each row's id, its group's canonical ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after collapsing each run of ASCII whitespace to one space. Null texts are treated as empty.
    The smallest integer id is canonical; a null id is canonical only if the group has no other. Duplicate rows each
    count toward ``group_size`` and get identical results. Other columns are ignored, and empty input returns no rows.
    """
    flagged_df = _flag_duplicates(documents, key, text, trie_bytes)
    return flagged_df.select(
        F.col("row_key.id").alias(key), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Keep one unchanged row per text, as chosen by ``find_exact_duplicates``. Ties on id are broken arbitrarily."""
    return filter_kept_rows(
        documents,
        _flag_duplicates(documents, key, text, trie_bytes),
        key,
        _normalize_whitespace(text),
    )


def _flag_duplicates(
    documents: DataFrame, key: str, text: str, trie_bytes: int
) -> DataFrame:
    normalized_df = documents.select(
        F.col(key).alias("id"), _normalize_whitespace(text).alias("string")
    )
    normalized_df = normalized_df.select(
        row_key("id", "string").alias("row_key"), "string"
    )
    digest = F.sha2("string", 256).alias("text_sha256")
    merge = partial(_merge_duplicates, trie_bytes=trie_bytes)
    groups_df = (
        normalized_df.select(
            "string",
            F.col("row_key.id").alias("owner"),
            F.lit(1).cast("long").alias("copies"),
        )
        .mapInArrow(merge, _DEDUP_ENTRY_SCHEMA)
        .repartition(F.length("string"), F.xxhash64("string"))
        .sortWithinPartitions("string")
        .mapInArrow(partial(merge, min_copies=2), _DEDUP_ENTRY_SCHEMA)
        .select(digest, "owner", "copies")
    )
    joined_df = join_skewed_groups(
        normalized_df.select("row_key", digest),
        materialize(groups_df, "text-owners"),
        "text_sha256",
        "copies",
    )
    keep_id = F.coalesce("owner", "row_key.id")
    return joined_df.withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("copies", F.lit(1)),
            "kept": keep_id.eqNullSafe(F.col("row_key.id")),
        }
    )


def _normalize_whitespace(text: str) -> Column:
    return F.regexp_replace(
        F.coalesce(F.col(text).cast("string"), F.lit("")),
        _IRREGULAR_WHITESPACE_PATTERN,
        " ",
    ).cast("binary")


def _merge_duplicates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int, min_copies: int = 1
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"string": pa.binary(), "owner": pa.int64(), "copies": pa.int64()}
    )
    for subtree in _iter_subtrees(batches, trie_bytes):
        if entries := [entry for entry in subtree if entry.copies >= min_copies]:
            yield pa.record_batch(list(zip(*entries)), schema=schema)


def _iter_subtrees(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[list[DedupEntry]]:
    trie = PatriciaTrie()
    for batch in batches:
        for entry in map(DedupEntry, *(column.to_pylist() for column in batch.columns)):
            trie.insert(entry)
            if trie.size > trie_bytes:
                yield from trie.spill(keep=entry.string)
    yield from trie.spill()
