"""Near-duplicate detection using LSH banding on HyperMinHash sketches, verified against the full shingle sets.

1. Exact duplicates are linked to the copy with the smallest id, and only that copy is processed further.
2. Each LSH bucket with multiple documents picks one at random as its *hub*. All buckets with the same hub form a
   *neighborhood*, so documents that share many bands are usually compared once, without materializing pairs.
3. Neighborhoods are split into task-sized blocks, with the hub replicated to each. A task estimates the similarity
   of documents it has not yet connected, verifies the candidates exactly, and emits a spanning forest.
4. If a multi-block neighborhood still has multiple components, documents outside the largest one are compared
   against all its blocks. This keeps the work linear for large clusters of near duplicates without losing edges.
5. If there are many such documents, shingles that occur in only one component are counted first. They cannot
   contribute to a new edge, so comparisons between texts that only share a passage or template are safely pruned.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from fractions import Fraction
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import counts_to_bounds
from isohyet.llm.frames import (
    SLICE_BYTES,
    KeySet,
    with_arrow_columns,
    join_skewed_groups,
    broadcast_if_small,
    row_key,
    filter_kept_rows,
    text_or_empty,
)
from isohyet.llm.hyperminhash import (
    BUCKETS,
    Banding,
    JaccardEstimator,
    compute_sketches,
)
from isohyet.llm.shingles import (
    ShingleSets,
    hash_shingles,
    encode_shingles,
    split_words,
)
from isohyet.operators.components import connected_components
from isohyet.sources.scratch import materialize, staged

StageFn = Callable[[DataFrame, str], DataFrame]

# Counting a large neighborhood's shingles shuffles about as much data as replicating its texts to this many blocks.
_FEW_BLOCKS = 4
# Recount cross-component shingles after this many texts in a tile, since the counts drop as components merge.
_RECOUNTS = (4, 16, 64, 256)


class _TileMember(NamedTuple):
    """A document in a tile. In a two-block tile, documents in the ``far`` block are not compared with each other."""

    tile: dict
    far: bool
    node: int
    component: int
    text: str


class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least ``threshold`` on shingles of ``shingle_words`` words.

    Banding and estimation each miss a pair exactly at the threshold with a probability of about ``miss_rate``,
    and more similar pairs far less often. ``block_shingles`` controls the block size, and so the memory per task.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_rate: float = 5e-6,
        block_shingles: int = 2**19,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and the threshold must be above 0 and at most 1."
            )
        self.shingle_words = shingle_words
        self.block_shingles = block_shingles
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._banding = Banding(threshold, miss_rate)
        self._estimator = JaccardEstimator(threshold, miss_rate)

    def sizes_and_bands(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the distinct shingle count and LSH band keys for each text."""
        sets = hash_shingles(split_words(texts), self.shingle_words)
        return sets.sizes, list(
            self._banding.keys(compute_sketches(sets.values, sets.bounds))
        )

    def shingles(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return the distinct shingle hashes for each text."""
        sets = hash_shingles(split_words(texts), self.shingle_words)
        return (pa.ListArray.from_arrays(sets.bounds, sets.values.view(np.int64)),)

    def suffices[Counts: (np.ndarray, Column)](
        self, overlap: Counts, size_sum: Counts
    ) -> Counts:
        """Check whether two sets with this overlap and summed size meet the threshold, using exact arithmetic."""
        return (
            overlap * self._threshold.denominator
            >= (size_sum - overlap) * self._threshold.numerator
        )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield spanning forest edges that connect near duplicates. Input must be sorted by ``tile`` and ``far``."""
        schema = pa.schema({"node": pa.int64(), "root": pa.int64()})
        for tiles in _iter_tile_batches(batches):
            words = split_words(
                pa.array(
                    [member.text for tile in tiles for member in tile],
                    pa.large_string(),
                )
            )
            hashed, sets = hash_shingles(words, self.shingle_words), encode_shingles(
                words, self.shingle_words
            )
            registers = compute_sketches(hashed.values, hashed.bounds)
            indices = (
                np.arange(*span)
                for span in pairwise(counts_to_bounds([len(tile) for tile in tiles]))
            )
            if edges := [
                edge
                for tile, idx in zip(tiles, indices)
                for edge in self._forest(tile, idx, registers, sets)
            ]:
                yield pa.record_batch(list(zip(*edges)), schema=schema)

    def _forest(
        self,
        tile: list[_TileMember],
        indices: np.ndarray,
        registers: np.ndarray,
        sets: ShingleSets,
    ) -> Iterator[tuple[int, int]]:
        components = np.array([member.component for member in tile])
        sizes = sets.sizes
        near_count = sum(not member.far for member in tile)
        has_two_blocks = tile[0].tile["near"] != tile[0].tile["far"]
        member_sizes = max_overlap = sizes[indices]
        for i, doc in enumerate(indices[:near_count]):
            if i in _RECOUNTS:
                if (components == components[0]).all():
                    return
                max_overlap = sets.shared_between(indices, components)
            start = near_count if has_two_blocks else i + 1
            can_match = self.suffices(
                np.minimum(max_overlap[i], max_overlap[start:]),
                sizes[doc] + member_sizes[start:],
            )
            others = indices[start:][can_match & (components[start:] != components[i])]
            if not len(others):
                continue
            others = others[
                self._estimator.may_reach(
                    registers[doc], sizes[doc], registers[others], sizes[others]
                )
            ]
            others = others[
                self.suffices(sets.overlaps(doc, others), sizes[doc] + sizes[others])
            ]
            if len(others):
                root, *merged = sorted(
                    {components[i].item(), *components[others - indices[0]].tolist()}
                )
                components[np.isin(components, merged)] = root
                yield from ((component, root) for component in merged)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    A text that is null or has no words has no shingles and never matches. A row with a null id never matches either,
    and is kept with a null component. Rows with the same integer id count as one document and share a component,
    regardless of their texts. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    flagged = _flag_duplicates(documents, similarity or SimilarityConfig(), key, text)
    return flagged.select(
        F.col("row_key.id").alias(key), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, unchanged. Repeated rows are returned once."""
    return filter_kept_rows(
        documents,
        _flag_duplicates(documents, similarity or SimilarityConfig(), key, text),
        key,
        text,
    )


def _flag_duplicates(
    documents: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    texts = documents.select(
        row_key(key, text).alias("row_key"), text_or_empty(text).alias("text")
    )
    texts = texts.withColumns(
        {"node": F.col("row_key.id"), "digest": F.unhex(F.sha2("text", 256))}
    )
    sketched = with_arrow_columns(
        texts,
        similarity.sizes_and_bands,
        "n_shingles long, bands array<long>",
        F.col("text"),
    )
    with ExitStack() as stack:

        def stage(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(staged(df, label))

        sketches = stage(sketched.drop("text"), "sketches")
        eligible = sketches.filter(F.isnotnull("node") & (F.col("n_shingles") > 0))
        labelled = _with_component(
            sketches, _find_components(eligible, texts, similarity, stage)
        )
        is_kept = F.col("node").eqNullSafe(F.col("component")).alias("kept")
        flagged = labelled.select(
            "row_key", "n_shingles", F.col("component").alias("component_id"), is_kept
        )
        return materialize(flagged, "near-copies")


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: StageFn
) -> DataFrame:
    exact_duplicates = stage(_find_exact_duplicates(sketches), "exact-copies")
    deduplicated = sketches.join(
        broadcast_if_small(exact_duplicates), ["node", "digest"], "left_anti"
    )
    members = stage(_build_neighborhoods(deduplicated), "neighborhoods")
    candidate_texts = stage(
        KeySet(members.select("node")).within(texts.select("node", "text")).distinct(),
        "candidate-texts",
    )

    def find_edges(tile_members: DataFrame) -> DataFrame:
        tiled = (
            tile_members.join(candidate_texts, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "far", "node")
        )
        return tiled.select(*_TileMember._fields).mapInArrow(
            similarity.links, "node long, root long"
        )

    num_blocks = _block_count(F.sum("weight"), similarity).alias("blocks")
    oversized = (
        members.groupBy("hub")
        .agg(num_blocks, F.count("*").alias("size"))
        .filter(F.col("blocks") > 1)
    )
    oversized = stage(oversized, "crowded-neighborhoods")
    members = join_skewed_groups(members, oversized, "hub", "size")
    roots = connected_components(
        stage(find_edges(_assign_diagonal_tiles(members)), "links").union(
            exact_duplicates.select("node", "root")
        )
    )
    if oversized.isEmpty():
        return roots

    oversized_members = members.filter(F.isnotnull("blocks")).select(
        "hub", "node", "weight", F.lit(False).alias("aloof")
    )
    oversized_members = stage(_with_component(oversized_members, roots), "crowds")
    (max_loose_blocks,) = (
        _plan_block_layouts(oversized_members, similarity)
        .agg(F.max("loose_blocks"))
        .first()
    )
    if max_loose_blocks is None:
        return roots
    if max_loose_blocks > _FEW_BLOCKS:
        unresolved = _with_block_layout(oversized_members, similarity).select(
            "hub", "node", "weight", "component"
        )
        oversized_members = stage(
            _prune_candidates(unresolved, candidate_texts, similarity, stage), "crowds"
        )
    cross_block_edges = stage(
        find_edges(_seats_across_blocks(oversized_members, similarity)), "links"
    )
    return (
        roots
        if cross_block_edges.isEmpty()
        else connected_components(roots.unionByName(cross_block_edges))
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    groups = sketches.groupBy("digest").agg(
        F.min("node").alias("root"), F.count("*").alias("size")
    )
    joined = join_skewed_groups(
        sketches.select("node", "digest"),
        groups.filter(F.col("size") > 1),
        "digest",
        "size",
    )
    return joined.filter(F.col("node") != F.col("root")).drop("size")


def _build_neighborhoods(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``hub`` of every bucket it shares, and the ``weight`` it adds to a block."""
    bands = sketches.select(
        "node",
        (F.col("n_shingles") + BUCKETS).alias("weight"),
        F.explode("bands").alias("band"),
    )
    buckets = bands.groupBy("band").agg(
        F.min_by("node", F.xxhash64("node")).alias("hub"), F.count("*").alias("size")
    )
    collisions = join_skewed_groups(
        bands, buckets.filter(F.col("size") > 1), "band", "size"
    ).filter(F.isnotnull("hub"))
    return collisions.groupBy("hub", "node").agg(F.max("weight").alias("weight"))


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_hub = F.col("node") == F.col("hub")
    block_ids = F.when(is_hub, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_hash_to_block(num_blocks))
    )
    assigned = members.withColumn("block", F.explode(block_ids)).withColumn(
        "component", F.col("node")
    )
    return _assign_tiles(assigned, "block", "block")


def _prune_candidates(
    crowds: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Keep the members that share enough shingles with other components to match, and add the ``aloof`` flag.

    ``aloof`` marks a text with too little overlap to match another of the same size. It can only match a smaller,
    unflagged text, so flagged texts do not need to be compared with each other.
    """
    texts = texts.join(
        crowds.select("node", "component").distinct(), "node"
    ).withColumn("content", F.xxhash64("text"))
    sets = with_arrow_columns(
        texts, similarity.shingles, "shingles array<long>", F.col("text")
    ).drop("text")
    exploded = stage(sets, "crowd-shingles").select(
        "node", "content", "component", F.explode("shingles").alias("shingle")
    )
    is_private = (F.min("component") == F.max("component")).alias("is_private")
    private_shingles = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"), is_private)
        .filter("is_private")
    )
    max_overlap = F.count_if(F.isnull("holders"))
    size = F.count("*")
    match_flags = (
        join_skewed_groups(
            exploded.drop("component"),
            private_shingles.drop("is_private"),
            "shingle",
            "holders",
        )
        .groupBy("node", "content")
        .agg(
            similarity.suffices(max_overlap, size + max_overlap).alias("linkable"),
            (~similarity.suffices(max_overlap, 2 * size)).alias("aloof"),
        )
    )
    return crowds.join(
        match_flags.filter("linkable")
        .groupBy("node")
        .agg(F.every("aloof").alias("aloof")),
        "node",
    )


def _plan_block_layouts(crowds: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute block counts for each neighborhood with documents outside its main group (*loose* documents).

    Documents in the main group do not need to be compared with each other. It is the largest such group by weight:
    the component ``main`` or, if that is null, all documents flagged ``aloof``.
    """
    component_stats = crowds.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.when(F.col("aloof"), F.col("weight")).otherwise(0)).alias(
            "aloof_weight"
        ),
        F.count("*").alias("size"),
    )
    max_weight = F.max("weight")
    aloof_weight = F.sum("aloof_weight")
    layouts = component_stats.groupBy("hub").agg(
        F.when(
            max_weight > aloof_weight,
            F.max_by("component", F.struct("weight", "component")),
        ).alias("main"),
        _block_count(F.greatest(max_weight, aloof_weight), similarity).alias(
            "main_blocks"
        ),
        _block_count(
            F.sum("weight") - F.greatest(max_weight, aloof_weight), similarity
        ).alias("loose_blocks"),
        F.sum("size").alias("size"),
    )
    return layouts.filter(F.col("loose_blocks") > 0)


def _with_block_layout(crowds: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return join_skewed_groups(
        crowds, _plan_block_layouts(crowds, similarity), "hub", "size"
    ).filter(F.isnotnull("loose_blocks"))


def _seats_across_blocks(crowds: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign documents to tiles that pair each block outside the main group with every block in its neighborhood."""
    n_loose = F.col("loose_blocks")
    n_main = F.col("main_blocks")
    in_main = F.coalesce(F.col("component") == F.col("main"), "aloof")
    assigned = (
        _with_block_layout(crowds, similarity)
        .withColumn(
            "block",
            F.when(in_main, n_loose + _hash_to_block(n_main)).otherwise(
                _hash_to_block(n_loose)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_main, n_loose).otherwise(n_loose + n_main) - 1
                )
            ),
        )
    )
    return _assign_tiles(assigned, "block", "partner")


def _assign_tiles(members: DataFrame, block: str, partner: str) -> DataFrame:
    tile = F.struct(
        "hub",
        F.least(block, partner).alias("near"),
        F.greatest(block, partner).alias("far"),
    )
    return members.select(
        tile.alias("tile"),
        (F.col(block) > F.col(partner)).alias("far"),
        "node",
        "component",
    )


def _block_count(weight: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(weight / similarity.block_shingles)


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("hub", "node"), num_blocks)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[list[_TileMember]]]:
    """Yield complete tiles in batches large enough to benefit from vectorization."""
    members = (
        member
        for batch in batches
        for member in map(
            _TileMember, *(column.to_pylist() for column in batch.columns)
        )
    )
    tiles, batch_size = [], 0
    for _, tile in groupby(members, lambda member: member.tile):
        tiles.append(list(tile))
        batch_size += sum(len(member.text) + BUCKETS for member in tiles[-1])
        if batch_size >= SLICE_BYTES:
            yield tiles
            tiles, batch_size = [], 0
    if tiles:
        yield tiles
