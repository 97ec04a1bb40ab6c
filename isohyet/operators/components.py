"""Distributed connected components for graphs of any size and diameter.

The algorithm alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which reduce each component to a star rooted at its smallest node in a logarithmic
number of iterations. The small-star step is extended to fully flatten each range-partitioned batch of edges.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.sources.scratch import ScratchCopy


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null columns, both integers or both strings. Root nodes have no output row.
    """
    src, dst = edges.columns
    parent_edges = edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    previous_checkpoint = None
    while True:
        sorted_edges = parent_edges.repartitionByRange("node").sortWithinPartitions(
            "node", "root"
        )
        checkpoint = ScratchCopy(edges.sparkSession, "component-links")
        parent_edges = checkpoint.store(
            sorted_edges.mapInPandas(_flatten_batches, sorted_edges.schema)
        )
        if previous_checkpoint:
            previous_checkpoint.remove()
        if _is_star_forest(parent_edges):
            return parent_edges
        parent_edges = _large_star(parent_edges)
        previous_checkpoint = checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    parents = (
        edges.groupBy("node")
        .agg(F.min("root").alias("onward"))
        .withColumnRenamed("node", "root")
    )
    return (
        edges.join(parents, "root", "left")
        .select("node", F.coalesce("onward", "root").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.count_if(F.col("side") == 0).alias("roots"), F.max("side").alias("is_root")
    )
    return node_stats.where(F.col("roots") + F.col("is_root") > 1).isEmpty()


def _flatten_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Flatten each batch of edges into stars. The last node is carried over because its edges may span batches."""
    carryover = None
    for batch in batches:
        stars = _flatten_edges(pd.concat([carryover, batch]))
        carryover = stars.iloc[-1:]
        yield stars.iloc[:-1]
    if carryover is not None:
        yield carryover


def _flatten_edges(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    roots = find_component_roots(len(nodes), *np.split(endpoints, 2))
    has_parent = roots != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})


def find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given an in-memory edge list with zero-based node IDs."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
