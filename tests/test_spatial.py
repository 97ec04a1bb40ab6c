"""Tests for nearest neighbors, site clustering and connected components, validated against brute-force results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from isohyet.climate.neighbors import _find_candidate_neighbors, find_nearest_neighbors
from isohyet.climate.site_groups import cluster_colocated_sites
from isohyet.functions.geo import to_cartesian
from isohyet.operators.components import connected_components
from tests.builders import make_df, location, locations
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def make_clustered_sites(seed: int) -> list[dict]:
    """Generate site clusters of widely varying density, covering duplicate coordinates, the antimeridian and a pole."""
    rng = random.Random(seed)
    chain = [(0.0, 0.044 * step) for step in range(40)]
    coords = [(-20.0, -45.0)] * 30 + chain + [(50.0, 50.0), (90.0, 0.0), (90.0, 9.0)]
    clusters = [
        (-20, -45, 1e-5),
        (-20, -45.0485, 3e-4),
        (-20, -45, 0.1),
        (-21, -45, 2),
        (5, 180, 0.1),
    ]
    for latitude, longitude, stddev in clusters:
        for _ in range(60):
            coords.append(
                (
                    rng.gauss(latitude, stddev),
                    (rng.gauss(longitude, stddev) + 180) % 360 - 180,
                )
            )
    coords += [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(40)]
    rng.shuffle(coords)
    return [
        location(f"{'éZa'[index % 3]}{index}", *coord)
        for index, coord in enumerate(coords)
    ]


def pairwise_distances(sites: list[dict]) -> np.ndarray:
    lat, lon = (
        np.radians([site[name] for site in sites]) for name in ("latitude", "longitude")
    )
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_dense_cluster(num_sites: int, side_meters: float) -> list[dict]:
    """Generate sites with distinct coordinates in a square of the given side length."""
    offsets = (
        np.random.default_rng(3)
        .uniform(0, side_meters / 111_000, (num_sites, 2))
        .tolist()
    )
    return [
        location(str(index), lat_offset - 20, lon_offset - 45)
        for index, (lat_offset, lon_offset) in enumerate(offsets)
    ]


@pytest.mark.parametrize(
    "sites, count, within_km",
    [
        (make_clustered_sites(1), 5, 100.0),
        (make_clustered_sites(2), 2, 7.0),
        (make_dense_cluster(700, 1), 5, 100.0),
    ],
)
def test_nearest_neighbors(sites, count, within_km):
    ids = [site["location_id"] for site in sites]
    expected = []
    for location_id, distances in zip(ids, pairwise_distances(sites).tolist()):
        candidates = [
            (neighbor_id, km)
            for neighbor_id, km in zip(ids, distances)
            if neighbor_id != location_id
        ]
        in_range = sorted(
            (round(km * 1000), neighbor_id, km)
            for neighbor_id, km in candidates
            if km <= within_km
        )
        expected += [
            (location_id, rank, neighbor_id, km)
            for rank, (_, neighbor_id, km) in enumerate(in_range[:count], 1)
        ]
    assert_same_rows(
        find_nearest_neighbors(locations(*sites), count, within_km), expected
    )


def test_neighbor_search_avoids_all_pairs_comparison_in_dense_cluster():
    point = to_cartesian(F.col("latitude"), F.col("longitude"))
    sites_df = locations(*make_dense_cluster(4000, 1)).withColumns(
        {"point": point, "spot_rank": F.lit(1)}
    )
    assert _find_candidate_neighbors(sites_df, 6, 100.0).count() < 4000**2 / 12


@pytest.mark.parametrize("seed, link_km", [(1, 5.0), (2, 0.01)])
def test_colocated_groups(seed, link_km):
    sites = make_clustered_sites(seed)
    ids = [site["location_id"] for site in sites]
    groups = reference_components(
        ids,
        (
            (ids[i], ids[j])
            for i, j in np.argwhere(pairwise_distances(sites) <= link_km)
        ),
    )
    expected = [
        (location_id, min(group), len(group)) for location_id, group in groups.items()
    ]
    assert_same_rows(cluster_colocated_sites(locations(*sites), link_km), expected)


def test_connected_components_handles_long_chains_and_hubs_across_batches(
    spark_setting,
):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    nodes = random.Random(5).sample(range(-500, 500), 400)
    chain = nodes[:200]
    spokes = nodes[200:300]
    pairs = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(spokes), spoke) for spoke in spokes),
        *zip(pairs[::2], pairs[1::2]),
    ]
    components_df = connected_components(
        make_df(
            ({"a": a, "b": b} for a, b in edges * 2), {"a": "bigint", "b": "bigint"}
        )
    )
    roots = {
        node: min(component)
        for node, component in reference_components(nodes, edges).items()
    }
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
