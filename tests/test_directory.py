"""Test proximity, linkage and regions against brute force. Low thresholds trigger skew handling on small inputs."""

from itertools import combinations

import numpy as np
import pytest

from taplake.operators import linkage, proximity, regions, similarity
from taplake.operators.components import connected_components, label_components
from taplake.plans import directory, directory_sql
from taplake.schema import TEXT, columns
from tests.support import bag, make_df, rows, run_sql, make_snapshots


def to_unit_vectors(positions: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(positions).T
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        axis=1,
    )


def pairwise_distances_metres(positions: np.ndarray) -> np.ndarray:
    points = to_unit_vectors(positions)
    return (
        2
        * 6_371_000
        * np.arcsin(np.minimum(np.linalg.norm(points[:, None] - points, axis=2) / 2, 1))
    )


def key(number: int) -> str:
    return f"{number:04d}"


def located(spark, positions):
    listings = [
        {"id_brewery": key(i), "latitude": float(lat), "longitude": float(lon)}
        for i, (lat, lon) in enumerate(positions)
    ]
    return make_snapshots(spark, listings).repartition(3)


def find_components(num_nodes: int, edges) -> dict[tuple, int]:
    """Return connected components as a multiset of (key, smallest key in component, component size) rows."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return {
        (key(node), key(min(component)), len(component)): 1
        for node, component in enumerate(components)
    }


@pytest.fixture(scope="module")
def positions() -> np.ndarray:
    """Generate millimetre- to kilometre-scale clusters, some on the antimeridian, at a pole or about 500 m apart."""
    rng = np.random.default_rng(3)
    deg_per_m = np.degrees(1 / 6_371_000)
    clusters = [
        ((45, 7), 3_000),
        ((45, 7), 100),
        ((45, 7), 0.001),
        ((45.01, 7), 0),
        ((10, 180), 900),
        ((-20, 30), 30_000),
    ]
    clusters += [
        ((5, 5), 10),
        ((5 + 515 * deg_per_m, 5), 10),
        ((6, 6), 10),
        ((6 + 521 * deg_per_m, 6), 10),
    ]
    points = np.concatenate(
        [
            centre + rng.uniform(-width, width, (40, 2)) * deg_per_m
            for centre, width in clusters
        ]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return np.concatenate(
        [points, [(90, 0), (90, 77), (89.999, -100), (-60, 180), (-60, -180)]]
    )


@pytest.mark.parametrize("crowd", [proximity.DENSE_CUBE_THRESHOLD, 30])
def test_nearest_neighbors_match_brute_force(spark, positions, crowd):
    distances = pairwise_distances_metres(positions)
    np.fill_diagonal(distances, np.inf)
    actual = proximity.find_nearest_neighbors(
        located(spark, positions), crowd=crowd
    ).collect()
    assert sorted(row["id_brewery"] for row in actual) == [
        key(i) for i in range(len(positions))
    ]
    for brewery_id, neighbor_id, distance in actual:
        nearest = distances[int(brewery_id)].min()
        if nearest > 2_000:
            assert (neighbor_id, distance) == (None, None)
        else:
            assert (
                distance,
                distances[int(brewery_id), int(neighbor_id)],
            ) == pytest.approx((nearest, nearest), abs=5e-6)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_nearest_brewery_matches_all_pairs_sql(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    nearest_sql = f"""
        SELECT id_brewery, min(metres) FROM ({directory_sql.LOCATED_LISTINGS})
        LEFT JOIN ({directory_sql.NEARBY_PAIRS}) ON a = id_brewery GROUP BY id_brewery
    """
    actual = dict(
        rows(directory.nearest_brewery(spark, data_dir), "id_brewery", "distance_m")
    )
    assert actual == pytest.approx(dict(rows(run_sql(nearest_sql, data_dir))), abs=1e-6)


@pytest.mark.parametrize("crowd", [proximity.DENSE_CELL_THRESHOLD, 0])
def test_districts_match_brute_force(spark, positions, crowd):
    expected = find_components(
        len(positions), zip(*np.nonzero(pairwise_distances_metres(positions) <= 500))
    )
    assert (
        bag(proximity.cluster_districts(located(spark, positions), crowd=crowd))
        == expected
    )


def test_connected_components_merges_long_chains_and_hubs_over_multiple_passes(spark):
    node_ids = np.random.default_rng(1).permutation(600).tolist()
    edges = [
        *zip(node_ids[:300], node_ids[1:300]),
        *[(node_ids[300], neighbor) for neighbor in node_ids[300:550]],
        (node_ids[560], node_ids[561]),
    ] * 2
    edges_df = make_df(
        spark, columns(a=TEXT, b=TEXT), [{"a": key(a), "b": key(b)} for a, b in edges]
    )
    nodes_df = make_df(
        spark, columns(node=TEXT), [{"node": key(i)} for i in range(600)]
    )
    components_df = connected_components(nodes_df, "node", edges_df, edges_per_merge=20)
    assert bag(
        label_components(components_df, "node", "first", "size")
    ) == find_components(600, edges)


def test_linkage_ignores_contacts_shared_by_more_than_twenty_ids(spark):
    listings = [
        {"id_brewery": key(i), "phone": "(1)" if i < 20 else "2"} for i in range(41)
    ]
    assert bag(
        linkage.cluster_by_contact(make_snapshots(spark, listings)), "cluster_size"
    ) == {(20,): 20, (1,): 21}


def test_tiled_name_similarity_join_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    stems = [
        "".join(rng.choice(list("abcdefg "), size)).strip() + "x"
        for size in (3, 5, 9, 14, 20, 30, 45, 80, 150, 400)
    ]
    names = [
        stem[: len(stem) - rng.integers(len(stem) // 4 + 1)]
        + rng.choice(["", "y", "yz"])
        for stem in stems
        for _ in range(14)
    ]
    names = [" ".join(name.split()) for name in names] + ["aaa", "aaaa", "aaab"]
    trigrams = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    expected = {
        (key(a), key(b)): len(trigrams[a] & trigrams[b])
        / len(trigrams[a] | trigrams[b])
        for a, b in combinations(range(len(names)), 2)
        if trigrams[a]
        and 5 * len(trigrams[a] & trigrams[b]) >= 4 * len(trigrams[a] | trigrams[b])
    }
    listings_df = make_snapshots(
        spark,
        [
            {"id_brewery": key(i), "name_brewery": name, "name_state": "s"}
            for i, name in enumerate(names)
        ],
    )
    actual = similarity.find_similar_names(listings_df, rows_per_tile=3).collect()
    assert len(actual) == len(expected) > 200
    assert {(a, b): jaccard for a, b, _, jaccard in actual} == expected


def check_regions(result, positions: dict[str, tuple], expected_regions: int) -> None:
    assert sorted(row[0] for row in result) == sorted(positions)
    centroids = sorted({tuple(row[1:]) for row in result})
    assert [centroid[0] for centroid in centroids] == list(range(expected_regions))
    points = to_unit_vectors(np.array([positions[row[0]] for row in result]))
    labels = np.array([row[1] for row in result])
    sq_distances = (
        (points[:, None] - to_unit_vectors(np.array(centroids)[:, 1:])) ** 2
    ).sum(axis=2)
    costs = sq_distances[np.arange(len(points)), labels]

    def min_cost(cluster: np.ndarray) -> float:
        return (
            (cluster - cluster.sum(axis=0) / np.linalg.norm(cluster.sum(axis=0))) ** 2
        ).sum()

    assert np.allclose(costs, sq_distances.min(axis=1), rtol=1e-6, atol=1e-22)
    assert (
        0.99 * costs.sum()
        <= sum(min_cost(points[labels == region]) for region in range(expected_regions))
        + 1e-22
    )
    assert costs.sum() <= min_cost(points) / 5 + 1e-22


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_market_regions_converge_to_compact_clusters(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    listings = run_sql(
        f"SELECT id_brewery, latitude, longitude FROM ({directory_sql.LOCATED_LISTINGS})",
        data_dir,
    ).to_pylist()
    positions = {
        row["id_brewery"]: (row["latitude"], row["longitude"]) for row in listings
    }
    num_distinct = len(
        np.unique(
            to_unit_vectors(np.array(list(positions.values()))).round(12) + 0, axis=0
        )
    )
    check_regions(
        directory.market_regions(spark, data_dir).collect(),
        positions,
        min(20, num_distinct),
    )


def test_regions_split_dense_cluster_with_distant_outlier_regardless_of_partitioning(
    spark,
):
    points = np.concatenate(
        [(45, 7) + np.random.default_rng(4).normal(0, 0.001, (300, 2)), [(-45, -170)]]
    )
    results = [
        sorted(regions.market_regions(located(spark, points).repartition(n)).collect())
        for n in (1, 5)
    ]
    assert results[0] == results[1]
    check_regions(
        results[0], {key(i): tuple(position) for i, position in enumerate(points)}, 20
    )
