"""Test pruned centroid search and distributed k-means against a pure-Python integer reference."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from stockflow.llm import queries
from stockflow.llm.centroid_search import MAX_NORM, CentroidSearch
from stockflow.llm.clustering import KMeansConfig, cluster_vectors
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def nearest(point, centroids):
    distances = (
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    )
    return min(enumerate(distances), key=lambda candidate: candidate[1])


def reference_k_means(rows, config):
    def sampling_key(row):
        vec_id, point = row
        return (
            vec_id is None,
            sha256(f"{config.seed}:{vec_id}".encode()).hexdigest(),
            point,
        )

    points = [
        (vec_id, [floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == config.dimensions
        if all(x is not None and isfinite(x) for x in vector)
    ]
    centroids = [
        point for _, point in sorted(points, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.passes):
        members = [[] for _ in centroids]
        for _, point in points:
            members[nearest(point, centroids)[0]].append(point)
        centroids = [
            [sum(values) // len(cluster_points) for values in zip(*cluster_points)]
            or centroid
            for cluster_points, centroid in zip(members, centroids)
        ]
    return [(vec_id, *nearest(point, centroids)) for vec_id, point in points], centroids


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
@pytest.mark.parametrize(
    ("centre", "spread"), [(0, 2), (0, 50), (MAX_NORM // 9, 2), (0, 10**8)]
)
def test_pruned_search_matches_brute_force(dimensions, centre, spread):
    rng = np.random.default_rng(dimensions)
    vectors, centroids = (
        centre + rng.integers(-spread, spread + 1, (count, dimensions))
        for count in (400, 30)
    )
    result = CentroidSearch(centroids).nearest(vectors.astype(np.int32))
    expected = [nearest(vector, centroids.tolist()) for vector in vectors.tolist()]
    assert list(zip(result.clusters, result.distances)) == expected


@pytest.mark.parametrize(
    "shape", [[1] * 8, [1, -1] * 4], ids=["by mean", "by deviation"]
)
def test_each_lower_bound_prunes_distance_computations(shape):
    centroids = np.arange(100)[:, None] * 10 * shape
    result = CentroidSearch(centroids).nearest(
        centroids[:3] + np.eye(8, dtype=int)[0] * -1
    )
    assert result.clusters.tolist() == [0, 1, 2]
    assert result.measured <= 6


@pytest.mark.parametrize("count", [0, 3, 200])
def test_handles_invalid_duplicate_and_tied_vectors(spark, count):
    rng = np.random.default_rng(0)
    rows = [(n % 150, (rng.integers(-4, 4, 3) / 8).tolist()) for n in range(count)]
    rows += [*rows[:5], *((None, vector) for _, vector in rows[:1])]
    rows += enumerate(
        [None, [], [1.0, 2.0], [0.0] * 4, [0.0, None, 0.0], [nan] * 3, [-inf] * 3]
    )
    config = KMeansConfig(clusters=12, dimensions=3, passes=4, scale=4)
    result = cluster_vectors(create_embeddings_df(spark, rows).repartition(4), config)
    members, centroids = reference_k_means(rows, config)
    assert_same_rows(result.members, members)
    assert [row.centroid for row in result.centroids.collect()] == centroids
    assert sum(row["size"] for row in result.centroids.collect()) == len(members)
    assert result.inertia == sum(distance for _, _, distance in members)


def test_int64_overflow_returns_null(spark):
    rows = [(n, [(-1.0) ** n * MAX_NORM]) for n in range(10)] + [(10, [1e300])]
    result = cluster_vectors(
        create_embeddings_df(spark, rows), KMeansConfig(1, 1, scale=1)
    )
    assert_same_rows(
        result.members, [*((n, 0, MAX_NORM**2) for n in range(10)), (10, None, None)]
    )
    assert result.centroids.collect() == [(0, [0], 10, None)]
    assert result.inertia is None


def test_sample_embedding_clusters_match_reference(spark, sample_folder):
    rows = queries.read_table(spark, sample_folder, "embeddings")[
        "vec_id", "embedding"
    ].collect()
    members, centroids = reference_k_means(rows, queries.TOPICS)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertias = [
        sum(row[2] for row in members if row[1] == cluster_id)
        for cluster_id in range(16)
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    result = queries.cluster_embeddings(spark, sample_folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert_same_rows(result, expected)


def test_rejects_centroids_too_large_for_one_task():
    with pytest.raises(ValueError, match="components"):
        KMeansConfig(clusters=10**6, dimensions=768)
