"""Lloyd's k-means on embeddings, using integer arithmetic so results are independent of row order.

Each iteration is one scan. Each task assigns its vectors with ``CentroidSearch`` and emits one
partial sum per centroid, so vectors are never shuffled and skewed cluster sizes add no cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from stockflow.llm.arrays import run_start_mask
from stockflow.llm.centroid_search import MAX_NORM, CentroidSearch
from stockflow.llm.tasks import Batches, map_batches, create_local_table
from stockflow.scratch import materialize

# Every task holds all centroids in memory; this limit caps them at 128 MB.
MAX_COMPONENTS = 1 << 24
_COMPONENTS_PER_BATCH = 1 << 18
_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_CENTROID_SCHEMA = "cluster int, centroid array<long>, size long, inertia long"


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for fitting ``clusters`` centroids of size ``dimensions`` in ``passes`` iterations.

    Each component ``x`` is quantized to ``floor(scale * x)``. The initial centroids are the first
    vectors when ordered by the SHA-256 of ``seed:key``.
    """

    clusters: int
    dimensions: int
    passes: int = 10
    scale: float = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions) < 1:
            raise ValueError("There must be a cluster and a dimension at least")
        if self.clusters * self.dimensions > MAX_COMPONENTS:
            raise ValueError(
                f"The centroids may have {MAX_COMPONENTS} components in all"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    ``members`` has each vector's key, ``cluster`` and squared ``distance``. ``centroids`` has each
    ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (the sum of squared distances).
    ``inertia`` is the total over all clusters. A sum that overflows 64 bits is null.
    """

    members: DataFrame
    centroids: DataFrame
    inertia: int | None


def cluster_vectors(
    embeddings: DataFrame,
    config: KMeansConfig,
    key: str = "vec_id",
    vector: str = "embedding",
) -> ClusteringResult:
    """Fit k-means and assign each vector to its nearest final centroid.

    Ties go to the lowest cluster ID. Each centroid is updated to the floored mean of its vectors,
    or left unchanged if its cluster is empty. With fewer vectors than clusters there is one
    centroid per vector, so empty input returns no rows.

    A vector is dropped if it is null, has the wrong dimension, or has a null or non-finite
    component. If its scaled norm exceeds ``MAX_NORM``, its distances would overflow 64 bits, so it
    gets a null cluster and distance and does not affect the centroids. Duplicate rows all count.
    During initialization, null keys sort last and rows with the same key are ordered by their
    components. Other columns are ignored, regardless of name.
    """
    points_df = materialize(_quantize_vectors(embeddings, config, key, vector))
    valid_df = points_df.filter(F.col("point").isNotNull())
    centroids = _init_centroids(valid_df, config)
    for _ in range(config.passes):
        prev_centroids, centroids = centroids, _update_centroids(valid_df, centroids)
        if np.array_equal(prev_centroids, centroids):
            break

    member_schema = StructType([points_df.schema["key"]]).add("cluster", IntegerType())
    assign = partial(_assign_clusters, centroids)
    assigned_df = materialize(
        map_batches(valid_df, assign, member_schema.add("distance", LongType()))
    )
    totals_df = assigned_df.groupBy("cluster").agg(
        F.count("*"), F.sum(F.col("distance").cast(_EXACT_DECIMAL_TYPE))
    )
    totals = {
        cluster_id: (size, int(inertia))
        for cluster_id, size, inertia in totals_df.collect()
    }
    centroid_rows = [
        (cluster_id, centroid, size, _long_or_none(inertia))
        for cluster_id, centroid in enumerate(centroids.tolist())
        for size, inertia in [totals.get(cluster_id, (0, 0))]
    ]
    overflow_df = points_df.filter(F.col("point").isNull()).select("key")
    return ClusteringResult(
        assigned_df.unionByName(
            overflow_df, allowMissingColumns=True
        ).withColumnRenamed("key", key),
        create_local_table(embeddings.sparkSession, centroid_rows, _CENTROID_SCHEMA),
        _long_or_none(sum(inertia for _, inertia in totals.values())),
    )


def _quantize_vectors(
    embeddings: DataFrame, config: KMeansConfig, key: str, vector: str
) -> DataFrame:
    """Return each valid vector's ``key`` and integer ``point`` (null if its norm is too large)."""

    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    values = F.col(vector).cast("array<double>")
    valid_df = embeddings.filter(
        (F.size(vector) == config.dimensions) & F.forall(values, is_finite)
    )
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
    point = F.transform(values, lambda x: F.floor(x * config.scale).cast("int"))
    within_max_norm = norm * abs(config.scale) <= MAX_NORM
    return valid_df.select(
        F.col(key).alias("key"), F.when(within_max_norm, point).alias("point")
    )


def _init_centroids(points_df: DataFrame, config: KMeansConfig) -> np.ndarray:
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("key").cast("string")), 256
    )
    sorted_df = points_df.select(seeded_hash.alias("draw"), "point").orderBy(
        F.asc_nulls_last("draw"), "point"
    )
    initial_points = [row.point for row in sorted_df.take(config.clusters)]
    return np.array(initial_points, np.int64).reshape(-1, config.dimensions)


def _update_centroids(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    partial_sums_df = map_batches(
        points_df,
        partial(_sum_by_cluster, centroids),
        "cluster long, size long, sums array<long>",
    )
    total = F.sum(F.col("col").cast(_EXACT_DECIMAL_TYPE))
    size = F.sum("size")
    floored_mean = F.call_function("div", total - F.pmod(total, size), size)
    components_df = (
        partial_sums_df.select("cluster", "size", F.posexplode("sums"))
        .groupBy("cluster", "pos")
        .agg(floored_mean)
    )
    clusters, positions, values = (
        column.to_numpy() for column in components_df.toArrow().columns
    )
    new_centroids = centroids.copy()
    new_centroids[clusters, positions] = values
    return new_centroids


def _sum_by_cluster(centroids: np.ndarray, batches: Batches) -> Batches:
    search = CentroidSearch(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    sums = np.zeros_like(centroids)
    for _, vectors in _iter_matrices(batches, centroids.shape[1]):
        clusters = search.nearest(vectors).clusters
        order = np.argsort(clusters)
        starts = np.flatnonzero(run_start_mask(clusters[order]))
        sums[clusters[order[starts]]] += np.add.reduceat(
            vectors[order], starts, dtype=np.int64
        )
        sizes += np.bincount(clusters, minlength=len(sizes))
    if len(non_empty := np.flatnonzero(sizes)):
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": list(sums[non_empty]),
            }
        )


def _assign_clusters(centroids: np.ndarray, batches: Batches) -> Batches:
    search = CentroidSearch(centroids)
    for keys, vectors in _iter_matrices(batches, centroids.shape[1]):
        clusters, distances, _ = search.nearest(vectors)
        yield pa.record_batch({"key": keys, "cluster": clusters, "distance": distances})


def _iter_matrices(
    batches: Batches, dimensions: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    chunk_size = max(_COMPONENTS_PER_BATCH // dimensions, 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk["key"], chunk["point"].flatten().to_numpy().reshape(
                -1, dimensions
            )


def _long_or_none(total: int) -> int | None:
    return total if total < 1 << 63 else None
