"""Segment branches by weekday sales profile to help plan delivery days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.quantities import sum_or_zero
from stockflow.scratch import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
_KMEANS_RUNS = 3


def segment_branches(
    sales: DataFrame,
    output_dir: str,
    num_segments: int = 4,
    min_units: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Cluster branches by their weekday profile with k-means.

    Segments are numbered from 0 in order of their smallest branch key, and ``distance`` is the
    Euclidean distance from a branch to its segment's centroid. Centroids and segment sizes are
    written to ``output_dir/segments``.
    """
    clustered = _cluster(
        materialize(build_weekday_profiles(sales, min_units)), num_segments, seed
    )
    centroids = clustered.groupBy("cluster").agg(
        F.min("vsp").alias("first_vsp"),
        F.count("*").alias("branches"),
        *(F.avg(day).alias(day) for day in WEEKDAYS),
    )
    # There is only one row per segment, so collect_list and the broadcast below are safe.
    centroid = F.struct("first_vsp", "cluster", "branches", *WEEKDAYS)
    segments = centroids.agg(
        F.posexplode(F.sort_array(F.collect_list(centroid)))
    ).select(F.col("pos").alias("segment"), "col.*")
    segments.write.parquet(f"{output_dir}/segments")
    saved = sales.sparkSession.read.schema(segments.schema).parquet(
        f"{output_dir}/segments"
    )
    means = saved.select("cluster", "segment", F.struct(*WEEKDAYS).alias("mean"))
    squared_distance = sum((F.col(day) - F.col(f"mean.{day}")) ** 2 for day in WEEKDAYS)
    return clustered.join(F.broadcast(means), "cluster").select(
        "vsp",
        "units",
        (F.col("sat") + F.col("sun")).alias("weekend_share"),
        "segment",
        F.sqrt(squared_distance).alias("distance"),
    )


def build_weekday_profiles(sales: DataFrame, min_units: int) -> DataFrame:
    """Compute ``units`` and weekday shares, excluding returns, for branches with enough sales."""
    valid_sales = sales.filter(F.col("expense_cnt") > 0).dropna(subset=["vsp", "dt"])
    quantity = F.col("expense_cnt")
    total_units = F.sum("expense_cnt")
    shares = (
        (
            sum_or_zero(F.when(F.weekday("dt") == day_index, quantity)) / total_units
        ).alias(day)
        for day_index, day in enumerate(WEEKDAYS)
    )
    profiles = valid_sales.groupBy("vsp").agg(total_units.alias("units"), *shares)
    return profiles.filter(F.col("units") >= min_units)


def _cluster(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    # Spark's k-means fails when k exceeds the number of distinct points.
    num_clusters = profiles.select(*WEEKDAYS).distinct().limit(num_segments).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*WEEKDAYS)))
    # k-means can converge to a poor local optimum, so keep the lowest-cost model of several runs.
    models = (
        KMeans(k=num_clusters, seed=seed + run, predictionCol="cluster").fit(features)
        for run in range(_KMEANS_RUNS)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)
