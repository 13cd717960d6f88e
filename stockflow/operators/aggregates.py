"""High-cardinality aggregations, with nearly as many groups as rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_SHARDS_PER_TASK = 8


def aggregate_in_shards(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], num_tasks: int
) -> DataFrame:
    """Aggregate by ``keys`` across ``num_tasks`` tasks, each holding one shard of the groups.

    A plain aggregation holds every group of a file split, and then of a coalesced shuffle
    partition. Both are sized in compressed bytes, which can be millions of narrow rows, so this
    repartitions first. The first pass also groups by input partition to spread out skewed keys.

    The ``agg_exprs`` are therefore applied twice. Each must be aliased to its input column and be
    valid when reapplied to its own partial results, like sum or max.
    """
    tagged = df.withColumn("_part", F.spark_partition_id())
    partial_keys = [*keys, "_part"]
    repartitioned = tagged.repartition(
        _first_pass_tasks(df.sparkSession, num_tasks), *partial_keys
    )
    partial_aggs = repartitioned.groupBy(*partial_keys).agg(*agg_exprs)
    return partial_aggs.repartition(num_tasks, *keys).groupBy(*keys).agg(*agg_exprs)


def _first_pass_tasks(spark: SparkSession, num_tasks: int) -> int:
    """Return the first-pass task count, combining shards so the scan can stream its shuffle output.

    Above the bypass merge threshold, Spark buffers a whole split's rows to sort them.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(min(num_tasks, bypass_threshold), -(-num_tasks // _MAX_SHARDS_PER_TASK))
