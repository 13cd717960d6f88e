"""Select the top-ranked rows per key, pruning before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` with nulls first.

    This is an aggregation, so each task shuffles one row per key, and it also works on a stream.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_last")
    )
    return last_rows.select(*keys, "_last.*").select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark pushes the limit down to each task only up to a configured threshold. Beyond that, the
    per-task limit is applied explicitly, so no single task receives all rows of a skewed key.
    """

    def take_top_rows(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged = df.withColumn("_task", F.spark_partition_id())
        df = take_top_rows(tagged, *keys, "_task").drop("_task")
    return take_top_rows(df, *keys)
