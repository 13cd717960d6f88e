"""Skew-aware equi-joins for data where one key, or null, holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle, and
it never splits the right side of a left join. Most joins here read an aggregate on the right, so
they salt skewed keys explicitly. Each function first counts keys in one narrow, pre-aggregated
pass and uses a plain join if none is skewed. That job is skipped when a row count cached at write
or read time (see ``scratch``) shows that the input is small.

A key is skewed if it has more than ``HEAVY_ROWS`` rows and fills an eighth of an average task. So
there are at most eight per shuffle partition, and all of them are salted.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.scratch import get_cached_row_count, row_count
from stockflow.session import task_count

HEAVY_ROWS = 100_000
SALT_BUCKETS = 512
_SKEWED_KEYS_PER_TASK = 8
BROADCAST_ROWS = 100_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], most_rows: int | None = None
) -> DataFrame:
    """Left-join possibly skewed ``rows`` to a lookup table with at most a few rows per key.

    Salting hashes every column of ``rows``, so select only the needed ones first. ``most_rows`` is
    an optional upper bound on rows per key; if it is small enough, skew detection is skipped.
    """
    num_salts = _salt_count_by_key(rows, keys, most_rows)
    if num_salts is None:
        return rows.join(table, list(keys), "left")
    salted = rows.withColumn("_salt", _assign_salt(rows, num_salts))
    replicated = table.withColumn("_salt", _explode_salts(num_salts))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def join_dimension(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_rows: int | None = None,
) -> DataFrame:
    """Left-join a narrow dimension table, broadcasting it if small and using ``lookup`` otherwise.

    The table is counted unless it comes from ``materialize``, or the caller gives an upper bound as
    ``table_rows``.
    """
    if (row_count(table) if table_rows is None else table_rows) > BROADCAST_ROWS:
        return lookup(rows, table, keys)
    return rows.join(F.broadcast(table), list(keys), "left")


def join_repeated(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join where keys may be skewed on either side.

    A key that is skewed on the right is salted there and replicated on the left. Any other skewed
    key is salted on the left and replicated on the right.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    right, right_count = right.dropna(subset=list(keys)), get_cached_row_count(right)
    left_salts = _salt_count_by_key(left, keys)
    right_salts = _salt_count_by_key(right, keys, right_count)
    if left_salts is None and right_salts is None:
        return left.join(right, list(keys), how)
    right_salts = F.lit(1) if right_salts is None else right_salts
    left_salts = (
        F.lit(1)
        if left_salts is None
        else F.when(right_salts == 1, left_salts).otherwise(1)
    )

    def add_salt(df: DataFrame, num_salts: Column, num_replicas: Column) -> DataFrame:
        replicated = df.withColumn("_salt", _explode_salts(num_replicas))
        return replicated.withColumn(
            "_salt", F.col("_salt") + _assign_salt(df, num_salts)
        )

    salted_right = add_salt(right, right_salts, left_salts).withColumn(
        "_matched", F.lit(True)
    )
    joined = add_salt(left, left_salts, right_salts).join(
        salted_right, [*keys, "_salt"], how
    )
    # A replicated left row always matches under some salt, so drop its unmatched copies.
    return joined.filter(F.col("_matched").isNotNull() | (right_salts == 1)).drop(
        "_salt", "_matched"
    )


def _salt_count_by_key(
    rows: DataFrame, keys: Sequence[str], most_rows: int | None = None
) -> Column | None:
    """Return each key's number of salt buckets (1 unless skewed), or None if no key is skewed."""
    most_rows = get_cached_row_count(rows) if most_rows is None else most_rows
    if most_rows is not None and most_rows <= HEAVY_ROWS:
        return None
    num_tasks = task_count(rows.sparkSession)
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    skewed = key_counts.filter(F.col("_rows") > HEAVY_ROWS).orderBy(F.desc("_rows"))
    hashes_by_salt_count = defaultdict(list)
    for hashed, count in skewed.select(key_hash, "_rows").take(
        _SKEWED_KEYS_PER_TASK * num_tasks
    ):
        num_salts = SALT_BUCKETS
        while num_salts < min(count / HEAVY_ROWS, _SKEWED_KEYS_PER_TASK * num_tasks):
            num_salts *= 8
        hashes_by_salt_count[num_salts].append(hashed)
    cases = [
        F.when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def _assign_salt(rows: DataFrame, num_salts: Column) -> Column:
    # The partition ID spreads identical rows and, unlike rand(), is stable across retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
    return F.when(num_salts > 1, F.pmod(row_hash, num_salts).cast("int")).otherwise(0)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))
