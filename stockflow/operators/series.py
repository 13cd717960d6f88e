"""Window operations over daily time series.

Inputs must be pre-aggregated to a few rows per key and day. The size of a window partition is then
bounded by the date range, however many raw rows the key had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockflow.operators.joins import lookup


def cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window from a key's first row up to and including the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_days_window(key: str, date_col: str, days: int) -> WindowSpec:
    """Return a per-key window over the ``days`` calendar days before the current row's date."""
    return (
        Window.partitionBy(key).orderBy(F.unix_date(date_col)).rangeBetween(-days, -1)
    )


def with_floored_balance(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    delta: Column,
    reset: Column,
    is_reset: Column | None = None,
) -> DataFrame:
    """Add ``balance``: a running sum that starts at 0 and is floored at 0 after every row.

    Where ``is_reset`` is true, by default where ``reset`` is not null, the balance restarts from
    ``reset`` and the row's ``delta`` is ignored. Also adds ``previous_balance``, the balance of the
    preceding row. A null amount or an overflow leaves the balance null until the next reset.

    Flooring shifts all later balances, so clamping a running sum is wrong. The recursion has a
    closed form (Lindley, "The theory of queues with a single server", 1952): the running sum since
    the last reset, minus its running minimum if negative. All the windows share one shuffle.
    """
    is_reset = reset.isNotNull() if is_reset is None else is_reset
    amount = F.when(is_reset, reset).otherwise(delta)
    since_reset = cumulative_window([key, "_resets"], order_by)
    is_valid = F.min(amount.isNotNull() & F.col("_level").isNotNull()).over(since_reset)
    deficit = F.least(F.min("_level").over(since_reset), F.lit(0))
    # Equivalent to ordering by ``order_by`` alone, but avoids an extra sort.
    lag_window = Window.partitionBy(key).orderBy("_resets", *order_by)
    return (
        df.withColumn(
            "_resets",
            F.sum(is_reset.cast("int")).over(cumulative_window([key], order_by)),
        )
        .withColumn("_level", F.try_sum(amount).over(since_reset))
        .withColumn("balance", F.when(is_valid, F.try_subtract("_level", deficit)))
        .withColumn("previous_balance", F.lag("balance").over(lag_window))
        .drop("_resets", "_level")
    )


def asof_join(
    df: DataFrame,
    series: DataFrame,
    key: str,
    date_col: str,
    within_day: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Join each row to the values of its key's latest ``series`` row dated strictly before it.

    ``within_day`` orders series rows with the same date. The lookup dates are unioned with the
    series and forward-filled, which avoids joining each row to all earlier ones. For a long
    series, set ``tasks`` to control the number of partitions.
    """
    value_cols = [
        name for name in series.columns if name not in (key, date_col, *within_day)
    ]
    lookup_dates = df.select(key, date_col).dropna().distinct()
    observations = series.dropna(subset=[key, date_col]).select(
        key, date_col, *within_day, F.struct(*value_cols).alias("_values")
    )
    has_values = F.col("_values").isNotNull()
    latest = F.last("_values", ignorenulls=True).over(
        cumulative_window([key], [date_col, has_values, *within_day])
    )
    merged = observations.unionByName(lookup_dates, allowMissingColumns=True)
    forward_filled = (
        (merged.repartition(tasks, key) if tasks else merged)
        .withColumn("_latest", latest)
        .filter(~has_values)
        .select(key, date_col, "_latest.*")
    )
    return lookup(df, forward_filled, [key, date_col])


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    starts_run: Column,
    output_col: str,
) -> DataFrame:
    """Number each key's runs of consecutive rows from 1.

    ``starts_run`` usually compares a row with the previous one. That comparison is null on the
    first row, so null also starts a run.
    """
    flagged = df.withColumn(output_col, F.coalesce(starts_run, F.lit(True)).cast("int"))
    return flagged.withColumn(
        output_col, F.sum(output_col).over(cumulative_window(keys, order_by))
    )
