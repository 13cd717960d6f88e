"""Running aggregates over groups too large for one task.

A window sends a whole group to one task, which fails for a region or for a heavily skewed branch.
Here the rows are range-partitioned into slices of about equal size. A window runs within each
slice, and a group that spans slices is offset by the aggregate of its preceding slices.
The rows are shuffled once, into their slices. After that only per-slice totals are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.scratch import materialize_bucketed

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups. Each chained method adds a column; ``rows`` gives the result."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition the rows into slices.

        Ties are broken by input partition ID, so even many identical rows are spread out. Spark
        picks the range bounds by sampling, so the slices are materialized: every later step, and
        every retry, must see the same ones.
        """
        tagged = df.withColumn(_SLICE, F.spark_partition_id())
        repartitioned = tagged.repartitionByRange(*keys, *order_by, _SLICE)
        sliced = repartitioned.withColumn(_SLICE, F.spark_partition_id())
        return cls(materialize_bucketed(sliced, _SLICE), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def row_number(self, output_col: str) -> OrderedGroups:
        """Number each group's rows from 1, without gaps."""
        return self.running_sum(output_col, F.lit(1))

    def running_sum(self, output_col: str, value: Column) -> OrderedGroups:
        """Sum a value over the group's rows up to and including each row."""
        return self._running(
            output_col, F.sum, value, _add_skipping_null, Window.currentRow
        )

    def max_before(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the maximum value over the group's preceding rows.

        For a struct that starts with the ordering columns, that is the previous row.
        """
        return self._running(output_col, F.max, value, F.greatest, -1)

    def min_before(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the minimum value over the group's preceding rows."""
        return self._running(output_col, F.min, value, F.least, -1)

    def _running(
        self,
        output_col: str,
        aggregate: Callable[[Column], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> OrderedGroups:
        slice_key = F.struct(*self.keys, _SLICE)
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            self.sliced.groupBy(*self.keys, _SLICE)
            .agg(aggregate(value).alias("_total"))
            .select(
                slice_key.alias("_part"),
                aggregate(F.col("_total")).over(preceding_slices).alias("_carried"),
            )
            .filter(F.col("_carried").isNotNull())
        )
        slice_window = (
            Window.partitionBy(*self.keys, _SLICE)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        # Only a slice's first group can start earlier, so at most one row per slice is broadcast.
        result = (
            self.sliced.withColumn(output_col, aggregate(value).over(slice_window))
            .join(F.broadcast(offsets), slice_key == F.col("_part"), "left")
            .withColumn(output_col, combine(F.col(output_col), F.col("_carried")))
        )
        return replace(self, sliced=result.drop("_part", "_carried"))


def _add_skipping_null(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)
