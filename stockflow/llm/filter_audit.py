"""Measure how corpus filters overlap and what each would remove at each position in the pipeline.

The corpus is scanned once and aggregated to a row count per combination of failed filters. These
counts determine the rows removed along every edge of the lattice of filter subsets. Each step of
any filter order is one such edge, and a filter's Shapley value is the sum over its edges, each
weighted by the number of paths into it times the number of paths out of it. No order is executed.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.order_lattice import OrderLattice
from stockflow.llm.tasks import (
    BROADCAST_ROWS,
    ColumnOrName,
    create_local_table,
    text_or_empty,
)
from stockflow.operators.joins import lookup
from stockflow.scratch import materialize

_EDGE_SCHEMA = "state int, filter string, bit int, reaching long, leaving long"
_STEP_SCHEMA = "filter_order string, step int, state int, filter string"


@dataclass(frozen=True)
class DuplicateFilter:
    """Filter that fails a row if a row with a smaller key, in any part, has the same ``text``.

    The other row counts even if another filter removes it. Null is treated as the empty string.
    """

    text: ColumnOrName = "text"


@dataclass(frozen=True)
class Labels:
    """Label rows keyed by document, and a predicate on them for each label kind to track.

    A document has a kind if any of its label rows matches. Documents may be unlabelled.
    """

    rows: DataFrame
    kinds: Mapping[str, Column]


@dataclass(frozen=True)
class AuditResult:
    """Audit metrics. ``edges`` has one row per ``part`` and lattice edge, with these ``measures``:

    - ``kept``: documents remaining after the edge's filter;
    - ``removed``: documents the filter removes, and ``KIND_lost``: those of each label kind;
    - ``redundant``: documents that fail the filter but were already removed;
    - ``unique_fails``: documents that fail only this filter;
    - ``shapley``: documents the filter removes, summed over all orders.
    """

    edges: DataFrame
    lattice: OrderLattice
    measures: Sequence[str]

    def contributions(self) -> DataFrame:
        """Return ``fails``, ``unique_fails`` and ``shapley_value`` for each part and filter.

        The Shapley value is the mean rows removed over all orders. A part's values sum to the
        total number of rows removed from it.
        """
        return self.edges.groupBy("part", "filter").agg(
            F.max(F.col("removed") + F.col("redundant")).alias("fails"),
            F.max("unique_fails").alias("unique_fails"),
            (F.max("shapley") / self.lattice.order_count).alias("shapley_value"),
        )

    def steps(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return the measures per ``part``, ``filter_order`` and 1-based ``step``.

        Defaults to all orders. Raises if there are more than ``BROADCAST_ROWS`` steps, so pass
        ``orders`` explicitly for more than seven filters.
        """
        path_steps = (
            (separator.join(order), step, state, name)
            for order in (self.lattice.orders() if orders is None else orders)
            for step, (state, name) in enumerate(self.lattice.path(order), 1)
        )
        step_rows = list(islice(path_steps, BROADCAST_ROWS + 1))
        if len(step_rows) > BROADCAST_ROWS:
            raise ValueError(
                f"These orders have more than {BROADCAST_ROWS} steps; name fewer"
            )
        steps_df = F.broadcast(
            create_local_table(self.edges.sparkSession, step_rows, _STEP_SCHEMA)
        )
        joined_df = self.edges.join(steps_df, ["state", "filter"])
        return joined_df.select("part", "filter_order", "step", *self.measures)


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    part: ColumnOrName = "lang",
    labels: Labels | None = None,
    before: Iterable[tuple[str, str]] = (),
    key: str = "doc_id",
) -> AuditResult:
    """Audit named filters within each ``part`` of a corpus.

    Each filter is a predicate that is true for failing documents; at most one may instead be a
    ``DuplicateFilter``. Each pair in ``before`` requires its first filter to run before its second.

    A null predicate passes, and a null part becomes the empty string. All rows are counted,
    including duplicates. Rows tied for a text's minimum key all pass ``DuplicateFilter``, as do
    rows with a null key, which also have no labels. Empty input gives empty output. Other columns
    are ignored regardless of name. Text is never shuffled, so a very long text uses only the memory
    needed to evaluate the predicates.
    """
    lattice = OrderLattice(list(filters), before)
    kinds = list(labels.kinds if labels else ())
    patterns_df = _count_failure_patterns(
        documents, filters, lattice.bits, part, labels, key
    )

    failed_mask, bit = F.col("failed"), F.col("bit")
    present = failed_mask.bitwiseAND(F.col("state")) == 0
    fails = failed_mask.bitwiseAND(bit) != 0
    conditions = {
        "kept": present & ~fails,
        "removed": present & fails,
        "redundant": ~present & fails,
        "unique_fails": failed_mask == bit,
    }
    for index, kind in enumerate(kinds):
        conditions[f"{kind}_lost"] = (
            present & fails & (F.getbit("kinds", F.lit(index)) == 1)
        )
    sums = (
        F.sum(F.when(c, F.col("rows")).otherwise(0)).alias(n)
        for n, c in conditions.items()
    )

    # Safe to broadcast: MAX_FILTERS limits the lattice to 24,576 edges.
    edges_df = F.broadcast(
        create_local_table(documents.sparkSession, lattice.edges, _EDGE_SCHEMA)
    )
    exploded_df = patterns_df.withColumn("filter", F.explode(F.lit(list(filters))))
    weighted_removals = F.col("reaching") * F.col("removed") * F.col("leaving")
    measures_df = (
        exploded_df.join(edges_df, "filter")
        .groupBy("part", "filter", "state", "reaching", "leaving")
        .agg(*sums)
        .withColumn(
            "shapley",
            F.sum(weighted_removals).over(Window.partitionBy("part", "filter")),
        )
    )
    return AuditResult(materialize(measures_df), lattice, [*conditions, "shapley"])


def _count_failure_patterns(
    documents: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    bits: Mapping[str, int],
    part: ColumnOrName,
    labels: Labels | None,
    key: str,
) -> DataFrame:
    """Count ``rows`` per ``part``, ``failed`` filter bitmask and label ``kinds`` bitmask."""
    conditions = {
        bits[name]: rule for name, rule in filters.items() if isinstance(rule, Column)
    }
    dedup_filters = {
        bits[name]: rule
        for name, rule in filters.items()
        if isinstance(rule, DuplicateFilter)
    }
    if len(dedup_filters) > 1:
        raise ValueError("Only one filter can be Repeats; give the others as columns")
    digests = (
        F.unhex(F.sha2(text_or_empty(rule.text), 256))
        for rule in dedup_filters.values()
    )
    flagged_df = documents.select(
        F.col(key).alias("key"),
        text_or_empty(part).alias("part"),
        _to_bitmask(conditions).alias("failed"),
        *(digest.alias("digest") for digest in digests),
    )
    labelled_df = _with_kinds(flagged_df, labels, key)
    counts_df = (
        _count_with_duplicate_bit(labelled_df, *dedup_filters)
        if dedup_filters
        else labelled_df.withColumn("rows", F.lit(1))
    )
    return counts_df.groupBy("part", "failed", "kinds").agg(F.sum("rows").alias("rows"))


def _with_kinds(flagged_df: DataFrame, labels: Labels | None, key: str) -> DataFrame:
    if labels is None:
        return flagged_df.withColumn("kinds", F.lit(0))
    mask = _to_bitmask(
        {1 << i: condition for i, condition in enumerate(labels.kinds.values())}
    )
    kinds_df = labels.rows.groupBy(F.col(key).alias("key")).agg(
        F.bit_or(mask).alias("kinds")
    )
    return lookup(flagged_df, kinds_df, ["key"]).withColumn(
        "kinds", F.zeroifnull("kinds")
    )


def _count_with_duplicate_bit(labelled_df: DataFrame, duplicate_bit: int) -> DataFrame:
    """Count rows, setting ``duplicate_bit`` where the key exceeds the minimum for the same text.

    Pre-aggregating duplicates limits each text's window partition to one row per pattern.
    """
    pattern_cols = ["digest", "part", "failed", "kinds"]
    key_counts_df = labelled_df.groupBy(*pattern_cols, "key").count()
    groups_df = key_counts_df.groupBy(*pattern_cols, F.col("key").isNull()).agg(
        F.sum("count").alias("all"),
        F.min("key").alias("key"),
        F.min_by("count", "key").alias("tie"),
    )
    key = F.col("key")
    min_key = F.min("key").over(Window.partitionBy("digest"))
    pass_count = (
        F.when(key.isNull(), F.col("all"))
        .when(key == min_key, F.col("tie"))
        .otherwise(0)
    )
    passing = F.struct("failed", F.col("first").alias("rows"))
    failing = F.struct(
        F.col("failed").bitwiseOR(duplicate_bit).alias("failed"),
        (F.col("all") - F.col("first")).alias("rows"),
    )
    return groups_df.withColumn("first", pass_count).select(
        "part", "kinds", F.inline(F.array(passing, failing))
    )


def _to_bitmask(conditions: Mapping[int, Column]) -> Column:
    bits = (
        F.when(condition, bit).otherwise(0) for bit, condition in conditions.items()
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0))
