"""Predicates for partition pruning and Parquet data skipping."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stockflow.functions.text import sql_string
from stockflow.schemas import INT
from stockflow.sources.layout import Layout

Query = Callable[[DataFrame], DataFrame]

MAX_RANGES = 64
MAX_IN_LIST_KEYS = 2_000
# Gives a false positive rate of about 2% per row group for the largest IN list.
_BLOOM_FILTER_FPP = 0.00001
# Number of trailing characters in which the keys of one range may differ, from all to none.
_SUFFIX_LENGTHS = (2**30, 24, 16, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0)
_DATE_BOUND_PATTERN = re.compile(
    r"\((?:\w+\.)*(\w+) ([<>]?)=? (?:DATE|TIMESTAMP_NTZ) '((?!0000)\d{4}-\d\d-\d\d)[ \d:.]*'\)"
)


def bloom_filter_options(key_column: str) -> dict[str, object]:
    """Return writer options for a Bloom filter on a column, sized adaptively per row group."""
    return {
        f"parquet.bloom.filter.enabled#{key_column}": True,
        f"parquet.bloom.filter.fpp#{key_column}": _BLOOM_FILTER_FPP,
        f"parquet.bloom.filter.candidates.number#{key_column}": 10,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches all keys in a single-column DataFrame.

    Keys are grouped by common prefix into at most ``MAX_RANGES`` ranges. IDs increase over time, so
    file and page statistics can skip the data between an outlying old ID and the new ones. Up to
    ``MAX_IN_LIST_KEYS`` keys also go into an IN list, so Bloom filters can locate scattered keys.
    """
    (key_column,) = keys_df.columns
    key = F.col(key_column)
    key_string = F.col(key_column).cast("string")
    ranges_df = (
        keys_df.dropna()
        .select(key, F.explode(F.lit(list(_SUFFIX_LENGTHS))).alias("_differing"))
        .groupBy(
            "_differing", F.left(key_string, F.length(key_string) - F.col("_differing"))
        )
        .agg(F.min(key), F.max(key))
    )
    # Keys that fit in an IN list produce fewer ranges than this across all suffix lengths.
    row_limit = len(_SUFFIX_LENGTHS) * MAX_IN_LIST_KEYS + 1
    coarsest_ranges = ranges_df.orderBy(F.desc("_differing")).take(row_limit)
    ranges_by_suffix_length = defaultdict(list)
    for suffix_length, _, low, high in coarsest_ranges:
        ranges_by_suffix_length[suffix_length].append((low, high))
    finest_ranges = []
    for ranges in ranges_by_suffix_length.values():
        if len(ranges) > MAX_RANGES:
            break
        finest_ranges = ranges
    range_predicate = _any_of(
        [
            key == low if low == high else key.between(low, high)
            for low, high in finest_ranges
        ]
    )
    in_list_keys = [
        full_key
        for suffix_length, full_key, *_ in coarsest_ranges
        if suffix_length == 0
    ]
    if (
        len(coarsest_ranges) < row_limit
        and MAX_RANGES < len(in_list_keys) <= MAX_IN_LIST_KEYS
    ):
        return range_predicate & _build_in_predicate(
            keys_df.schema[key_column], in_list_keys
        )
    return range_predicate


def infer_date_range(
    spark: SparkSession, layout: Layout, query: Query
) -> tuple[date, date] | None:
    """Return the inclusive date range that a query needs, or ``None`` if it is unbounded.

    Spark does not know that the partition date is derived from a timestamp. The query is therefore
    planned against a placeholder with no files, to see which bounds on that column reach the scans.
    """
    marker_column = f"stand_in_{uuid4().hex}"
    placeholder_df = spark.read.schema(
        StructType([*layout.schema]).add(marker_column, INT)
    ).parquet()
    plan = (
        query(placeholder_df.drop(marker_column).alias(layout.name))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    date_ranges = [
        _parse_date_bounds(layout.date_column, predicates)
        for predicates in _extract_scan_predicates(plan, marker_column)
    ]
    start_date = min((start for start, _ in date_ranges), default=date.min)
    end_date = max((end for _, end in date_ranges), default=date.max)
    return (
        None
        if (start_date, end_date) == (date.min, date.max)
        else (start_date, end_date)
    )


def _build_in_predicate(field: StructField, values: Sequence[str]) -> Column:
    """Build an IN predicate as SQL, since ``isin`` would make one JVM call per value."""
    literals = (
        f"CAST({sql_string(value)} AS {field.dataType.simpleString()})"
        for value in values
    )
    return F.expr(f"`{field.name}` IN ({', '.join(literals)})")


def _any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR in a balanced tree to avoid deep recursion in the planner."""
    if len(predicates) < 2:
        return predicates[0] if predicates else F.lit(False)
    mid = len(predicates) // 2
    return _any_of(predicates[:mid]) | _any_of(predicates[mid:])


def _extract_scan_predicates(
    plan: JavaObject, marker_column: str, parent_predicates: Sequence[str] = ()
) -> Iterator[list[str]]:
    """Yield the parent filter's predicates, as SQL, for each scan that has the marker column."""
    children = _items(plan.children())
    if not children and marker_column in plan.schema().json():
        yield list(parent_predicates)
    constraints = (
        _items(plan.constraints().toSeq()) if plan.nodeName() == "Filter" else []
    )
    # In SQL a struct field looks like a qualified column, so keep only direct column references.
    column_predicates = [
        constraint.sql() for constraint in constraints if constraint.height() == 2
    ]
    for child in children:
        yield from _extract_scan_predicates(child, marker_column, column_predicates)
    for subquery in _items(plan.subqueries()):
        yield from _extract_scan_predicates(subquery, marker_column)


def _items(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _parse_date_bounds(column: str, predicates: Sequence[str]) -> tuple[date, date]:
    bounds = [
        match.groups()
        for match in map(_DATE_BOUND_PATTERN.fullmatch, predicates)
        if match
    ]
    column_bounds = [
        (op, date.fromisoformat(day)) for name, op, day in bounds if name == column
    ]
    return (
        max((day for op, day in column_bounds if op != "<"), default=date.min),
        min((day for op, day in column_bounds if op != ">"), default=date.max),
    )
