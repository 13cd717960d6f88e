"""Test the ordered, series, ranking, graph and similarity operators against plain Python results."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.operators.graphs import connected_components, follow_links
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.ranking import last_per_key, top_per_key
from stockflow.operators.series import asof_join, with_floored_balance
from stockflow.operators.similarity import find_similar_texts
from tests.builders import configured, get_query_plan
from tests.compare import assert_same_rows

STEP_STRATEGY = st.tuples(
    st.integers(-50, 50), st.none() | st.none() | st.integers(-10, 60)
)
KEY_STRATEGY = st.sampled_from(["a", "b", None])
DAY_STRATEGY = st.none() | st.integers(0, 6).map(
    lambda days: date(2020, 1, 1) + timedelta(days)
)


@given(
    st.lists(st.lists(STEP_STRATEGY, min_size=3, max_size=30), min_size=5, max_size=20)
)
@example([[(-5, None), (3, None), (9, -2), (4, None)], [(7, 0), (-1, None), (1, None)]])
def test_floored_balance_matches_recurrence(spark, histories):
    steps, expected = [], []
    for key, history in enumerate(histories):
        balance = None
        for position, (change, reset) in enumerate(history):
            previous = balance
            balance = max(0, (previous or 0) + change if reset is None else reset)
            steps.append((key, position, change, reset))
            expected.append((*steps[-1], balance, previous))
    df = spark.createDataFrame(steps[::-1], "k int, n int, change int, reset int")
    assert_same_rows(
        with_floored_balance(df, "k", ["n"], F.col("change"), F.col("reset")), expected
    )


@given(
    st.lists(st.tuples(KEY_STRATEGY, DAY_STRATEGY), min_size=10),
    st.dictionaries(
        st.tuples(KEY_STRATEGY, DAY_STRATEGY, st.integers(0, 1)),
        st.none() | st.integers(0, 9),
    ),
)
def test_asof_join_matches_linear_search(spark, probes, series):
    def get_last_value_before(key, day):
        earlier = [
            point
            for point in series
            if key and day and point[0] == key and point[1] and point[1] < day
        ]
        return series[max(earlier)] if earlier else None

    series_rows = [(*point, value) for point, value in series.items()]
    joined_df = asof_join(
        spark.createDataFrame(probes, "k string, dt date"),
        spark.createDataFrame(series_rows, "k string, dt date, phase int, v int"),
        "k",
        "dt",
        within_day=["phase"],
    )
    assert_same_rows(
        joined_df, [(*probe, get_last_value_before(*probe)) for probe in probes]
    )


def test_running_aggregates_carry_across_slices(spark, scattered):
    rng = random.Random(1)
    keys = ["heavy"] * 4 + [None, None, "a", "z"]
    values = [None, None, -4, 1, 9, 30]
    rows = [(rng.choice(keys), n, rng.choice(values)) for n in range(400)]
    expected = []
    for key, position, value in rows:
        preceding = [v for k, n, v in rows if k == key and n > position]
        non_null = [v for v in preceding if v is not None]
        total = sum(non_null) + (value or 0) if non_null or value is not None else None
        extremes = max(non_null, default=None), min(non_null, default=None)
        expected.append((key, position, value, len(preceding) + 1, total, *extremes))
    unordered_df = spark.createDataFrame(rows, "k string, n int, v int")
    groups = (
        OrderedGroups.of(unordered_df, ["k"], [F.desc("n")])
        .row_number("number")
        .running_sum("total", F.col("v"))
        .max_before("greatest", F.col("v"))
        .min_before("least", F.col("v"))
    )
    assert_same_rows(groups.rows, expected)


def test_identical_rows_get_unique_row_numbers_across_slices(spark, scattered):
    duplicates_df = spark.range(0, 800, 1, 16).select(
        F.lit("x").alias("k"), F.lit(1).alias("n")
    )
    groups = OrderedGroups.of(duplicates_df, ["k"], ["n"])
    assert groups.sliced.distinct().count() >= 4
    assert sorted(row.number for row in groups.row_number("number").rows.collect()) == [
        *range(1, 801)
    ]


def test_last_per_key_keeps_whole_rows_including_nulls(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", None, "only"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    latest_df = last_per_key(
        spark.createDataFrame(rows, "k string, n int, v string"), ["k"], ["n"]
    )
    assert_same_rows(latest_df, [("a", 2, None), ("b", None, "only"), (None, 2, "y")])


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_per_key_applies_partial_limit_before_window(spark, threshold):
    df = spark.range(100).withColumn("k", F.col("id") % 2)
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = top_per_key(df, ["k"], [F.desc("id")], 2, "place")
        assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
        assert "Partial" in get_query_plan(top_df) or "_task" in get_query_plan(top_df)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(200)] + [(1000, 1000 + n) for n in range(1, 50)]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2100, 2200)) for _ in range(90)]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    ignored_edges = [(5000, 5000), (None, 1), (1, 0)]
    labels_df = connected_components(
        spark.createDataFrame(edges + ignored_edges, "a int, b int")
    )
    rows = sorted(labels_df.collect(), key=lambda row: row.component)
    actual = [
        frozenset(row.node for row in group)
        for _, group in groupby(rows, lambda r: r[1])
    ]
    assert len(rows) == len(component_by_node)
    assert set(actual) == set(component_by_node.values())


def test_follow_links_stops_at_first_goal_node(spark):
    chain = [(n, n - 1, 0.5) for n in range(1, 70)]
    cycle = [(100, 101, 1.0), (101, 102, 1.0), (102, 100, 1.0), (103, 100, 1.0)]
    other_links = [(200, 201, 1.0), (300, 1, None), (0, 5, 1.0)]
    links_df = spark.createDataFrame(
        chain + cycle + other_links, "node int, target int, distance double"
    )
    paths_df = follow_links(links_df, spark.createDataFrame([(0,), (3,)], "node int"))
    goal_by_node = {n: 3 if n >= 3 else 0 for n in range(70)}
    expected = [(n, goal, n - goal, (n - goal) / 2) for n, goal in goal_by_node.items()]
    assert_same_rows(paths_df, [*expected, (300, 0, 2, None)])


def test_find_similar_texts_distinguishes_long_texts_with_common_prefix(spark):
    rng = random.Random(3)
    prefix, suffix, other_suffix = (
        "".join(rng.choices("абвгдежзиклмнопрст", k=600)) for _ in range(3)
    )
    left_df = spark.createDataFrame(
        [(prefix + suffix,), (prefix + suffix,), ("аб",), (None,)], "text string"
    )
    right_df = spark.createDataFrame(
        [(prefix + other_suffix,), (prefix + suffix,), ("аб",)], "text string"
    )
    assert_same_rows(
        find_similar_texts(left_df, right_df, 0.7),
        [(prefix + suffix, prefix + suffix, 1.0)],
    )
