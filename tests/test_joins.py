"""Tests that salted joins match unsalted joins and distribute skewed keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.operators.joins import join_dimension, join_repeated, lookup
from stockflow.scratch import materialize
from tests.builders import configured, largest_partition_share, get_query_plan
from tests.compare import assert_same_rows
from tests.metrics import measured


def create_keyed_df(spark, value_col, key_counts):
    rows = [(key, n % 3) for key, count in key_counts.items() for n in range(count)]
    return spark.createDataFrame(rows, f"k string, {value_col} int")


def test_lookup_matches_left_join(spark, salted):
    df = create_keyed_df(
        spark, "a", {"heavy": 40, None: 30, "unmatched": 20, "light": 2, "": 1}
    )
    lookup_df = create_keyed_df(
        spark, "b", {"heavy": 2, None: 1, "light": 1, "unused": 1}
    )
    assert_same_rows(lookup(df, lookup_df, ["k"]), df.join(lookup_df, "k", "left"))


def test_lookup_on_composite_key_with_mismatched_types(spark, salted):
    df = spark.range(90).select((F.col("id") % 2).alias("j"), F.lit(1).alias("k"), "id")
    lookup_df = spark.createDataFrame(
        [(0, 1, "x"), (1, 2, "y")], "j int, k long, v string"
    )
    join_keys = ["j", "k"]
    assert_same_rows(
        lookup(df, lookup_df, join_keys), df.join(lookup_df, join_keys, "left")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_skewed_keys_on_either_side(spark, salted, how):
    left_df = create_keyed_df(
        spark, "a", {"left": 30, "right": 2, "both": 20, None: 20, "alone": 9, "few": 1}
    )
    right_df = create_keyed_df(
        spark, "b", {"left": 2, "right": 30, "both": 20, None: 20, "other": 9, "few": 2}
    )
    joined_df = join_repeated(left_df, right_df, ["k"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "k", how))


def test_join_is_not_salted_without_skewed_keys(spark):
    df = create_keyed_df(spark, "a", {"x": 3})
    lookup_df = create_keyed_df(spark, "b", {"x": 1})
    assert "_salt" not in get_query_plan(lookup(df, lookup_df, ["k"]))
    assert "_salt" not in get_query_plan(join_repeated(df, lookup_df, ["k"]))


@pytest.mark.parametrize("heavy_key", [0, None])
def test_lookup_distributes_skewed_key_across_partitions(
    spark, shuffled_joins, heavy_key
):
    join_key = F.when(F.col("id") % 3 == 0, heavy_key).otherwise(F.col("id"))
    df = spark.range(330_000).select(join_key.alias("k"), "id")
    lookup_df = spark.range(1000).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    assert largest_partition_share(df.join(lookup_df, "k", "left")) > 0.33
    assert largest_partition_share(lookup(df, lookup_df, ["k"])) < 0.18


def test_lookup_salts_all_keys_when_many_are_skewed(spark, shuffled_joins, salted):
    df = spark.range(24_000).select((F.col("id") % 1_200).alias("k"), "id")
    with configured(spark, {"spark.sql.shuffle.partitions": "150"}):
        joined_df = lookup(
            df, spark.range(1_200).select(F.col("id").alias("k"), F.lit(1)), ["k"]
        )
        rows = joined_df.select("*", F.spark_partition_id().alias("task")).collect()
    assert (
        min(Counter(key for key, _ in {(row.k, row.task) for row in rows}).values()) > 5
    )


def test_left_join_distributes_skewed_key_on_right_side(spark, shuffled_joins):
    left_df = spark.range(10).toDF("k")
    right_df = spark.range(120_000).select((F.col("id") % 1).alias("k"), "id")
    joined_df = join_repeated(left_df, right_df, ["k"], "left")
    assert joined_df.count() == 120_009
    assert largest_partition_share(joined_df) < 0.18


def test_planning_joins_on_materialized_inputs_triggers_no_jobs(
    spark, shuffled_joins, monkeypatch
):
    df, lookup_df = (
        materialize(create_keyed_df(spark, value_col, {"x": 3})) for value_col in "ab"
    )
    with measured(spark) as metrics:
        assert "Broadcast" in get_query_plan(join_dimension(df, lookup_df, ["k"]))
        monkeypatch.setattr("stockflow.operators.joins.BROADCAST_ROWS", 2)
        for join_fn in (join_dimension, lookup, join_repeated):
            assert "Broadcast" not in get_query_plan(join_fn(df, lookup_df, ["k"]))
    assert metrics.jobs == 0


def test_unsupported_join_type_raises(spark):
    with pytest.raises(ValueError, match="inner"):
        join_repeated(spark.range(1), spark.range(1), ["id"], "full")
