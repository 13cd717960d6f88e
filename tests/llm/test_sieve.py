"""Test that a Bloom-filtered join matches a regular join without shuffling most rows."""

import pytest
from pyspark.sql import functions as F

from stockflow.llm.sieve import join_sparse, with_bloom_filter_flag
from tests.compare import assert_same_rows
from tests.metrics import measured


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (1 << 16, 210)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most):
    keys_df = spark.range(0, 20_000, 100)
    flagged_df = with_bloom_filter_flag(
        spark.range(20_000), [F.col("id")], keys_df, "passes", words
    )
    candidate_ids = {row.id for row in flagged_df.filter("passes").collect()}
    assert candidate_ids >= set(range(0, 20_000, 100))
    assert len(candidate_ids) <= most


@pytest.mark.parametrize("how", ["left", "inner"])
def test_sparse_join_shuffles_only_candidate_rows(spark, how):
    left_df = spark.range(20_000).selectExpr("nullif(id, 7) AS k", "'own' AS passes")
    right_df = spark.range(0, 30_000, 100).selectExpr("nullif(id, 0) AS j")
    with measured(spark) as metrics:
        joined = join_sparse(left_df, F.col("k"), right_df, F.col("j"), how).collect()
    assert_same_rows(joined, left_df.join(right_df, F.col("k") == F.col("j"), how))
    assert metrics.rows_shuffled < 2_000
