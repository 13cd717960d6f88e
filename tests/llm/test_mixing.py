"""Test source mixing targets against iterative reallocation, and check word budgets are met exactly."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockflow.llm.mixing import Mixture, mix_sources, plan_mix
from stockflow.scratch import materialize
from tests.builders import get_query_plan
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# In code-point order, null last.
SOURCES = {"": 4, "B": 1, "a": 2, "big": 90, "mute": 0, "é": 12, "😀": 30, None: 6}
CYCLE = Mixture((1, 2, 3))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = Counter(SOURCES).elements()
    rows = [
        (n, generate_prose(n, rng.randint(1, 30)), source)
        for n, source in enumerate(sources)
    ]
    rows += rows[20:23] * 2
    rows += [(-1, None, "mute"), (-2, " \v", "big"), (None, "no\xa0break\fhere", "a")]
    return with_conflicting_columns(documents(spark, *rows, names="doc_id text source"))


def reference_targets(sizes, weights, total_budget, epochs):
    targets = {}
    while active_weights := {
        name: w for name, w in weights.items() if name not in targets and w
    }:
        words_per_weight = (total_budget - sum(targets.values())) / sum(
            active_weights.values()
        )
        capped_targets = {
            n: epochs * sizes[n]
            for n, w in active_weights.items()
            if words_per_weight * w > epochs * sizes[n]
        }
        targets |= capped_targets or {
            name: words_per_weight * weight for name, weight in active_weights.items()
        }
    return {name: targets.get(name, 0) for name in sizes}


def assert_meets_targets(plan, weights, scale=1, epochs=3):
    sizes = {
        name: sum(row.size for row in plan if row.source == name) for name in SOURCES
    }
    targets = reference_targets(sizes, weights, scale * sum(sizes.values()), epochs)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for name, size in sizes.items():
        source_rows = [row for row in plan if row.source == name]
        assert {row.source_size for row in source_rows} == {size}
        assert abs(sum(row.taken for row in source_rows) - targets[name]) <= 0.5
        doc_epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(doc_epochs) <= min(min(doc_epochs) + 1, epochs)
        assert sum(count % 1 > 0 for count in doc_epochs) <= 1


def test_each_source_meets_target_regardless_of_partitioning(corpus, scattered):
    plan = plan_mix(corpus, CYCLE).collect()
    assert len(plan) == corpus.count()
    assert [row.size for row in plan if row.doc_id is None] == [2]
    assert_meets_targets(plan, dict(zip(SOURCES, (1, 2, 3) * 3)))
    assert_same_rows(plan_mix(corpus.repartition(5), CYCLE), plan)


@pytest.mark.parametrize("scale", [0.2, 9])
def test_accepts_weights_as_dataframe(spark, corpus, scale):
    weight_rows = [
        ("big", 0.1),
        ("big", 0.2),
        (None, 0.7),
        ("é", 0.0),
        ("absent", 5.0),
        ("a", None),
    ]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    plan = plan_mix(corpus, Mixture(weights_df, scale, max_epochs=2, seed=7)).collect()
    assert_meets_targets(plan, {"big": 0.3, None: 0.7}, scale, epochs=2)


@pytest.mark.parametrize("scale", [0.505, 1, 2.3])
def test_budget_cutoff_can_fall_within_duplicate_rows(spark, either_join, scale):
    df = documents(spark, *[(None, "a b c d e", None)] * 40, names="doc_id text source")
    full_copies, remainder = divmod(round(200 * scale), 5)
    mixed_df = mix_sources(df.repartition(3), Mixture((1,), scale)).select("text")
    assert_same_rows(mixed_df, [("a b c d e",)] * full_copies + [("a",)] * remainder)


def test_texts_are_not_shuffled_when_corpus_exceeds_broadcast_threshold(
    corpus, shuffled_joins, monkeypatch, tmp_path
):
    monkeypatch.setattr("stockflow.llm.tasks.BROADCAST_ROWS", len(SOURCES))
    materialized_df = materialize(corpus.repartition(4), str(tmp_path / "corpus"))
    with_partition_id_df = materialized_df.withColumn("home", F.spark_partition_id())
    mixed_rows = (
        mix_sources(with_partition_id_df, CYCLE)
        .withColumn("now", F.spark_partition_id())
        .collect()
    )
    assert len({row.doc_id for row in mixed_rows if row.home != row.now}) <= len(
        SOURCES
    )


def test_mix_matches_planned_word_counts_and_runs_entirely_in_the_jvm(
    corpus, either_join, monkeypatch
):
    query_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        query_plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    mixed_df = mix_sources(corpus, CYCLE)
    assert mixed_df.columns == corpus.columns
    original_texts = dict(corpus["doc_id", "text"].collect())
    word_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        assert original_texts[row.doc_id].startswith(row.text)
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        word_counts[row.doc_id] += len(row.text.encode().split())
    for row in plan_mix(corpus, CYCLE).collect():
        planned_counts[row.doc_id] += row.taken
    assert word_counts == planned_counts
    assert not re.search(
        "Python|InArrow|InPandas", "".join([*query_plans, get_query_plan(mixed_df)])
    )
