"""Test multi-stage exact deduplication against a full-text comparison reference."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow.llm.exact_dedup import (
    ExactDedupConfig,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.builders import largest_partition_share, get_query_plan
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    numbered,
    create_edge_case_documents,
    generate_prose,
)

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows, ignore_case):
    groups = defaultdict(list)
    for key, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        groups[lowercased if ignore_case else text or ""].append(key)
    for keys in groups.values():
        keys.sort(key=lambda key: (key is not None, key), reverse=True)
        yield from (
            (key, keys[0], len(keys), rank == 0) for rank, key in enumerate(keys)
        )


def generate_rows():
    rng = random.Random(0)
    alphabet = ["a", "A", "b", "É", "é", "İ", "\N{KELVIN SIGN}", "k", " ", "😀"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 3))) for _ in range(400)]
    texts += [None, *(generate_prose(1, 60) + text for text in texts[:150])]
    rows = [(rng.choice([None, *range(300)]), text) for text in texts]
    return rows + rows[:30]


@pytest.mark.parametrize(
    "refinement",
    [
        ExactDedupConfig(),
        ExactDedupConfig(ignore_case=True),
        ExactDedupConfig(True, prefix_chars=1, sieve_words=1),
    ],
)
def test_duplicate_groups_match_full_text_comparison(
    spark, scattered, salted, refinement
):
    rows = generate_rows()
    df = documents(spark, *rows)
    expected = [*reference_exact_dedup(rows, refinement.ignore_case)]
    assert_same_rows(
        mark_exact_duplicates(df.repartition(4), refinement).select(*DEDUP_COLUMNS),
        expected,
    )
    deduped_rows = (
        drop_exact_duplicates(df.repartition(4), refinement)
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        (row[:1] for row in deduped_rows), (row[:1] for row in expected if row[3])
    )
    assert {tuple(row) for row in deduped_rows} <= set(rows)


def test_only_candidate_duplicates_are_fully_hashed(spark):
    class GuardedHashConfig(ExactDedupConfig):
        def full_hash(self, text):
            return F.when(text.startswith("same"), F.sha2(text, 256)).otherwise(
                F.raise_error(text)
            )

    texts = [
        "same start, one",
        "same start, two",
        "same start, two",
        "some start, two",
        "short",
    ]
    marked_df = mark_exact_duplicates(
        numbered(spark, texts), GuardedHashConfig(prefix_chars=8)
    )
    assert_same_rows(
        marked_df.select("doc_id", "keep_id"), [(0, 0), (1, 2), (2, 2), (3, 3), (4, 4)]
    )


def test_very_long_texts_are_compared_without_truncation(spark):
    body = "Ж" + "Word " * 400_000
    df = numbered(
        spark, [body + "a", body.lower() + "a", body.upper() + "A", body + "b"]
    )
    marked_df = mark_exact_duplicates(df, ExactDedupConfig(ignore_case=True))
    assert_same_rows(
        marked_df.select("doc_id", "keep_id"), [(0, 2), (1, 1), (2, 2), (3, 3)]
    )


def test_preserves_columns_that_conflict_with_internal_names(spark):
    df = create_edge_case_documents(spark).withColumns(
        dict.fromkeys(["group", "digest_word"], F.lit("own"))
    )
    passthrough_df = df.drop("text")
    marked_df = mark_exact_duplicates(df.withColumn("kept", F.lit("replaced")))
    assert marked_df.columns == [*passthrough_df.columns, *DEDUP_COLUMNS[1:]]
    assert_same_rows(marked_df.select(*passthrough_df.columns), passthrough_df)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id"), marked_df.where("kept").select("doc_id")
    )
    assert drop_exact_duplicates(df.limit(0)).isEmpty()


def test_large_duplicate_group_does_not_skew_partitions(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr("stockflow.operators.joins.HEAVY_ROWS", 1_000)
    monkeypatch.setattr("stockflow.operators.joins.BROADCAST_ROWS", 1_000)
    df = spark.range(30_000).selectExpr(
        "id doc_id", "string(if(id % 3 = 0, -1, id div 6)) text"
    )
    assert (
        largest_partition_share(mark_exact_duplicates(df).where("group_size > 1")) < 0.2
    )


def test_runs_entirely_in_the_jvm(spark, written_plans):
    marked_df = mark_exact_duplicates(
        create_edge_case_documents(spark), ExactDedupConfig(ignore_case=True)
    )
    plans = [get_query_plan(marked_df), *written_plans]
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|NestedLoop", "".join(plans))
