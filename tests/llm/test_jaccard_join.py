"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm.forest_tiles import (
    tile_outside_largest_component,
    tile_within_blocks,
)
from stockflow.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    jaccard_join,
)
from stockflow.llm.lsh_forest import DEPTH, LshForest, ShingleSets
from tests.builders import configured
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    mutate_text,
    numbered,
    generate_prose,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def similarity(first, second):
    return len(first & second) / max(len(first | second), 1)


def reference_jaccard_join(texts):
    shingle_sets, cluster_ids, link_counts = (
        [*map(shingles, texts)],
        [*range(len(texts))],
        [0] * len(texts),
    )
    for a, b in combinations(range(len(texts)), 2):
        if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [*zip(range(len(texts)), cluster_ids, link_counts)]


@pytest.fixture(scope="module")
def texts():
    """Return edited copies, sliding windows, dissimilar texts sharing a prefix, and very short texts."""
    chain_words = generate_prose("chain", 300).split()
    return [
        *(mutate_text(generate_prose("family", 150), n, n % 5) for n in range(70)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)),
        *(f"{generate_prose('shared', 40)} {generate_prose(n, 30)}" for n in range(40)),
        *(
            "a b c d e f g h",
            "a b c d e f g h i",
            "A  b",
            "a\nB",
            "a b c",
            None,
            None,
            "",
            " ",
            "",
        ),
    ]


@pytest.fixture
def crowded(monkeypatch, shuffled_joins, salted):
    """Limit blocks to three texts and disable broadcast joins."""
    monkeypatch.setattr("stockflow.llm.forest_tiles.BLOCK_SHINGLES", 3_000)
    monkeypatch.setattr("stockflow.llm.tasks.BROADCAST_ROWS", -1)


@pytest.fixture
def massed(monkeypatch):
    """Lower the clique detection threshold to four texts and limit blocks to twenty texts."""
    monkeypatch.setattr("stockflow.llm.cliques.MASS_TEXTS", 3)
    monkeypatch.setattr("stockflow.llm.forest_tiles.BLOCK_SHINGLES", 20_000)


@pytest.mark.parametrize("conditions", ["spark", "crowded"])
def test_clusters_and_link_counts_match_brute_force(spark, request, texts, conditions):
    request.getfixturevalue(conditions)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result = jaccard_join(numbered(spark, texts).repartition(3))
    assert_same_rows(result.rows, reference_jaccard_join(texts))
    assert (result.depth, result.recall >= 0.9999) == (LshForest().floor, True)


def test_combined_clique_and_pairwise_links_match_brute_force(spark, texts, massed):
    variant = mutate_text(generate_prose("family", 150), "cousin", 3)
    variant_copies = [mutate_text(variant, n, n % 3) for n in range(40)]
    all_texts = [*texts, *variant_copies, *texts[:9], *[variant_copies[1]] * 3]
    result = jaccard_join(numbered(spark, all_texts).repartition(3))
    assert_same_rows(result.rows, reference_jaccard_join(all_texts))


@pytest.mark.parametrize("voters", [[0], [1, 2], [1, 2, 3, 6, 7], [4, 75, 100]])
def test_similarity_lower_bound_holds_for_all_pairs(texts, voters):
    non_empty_texts = [text for text in texts if shingles(text)]
    lower_bounds = ShingleSets(
        *LshForest().shingles(non_empty_texts)
    ).assured_similarity(np.array(voters))
    shingle_sets = [*map(shingles, non_empty_texts)]
    for a, b in combinations(range(len(non_empty_texts)), 2):
        assert similarity(shingle_sets[a], shingle_sets[b]) >= min(
            lower_bounds[a], lower_bounds[b]
        )


def test_counts_clique_links_without_pairwise_comparison(spark):
    class NoComparisonForest(LshForest):
        def link(self, members, depth):
            raise AssertionError("Pairs were compared")

    near_duplicates = [
        mutate_text(generate_prose("mass", 120), n, 1) for n in range(2_000)
    ]
    result = jaccard_join(
        numbered(
            spark, [*near_duplicates, near_duplicates[0], generate_prose("other", 120)]
        ),
        NoComparisonForest(),
    )
    cluster_sizes_df = result.rows.groupBy("class_id", "n_links").count()
    assert_same_rows(cluster_sizes_df, [(0, 2_000, 2_001), (2_001, 0, 1)])


def test_skipping_intra_cluster_pairs_preserves_clusters(spark, texts, monkeypatch):
    monkeypatch.setattr("stockflow.llm.forest_tiles.BLOCK_SHINGLES", 1_000)
    deduped_df = drop_near_duplicates(numbered(spark, texts)).select("doc_id")
    assert_same_rows(
        deduped_df,
        {(cluster_id,) for _, cluster_id, _ in reference_jaccard_join(texts)},
    )


def test_many_near_duplicates_form_one_cluster(spark):
    text_col = F.concat(
        F.lit(generate_prose("mass", 90)), F.lit(" tail"), F.col("id").cast("string")
    )
    near_duplicates_df = spark.range(3_000).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    unrelated_df = documents(spark, (-1, generate_prose("other", 90)), (-2, None))[
        "doc_id", "text"
    ]
    cluster_sizes_df = (
        group_near_duplicates(near_duplicates_df.union(unrelated_df))
        .groupBy("class_id")
        .count()
    )
    assert_same_rows(cluster_sizes_df, [(0, 3_000), (-1, 1), (-2, 1)])


def test_tile_assignments_scale_linearly_with_cluster_size(spark):
    nodes_df = spark.range(5_000).selectExpr(
        "id AS text_no", "0L AS node", "0 AS tree", "BIGINT(NULL) AS packed_with"
    )
    nodes_df = nodes_df.withColumns({"texts": F.lit(5_000), "blocks": F.lit(100)})
    components_df = spark.range(10, 5_000).selectExpr(
        "id AS text_no", "10L AS component"
    )
    for assignments_df in (
        tile_within_blocks(nodes_df),
        tile_outside_largest_component(nodes_df, components_df),
    ):
        tile_sizes = [
            size for _, size in assignments_df.groupBy("tile").count().collect()
        ]
        assert sum(tile_sizes) < 6_100 and max(tile_sizes) < 100


def test_dense_cluster_does_not_stop_search_for_isolated_pair(spark):
    def shares_leaf(pair):
        return np.equal(*LshForest().sign(pair)["paths"]).any()

    pairs = (
        [generate_prose(n, 104), " ".join(generate_prose(n, 104).split()[:84])]
        for n in range(5_000)
    )
    isolated_pair = next(pair for pair in pairs if not shares_leaf(pair))
    texts = [generate_prose("same", 200) + f" tail{n}" for n in range(30)]
    result = jaccard_join(numbered(spark, texts + isolated_pair))
    assert_same_rows(
        result.rows, [*((n, 0, 29) for n in range(30)), (30, 30, 1), (31, 30, 1)]
    )
    assert (result.depth, result.recall >= 0.9999) == (LshForest().floor, True)


def test_prefix_collision_rate_matches_theoretical_probability():
    doc_words = [generate_prose(n, 104).split() for n in range(600)]
    paths = [
        np.array(
            LshForest().sign([" ".join(words[:size]) for words in doc_words])["paths"]
        ).view(np.uint64)
        for size in (104, 84)
    ]
    for depth in (1, 4, 6, 8):
        collisions = (paths[0] ^ paths[1]) >> 8 * (DEPTH - depth) == 0
        assert collisions.mean() == pytest.approx(0.8**depth, abs=0.015)
        assert collisions.any(1).mean() >= LshForest().chance(0.8, depth) - 0.005


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(0, 100)
    other_text = generate_prose(1, 100)
    long_text = generate_prose(2, 40_000)
    expected_rows = [
        (3, text),
        (3, other_text),
        (None, generate_prose(3, 50)),
        (5, long_text),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [
        (3, text),
        (4, text),
        (None, text),
        (9, f"{other_text} more"),
        (6, mutate_text(long_text, 0, 50)),
    ]
    df = with_conflicting_columns(
        documents(spark, *duplicate_rows, expected_rows[2], *expected_rows)
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df, with_conflicting_columns(documents(spark, *expected_rows))
    )


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)
