"""Tests for each corpus pipeline stage on typical, edge-case and empty tables."""

from itertools import accumulate

import corpus_pipeline
from stockflow.llm.queries import read_table
from stockflow.llm.token_shards import TokenShards
from stockflow.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, mutate_text, generate_prose


def compute_stage_results(spark, folder):
    docs = read_table(spark, folder, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, folder, "documents").dtypes
        docs = materialize(stage(spark, docs, folder))
        results.append(docs.collect())
    return results


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    benchmark_text = generate_prose("item", 30)
    languages = ("north", "south") * 100
    rows = [
        (n, generate_prose(n, 90, lang), lang, "aaab"[n % 4])
        for n, lang in enumerate(languages)
    ]
    rows += [
        (200, generate_prose(0, 90, "unheard"), None, "a"),
        (201, *rows[0][1:]),
        (202, mutate_text(rows[2][1], 0, 1), "north", "b"),
        (203, f"{generate_prose('host', 70)} {benchmark_text}", "north", "a"),
    ]
    input_df = documents(spark, *rows, names="doc_id text lang source")
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    *filtered, mixed, encoded = compute_stage_results(spark, str(tmp_path))
    for stage_rows, remaining_bad_ids in zip(
        filtered, ([201, 202, 203], [203], []), strict=True
    ):
        assert sorted(row.doc_id for row in stage_rows) == [
            *range(200),
            *remaining_bad_ids,
        ]
    word_counts = [
        sum(len(row.text.split()) for row in mixed if row.source == name)
        for name in "ab"
    ]
    assert word_counts == [6_000, 12_000]
    assert all(row.n_chars == len(row.text) for row in mixed)
    sorted_rows = sorted(encoded, key=lambda row: row.start)
    assert [row.doc_id for row in sorted_rows] == sorted(row.doc_id for row in mixed)
    end_offsets = accumulate(row.n_tokens for row in sorted_rows)
    assert [row.start + row.n_tokens for row in sorted_rows] == [*end_offsets]


def test_handles_edge_case_rows(spark, odd_corpus):
    lang_filtered, deduplicated, decontaminated, mixed, encoded = compute_stage_results(
        spark, odd_corpus
    )
    assert not {1, 2, 3, 4} & {row.doc_id for row in lang_filtered}
    assert [row.doc_id for row in deduplicated if row.doc_id in (8, 9)] == [8]
    assert {None, 5, 7, 8, *range(12, 22)} == {row.doc_id for row in decontaminated} - {
        6
    }
    assert_same_rows((row[:1] for row in encoded), (row[:1] for row in mixed))


def test_empty_corpus_produces_empty_shard_output(spark, empty_corpus, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert corpus_pipeline.run(spark, empty_corpus, output_dir).isEmpty()
    assert TokenShards(spark, output_dir).read().isEmpty()
