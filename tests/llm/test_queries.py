"""Tests for every built-in query on edge-case and empty tables."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import stockflow
from stockflow.llm import queries
from stockflow.queries.definitions import definition
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents, generate_prose

LEADING_COLUMNS = {
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    queries.benchmark_leaks: "doc_id contaminated:boolean n_items",
    queries.languages: "doc_id held_out:boolean lang_pred:string score:double",
    queries.secrets: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    queries.repeated_passages: "doc_id n_removed_passages n_line_runs removed_chars",
    queries.source_mix: "doc_id size source_size target:double taken",
    queries.token_files: "doc_id start n_tokens ids_crc32",
    queries.line_quality: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"
    " base_failed:boolean kept:boolean",
    queries.page_texts: "page_id url:string text:string n_chars",
    queries.near_copies: "doc_id class_id n_links",
    queries.exact_copies: "doc_id keep_id group_size kept:boolean text_sha256:string",
}
SQL_DIR = Path(queries.__file__).with_name("sql")


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_returns_one_complete_result_per_input_row(spark, request, query, corpus):
    folder = request.getfixturevalue(corpus)
    result = query(spark, folder)
    expected = [
        (*column.split(":"), "bigint")[:2] for column in LEADING_COLUMNS[query].split()
    ]
    assert result.dtypes[: len(expected)] == expected
    required_df = result.select(*(name for name, _ in expected)).drop(
        "url", "class_id", "keep_id"
    )
    rows = required_df.collect()
    input_ids_df = queries.read_table(spark, folder, "documents").select("doc_id")
    assert_same_rows((row[:1] for row in rows), input_ids_df)
    assert not any(value is None for row in rows for value in row[1:])


def test_text_over_one_megabyte_is_not_truncated(spark, odd_corpus, tmp_path):
    # The email address and password are synthetic.
    suffix = f"\njo@example.org password=hunter22 {generate_prose(10, 32)}"
    text = (
        "\n".join(generate_prose(("long", line), 100) for line in range(2_500)) + suffix
    )
    rows = [(1, text, "north", "s"), (2, text + " more", "north", "s")]
    df = documents(spark, *rows, names="doc_id text lang source")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("benchmark", "labels"):
        queries.read_table(spark, odd_corpus, name).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def query_second_doc(query):
        return query(spark, str(tmp_path)).filter("doc_id = 2").first()

    assert len(text) > 2**20
    assert (
        query_second_doc(queries.personal_data).n_email
        == query_second_doc(queries.secrets).n_assign
        == 1
    )
    assert query_second_doc(queries.benchmark_leaks).contaminated
    assert query_second_doc(queries.line_quality).n_words == len(text.split()) + 1
    assert query_second_doc(queries.repeated_passages).text == "more"


@pytest.mark.parametrize("corpus", ["sample_folder", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", sorted(file.stem for file in SQL_DIR.glob("*.sql")))
def test_query_matches_its_sql(spark, request, name, corpus):
    folder = request.getfixturevalue(corpus)
    assert_matches_sql(
        getattr(queries, name)(spark, folder), definition(name, SQL_DIR), folder
    )


def test_tasks_run_without_package_installed_on_workers(odd_corpus, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(stockflow.__file__).parents[1])!r})
from stockflow.llm import queries
from stockflow.session import build_session
spark = build_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
assert queries.token_files(spark, {odd_corpus!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )
