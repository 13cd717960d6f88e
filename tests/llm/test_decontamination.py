"""Test benchmark retrieval against exhaustive scoring, and test candidate verification."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from stockflow.llm import queries
from stockflow.llm.block_max_wand import BlockMaxIndex
from stockflow.llm.decontamination import (
    STRIDE,
    Benchmark,
    benchmark_matches,
    decontaminate,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    mutate_text,
    numbered,
    generate_prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string, answer string"


def collect_matches(spark, texts, items, **options):
    benchmark = Benchmark(spark.createDataFrame(items, ITEM_SCHEMA), **options)
    matches_df = numbered(spark, texts).select(benchmark_matches("text", benchmark))
    return [matches for (matches,) in matches_df.collect()]


def get_item_ids(matches_by_doc):
    return [[match.item_id for match in matches] for matches in matches_by_doc]


@pytest.mark.parametrize("threshold", [0.1, 0.35, 0.6, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr("stockflow.llm.block_max_wand._CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 121) ** 0.7
    impacts = rng.random((70, 120)) * (rng.random((70, 120)) < term_probs)
    impacts /= impacts.sum(1, keepdims=True)
    query_term_mask = np.vstack(
        [rng.random((200, 120)) < 2 * term_probs, impacts[:9] > 0]
    )
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms], threshold)
    hits = [*index.search(*np.nonzero(query_term_mask[:, index.terms]))]
    scores = query_term_mask @ impacts.T
    assert (
        [hit[:2] for hit in hits]
        == [*zip(*np.nonzero(scores >= threshold - 1e-9))]
        != []
    )
    assert all(
        score == pytest.approx(scores[query, entry]) for query, entry, score in hits
    )


def test_scores_are_bm25(spark):
    texts = [generate_prose(n, 16 + 8 * n) for n in range(5)]
    term_counts = [Counter(re.findall(r"\w+", text.lower())) for text in texts]

    def compute_bm25_weight(term):
        doc_freq = sum(term in counts for counts in term_counts)
        term_freq = term_counts[3][term]
        idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 40 / 32))

    excerpt = generate_prose(3, 32)
    ((match,),) = collect_matches(
        spark, [excerpt], [(n, text, None) for n, text in enumerate(texts)]
    )
    query_terms = set(re.findall(r"\w+", excerpt.lower()))
    assert match.score == pytest.approx(
        sum(map(compute_bm25_weight, query_terms))
        / sum(map(compute_bm25_weight, term_counts[3]))
    )
    assert match.question_overlap == 30 / 38


@pytest.mark.parametrize("words_per_index", [10_000, 300])
def test_detects_copies_at_any_offset_without_false_positives(spark, words_per_index):
    items = [
        (n, generate_prose(("item", n), size), None)
        for n, size in enumerate([9, 40, 64, 65, 300])
    ]
    cases = [
        (
            f"{generate_prose(offset, offset)} {text} {generate_prose('after', offset % 3 * 90)}",
            [str(n)],
        )
        for n, text, _ in items
        for offset in range(0, 2 * STRIDE + 9, 7)
    ]
    question = items[1][1]
    cases += [
        (question.upper().replace(" ", " |\n"), ["1"]),
        (mutate_text(question, 0, 4), ["1"]),
        (
            f"{generate_prose('long', 50_000)} {items[2][1]} {question} {question}",
            ["1", "2"],
        ),
        (" ".join(sorted(question.split())), []),
        *(
            (text, [])
            for text in (None, "", "?!", *(generate_prose(n, 500) for n in range(20)))
        ),
    ]
    texts, expected = map(list, zip(*cases))
    assert (
        get_item_ids(
            collect_matches(spark, texts, items, words_per_index=words_per_index)
        )
        == expected
    )


def test_detects_long_excerpts_regardless_of_item_length(spark):
    item_words = [
        generate_prose(("item", size), size).split() for size in (59, 300, 2_000)
    ]
    spans = [(0, 0, 30), (0, 29, 30), (1, 0, 150), (1, 275, 25)]
    spans += [(2, start, 25) for start in range(600, 600 + STRIDE, 3)]
    cases = [
        (" ".join(item_words[n][start : start + size]), [str(n)])
        for n, start, size in spans
    ]
    # Replace every 16th word so the excerpt has no long contiguous match.
    edited_words = [
        word if n % 16 else "changed" for n, word in enumerate(item_words[1][64:128])
    ]
    cases += [(" ".join(edited_words), ["1"]), (" ".join(item_words[2][:24]), [])]
    texts = [
        f"{generate_prose(n, 9 * n)} {text} {generate_prose('after', 70)}"
        for n, (text, _) in enumerate(cases)
    ]
    matches_by_doc = collect_matches(
        spark, texts, [(n, " ".join(words), None) for n, words in enumerate(item_words)]
    )
    assert get_item_ids(matches_by_doc) == [expected for _, expected in cases]
    assert all(
        match.score > 0 and match.question_overlap < 0.5
        for (match,) in matches_by_doc[:-1]
    )


@pytest.mark.parametrize("size", [25, 100])
def test_shared_instruction_alone_does_not_match(spark, size):
    instruction = generate_prose("instruction", size)
    questions = [generate_prose(("own", n), 40) for n in range(200)]
    items = [
        (n, f"{instruction} {text}" if n < 12 else text, None)
        for n, text in enumerate(questions)
    ]
    excerpt = " ".join(questions[5].split()[:26])
    texts = [
        instruction,
        f"{instruction} {questions[1].split()[0]}",
        items[3][1],
        questions[4],
        excerpt,
    ]
    matches_by_doc = collect_matches(spark, texts, items, words_per_index=4_000)
    assert get_item_ids(matches_by_doc) == [[], [], ["3"], ["4"], ["5"]]


def test_sample_corpus_leaks_match_brute_force_search(spark, sample_folder):
    def read_normalized_texts(table_name):
        rows = queries.read_table(spark, sample_folder, table_name).collect()
        return [
            (row[0], re.sub(r"[\W_]+", " ", f" {row.text.casefold()} ")) for row in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = {
        (doc_id, str(n))
        for doc_id, text in read_normalized_texts("documents")
        for n, item in items
        if item in text
    }
    leaks = (
        queries.benchmark_leaks(spark, sample_folder).filter("contaminated").collect()
    )
    assert (
        {(row.doc_id, n) for row in leaks for n in row["items"].split(",")}
        == expected
        != set()
    )


def test_match_requires_answer_near_question(spark):
    question = generate_prose("question", 24)
    answer = generate_prose("answer", 8, "south")
    items = [
        (1, question, answer),
        (2, generate_prose("open", 24), None),
        (3, None, answer),
    ]
    distant_answer_text = f"{question} {generate_prose(0, 900)} {answer}"
    texts = [
        f"{question} A: {answer}",
        question,
        answer,
        distant_answer_text,
        generate_prose("open", 24),
    ]
    assert get_item_ids(collect_matches(spark, texts, items, answer="answer")) == [
        ["1"],
        [],
        [],
        [],
        ["2"],
    ]
    lenient_matches = collect_matches(
        spark, texts[:2], items, answer="answer", needs_answer=False
    )
    assert [match.answer_overlap for (match,) in lenient_matches] == [1, 0]


def test_filtering_preserves_columns_and_empty_benchmark_keeps_all_rows(spark):
    df = with_conflicting_columns(
        numbered(spark, [generate_prose(0, 30), generate_prose(1, 30), None])
    )
    items_df = spark.createDataFrame(
        [(None, generate_prose(1, 24), None)] * 2, ITEM_SCHEMA
    )
    assert_same_rows(decontaminate(df, Benchmark(items_df)), df.filter("doc_id <> 1"))
    assert_same_rows(decontaminate(df, Benchmark(items_df.limit(0))), df)
