"""Test text unit deduplication against sequential reference implementations."""

import random
import re
from dataclasses import replace

import pytest

from stockflow.llm.queries import PASSAGES, read_table
from stockflow.llm.unit_dedup import (
    Units,
    _find_duplicate_occurrences,
    remove_duplicate_units,
)
from tests.builders import largest_partition_share
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    numbered,
    generate_prose,
    with_conflicting_columns,
)


def run_dedup(df, *units, **options):
    result = remove_duplicate_units(df, *units, **options).orderBy("doc_id")
    return [
        (row.text, [tuple(span) for span in row.removed]) for row in result.collect()
    ]


def test_keeps_only_first_occurrence_of_each_line(spark, either_join):
    rng = random.Random(0)
    lines = [generate_prose(n, 1 + n % 5, "east") for n in range(150)] + ["", " ", "😀"]
    transforms = (str, str, str.upper, lambda line: line.replace(" ", "\t ") + "\r")
    texts = [
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(lines, k=n % 9))
        for n in range(80)
    ]
    seen = set()

    def drop_if_seen(match):
        line = tuple(match[0].casefold().split())
        return "" if line in seen else (seen.add(line) or match[0])

    result = run_dedup(numbered(spark, texts).repartition(5))
    assert [text for text, _ in result] == [
        re.sub(r"\S[^\n]*\s*", drop_if_seen, text) for text in texts
    ]
    for original, (text, spans) in zip(texts, result):
        offsets = [0, *(offset for span in spans for offset in span), len(original)]
        assert (
            "".join(original[a:b] for a, b in zip(offsets[::2], offsets[1::2])) == text
        )


def test_deduplicates_whole_paragraphs_with_unicode_normalization(spark):
    texts = ["one\ncafé ½\n\nthree", "one\nother\n\nＯＮＥ café ½\n \nlast"]
    assert run_dedup(numbered(spark, texts), Units("paragraph")) == [
        (texts[0], []),
        ("one\nother\n\nlast", [(11, 25)]),
    ]


def test_removes_inline_duplicate_passage_but_keeps_short_phrase(spark):
    passage = generate_prose("passage", 56)
    phrase = generate_prose("phrase", 16)
    contexts = [
        (
            generate_prose(n, 20)[:-1],
            f"and {generate_prose(-n - 1, 30).lower()} {phrase}",
        )
        for n in range(3)
    ]
    texts = [f"{prefix} {passage} {suffix}" for prefix, suffix in contexts]
    result = run_dedup(numbered(spark, texts), Units("sentence", 25))
    assert [text for text, _ in result] == [texts[0], *map(" ".join, contexts[1:])]


def reference_window_dedup(texts, window_size):
    seen = set()
    for text in texts:
        words = list(re.finditer(r"(\S+)\s*", text or ""))
        spans = []
        for start in range(len(words) - window_size + 1):
            matches = words[start : start + window_size]
            window = tuple(word[1].casefold() for word in matches)
            if window in seen:
                should_merge = spans and spans[-1][1] >= matches[0].start()
                spans.append(
                    (
                        spans.pop()[0] if should_merge else matches[0].start(),
                        matches[-1].end(),
                    )
                )
            seen.add(window)
        yield spans


def generate_unpunctuated_text(seed, n_words):
    return generate_prose(seed, n_words).lower().replace(".", "")


def test_mid_sentence_dedup_matches_sliding_window_reference(spark, either_join):
    texts = [
        f"{generate_unpunctuated_text((size, n), 7 * n)} in{n} {generate_unpunctuated_text(size, size)} out{n} {generate_unpunctuated_text(n, size % 9)}"
        for size in (50, *range(51, 75), 92, 400)
        for n in range(3)
    ]
    passage = generate_unpunctuated_text("twice", 51)
    texts += [
        f"a {passage} b {passage}",
        "echo " * 60,
        "tick tock " * 40,
        None,
        "",
        "short",
    ]
    expected = list(reference_window_dedup(texts, 51))
    assert sum(map(len, expected)) == 55
    result = run_dedup(numbered(spark, texts).repartition(5), PASSAGES)
    assert [spans for _, spans in result] == expected


def test_removes_full_duplicate_passages_and_shorter_sentence_runs(spark):
    passage = " ".join(generate_prose("passage", 80).split()[3:70])
    sentences = generate_prose("run", 32)
    texts = [
        f"a {passage} b",
        f"c {passage} d",
        f"{sentences} One.",
        f"{sentences} Two.",
    ]
    result = run_dedup(
        numbered(spark, texts), Units("sentence", min_words=25, passage_words=51)
    )
    assert [text for text, _ in result] == [texts[0], "c d", texts[2], "Two."]


def reference_line_dedup(texts):
    seen = set()
    for text in texts:
        spans = []
        for match in re.finditer(r"\S[^\n]*\s*", text):
            if (line := tuple(match[0].casefold().split())) in seen:
                should_merge = spans and spans[-1][1] == match.start()
                spans.append(
                    (spans.pop()[0] if should_merge else match.start(), match.end())
                )
            seen.add(line)
        yield spans


@pytest.mark.parametrize("size", [1, 6, PASSAGES.passage_words])
def test_line_and_passage_dedup_match_sequential_references(spark, sample_folder, size):
    df = read_table(spark, sample_folder, "documents").orderBy("doc_id")
    texts = [row.text for row in df.collect()]
    result = remove_duplicate_units(
        df.repartition(7), replace(PASSAGES, passage_words=size)
    )
    rows = result.orderBy("doc_id").collect()
    assert [row.removed_units for row in rows] == [*reference_line_dedup(texts)]
    assert [row.removed_passages for row in rows] == [
        *reference_window_dedup(texts, size)
    ]
    for row, text in zip(rows, texts):
        removed_offsets = {
            i for span in row.removed_units + row.removed_passages for i in range(*span)
        }
        assert row.text == "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )


def test_rank_takes_precedence_over_id(spark):
    df = documents(
        spark, (1, "a", None), (2, "a", 9), (3, "a", 5), names="doc_id text n_chars"
    )
    assert [text for text, _ in run_dedup(df, rank="n_chars")] == ["", "", "a"]


@pytest.mark.parametrize("partitions", [1, 4])
def test_handles_nulls_duplicate_rows_and_extra_columns(spark, partitions):
    rows = [(None, "a\nb"), (1, "a\na"), (1, "a\na"), (2, None), (3, ""), (None, None)]
    df = with_conflicting_columns(documents(spark, *rows)).repartition(partitions)
    result = remove_duplicate_units(df)
    assert result.columns == df.columns
    expected = [(None, "b"), (1, "a\n"), (1, "a\n"), *rows[3:]]
    extra_cols = [name for name in CONFLICTING_COLUMNS if name != "removed"]
    assert_same_rows(
        result.select("doc_id", "text", *extra_cols),
        [(*e, *extra_cols) for e in expected],
    )


def test_line_shared_by_all_documents_does_not_skew_partitions(spark, scattered):
    df = spark.range(0, 4_000, 1, 4).selectExpr("id AS row_hash", "'x' AS text")
    duplicates_df = _find_duplicate_occurrences(df, ["row_hash"], Units())
    assert duplicates_df.count() == 3_999
    assert largest_partition_share(duplicates_df) < 0.2
