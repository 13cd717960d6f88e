"""Test quality counts against a Python reference and line labels on held-out synthetic texts."""

import random
import re
from collections import Counter

import pytest

from stockflow.llm.quality import assess_quality, examples_from_ratings, fit_line_model
from stockflow.llm.queries import read_table
from tests.llm.corpora import numbered, generate_prose

JUNK_TRANSFORMS = (
    lambda line: " | ".join(line.lower().split()),
    lambda line: line.upper().replace(" ", "!! "),
    lambda line: line.replace(" ", "### "),
)


def generate_mixed_text(seed, content_flags):
    lines = (generate_prose((seed, n), 16) for n in range(len(content_flags)))
    return "\n".join(
        line if is_content else JUNK_TRANSFORMS[seed % 3](line)
        for line, is_content in zip(lines, content_flags)
    )


@pytest.fixture(scope="module")
def field(spark):
    patterns = (
        [False] * (n % 3) + [True] * (n % 7) + [False] * (n % 4) for n in range(300)
    )
    examples = [
        (generate_mixed_text(n // 3, flags), flags) for n, flags in enumerate(patterns)
    ]
    examples += [(None, [True]), ("no flags", None), ("", [])]
    return fit_line_model(
        spark.createDataFrame(examples, "text string, content array<boolean>")
    )


def collect_quality_results(spark, model, texts):
    df = numbered(spark, texts).select(assess_quality("text", model))
    return [result for (result,) in df.collect()]


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [*zip(words, words[1:], words[2:])]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_python_reference(spark, field):
    rng = random.Random(0)
    fragments = [*"aab     \n\n\r\t\v\xa0\x1c#|<😀\0", "word "]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice((3, 30, 400)))) for _ in range(500)
    ]
    texts += [
        None,
        "",
        "\n\n",
        "a b",
        "a b",
        "x\n" * 5_000,
        generate_prose(0, 49),
        generate_prose(0, 50),
    ]
    results = collect_quality_results(spark, field, texts)
    assert [result[:6] for result in results] == [
        reference_counts(text or "") for text in texts
    ]
    assert not any(result.kept and result.base_failed for result in results)
    assert [result.kept for result in results[-2:]] == [False, True]


def test_labels_lines_and_filters_by_boilerplate_ratio(spark, field):
    mostly_content = [False, *[True] * 6, False, False]
    mostly_boilerplate = [*[False] * 5, True, True, False]
    texts = [
        f"\n{generate_mixed_text(seed, flags)}"
        for flags in (mostly_content, mostly_boilerplate)
        for seed in (-1, -2, -3)
    ]
    actual = [
        (r.base_failed, r.boilerplate_lines, r.kept)
        for r in collect_quality_results(spark, field, texts)
    ]
    assert (
        actual
        == [(False, [1, 8, 9], True)] * 3 + [(False, [1, 2, 3, 4, 5, 8], False)] * 3
    )


def test_untrained_model_filters_on_counts_only(spark):
    untrained_model = fit_line_model(
        spark.createDataFrame([], "text string, content array<boolean>")
    )
    results = collect_quality_results(
        spark, untrained_model, [generate_mixed_text(1, [False] * 5), "short"]
    )
    assert [result.kept for result in results] == [True, False]


def test_model_trained_on_document_ratings_generalizes_to_held_out_data(
    spark, sample_folder
):
    documents, labels = (
        read_table(spark, sample_folder, n) for n in ("documents", "labels")
    )
    model = fit_line_model(
        examples_from_ratings(documents, labels.filter("doc_id % 2 = 0"))
    )
    held_out_df = documents.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    rows = held_out_df.select("quality", assess_quality("text", model)).collect()
    correct = [result.kept == label for label, result in rows if not result.base_failed]
    assert sum(correct) > 0.98 * len(correct)
    assert not any(result.kept for label, result in rows if not label)
