"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.llm import queries
from stockflow.llm.pii import find_pii, fit_pii_model
from stockflow.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from stockflow.llm.pii_patterns import find_pattern_spans
from stockflow.llm.spans import redact
from tests.llm.corpora import numbered, generate_prose


def is_card(found, digits):
    luhn = sum(
        sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1])
    )
    return 12 <= len(digits) <= 19 and luhn % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda found, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found, digits: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"a@@.._-+ ()17٣😀",
    "255",
    "256",
    "0001",
    "1.2.3",
    "b.c",
    "+49 30 123",
]
TEXT_FRAGMENTS += ["4111111111111111"]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def find_pii_matches(model, text):
    return [(kind, text[start:end]) for kind, start, end, _ in model.find([text])[0]]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert list(find_pattern_spans(text)) == reference_spans(text)


def test_predicts_exact_spans_and_types_on_held_out_data(spark, model):
    rows = generate_synthetic_examples(spark, 600, seed=1).collect()
    predictions = model.find([row.text for row in rows])
    predicted = {
        (n, *span[:3]) for n, spans in enumerate(predictions) for span in spans
    }
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("ring me on (212) 555-0187 today", [("phone", "(212) 555-0187")]),
        ("paid by 4111 1111 1111 1112, twice", [("card", "4111 1111 1111 1112")]),
        ("ask Dr. Imelda Quarrington about it", [("person", "Imelda Quarrington")]),
        ("write to Maria Schmidt", [("person", "Maria Schmidt")]),
        ("she lives at 42 Marigold Lane now", [("address", "42 Marigold Lane")]),
        (
            "try jo [at] example [dot] org please",
            [("email", "jo [at] example [dot] org")],
        ),
        ("At " * 12, []),
        (generate_prose("shouted", 40, "south").upper(), []),
        ("A Day At The Races And A Night At The Opera", []),
        ("Version 2.0 of 2019-03-12 cost $14.99 for 1,200 pages.", []),
    ],
)
def test_model_detects_pii_missed_by_patterns(model, text, expected):
    assert not reference_spans(text)
    assert find_pii_matches(model, text) == expected


def test_detects_names_in_unseen_contexts(model):
    contexts = [
        "{} met us yesterday.",
        "Patient {} was admitted.",
        "Regards, {}",
        "(photo by {})",
    ]
    contexts += ["According to {}, it rained.", "Gestern hat {} gewonnen.", "Dear {},"]
    people = [
        "Maria Schmidt",
        "John Smith",
        "Robert Brown",
        "Anna Kowalski",
        "Omar K. Haddad",
    ]
    non_people = [
        "Customer Service",
        "Main Street",
        "Victoria Station",
        "Northern Bank",
    ]

    def detection_rate(names):
        cases = [(context.format(name), name) for context in contexts for name in names]
        return sum(
            ("person", name) in find_pii_matches(model, text) for text, name in cases
        ) / len(cases)

    assert detection_rate(people) > 0.9
    assert detection_rate(non_people) < 0.1


def test_decoding_every_token_barely_improves_recall(spark, model):
    exhaustive_model = fit_pii_model(
        generate_synthetic_examples(spark), everywhere=True
    )
    rows = generate_synthetic_examples(spark, 600, seed=1).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}

    def count_correct(detector):
        predictions = enumerate(detector.find([row.text for row in rows]))
        return len(
            expected & {(n, *span[:3]) for n, spans in predictions for span in spans}
        )

    assert exhaustive_model.everywhere
    assert (
        count_correct(model)
        > 0.98 * count_correct(exhaustive_model)
        > 0.85 * len(expected)
    )


def test_learns_labelled_entities_without_cues(spark):
    def make_example(n):
        prefix = f"{generate_prose(n, 24).lower()} signed by "
        name = generate_prose(n, 2, "south").lower()[:-1]
        return f"{prefix}{name} today", [("person", len(prefix), len(prefix + name))]

    model = fit_pii_model(
        spark.createDataFrame([*map(make_example, range(300))], EXAMPLE_SCHEMA)
    )
    texts, spans = map(list, zip(*map(make_example, range(300, 350))))
    assert [
        [span[:3] for span in doc_spans] for doc_spans in model.find(texts)
    ] == spans


def test_keeps_overlapping_pattern_spans(model):
    assert find_pii_matches(model, "😀 10.0.0.1@example.org") == [
        ("email", "10.0.0.1@example.org"),
        ("ip", "10.0.0.1"),
    ]


def test_decodes_long_texts_fully_and_batched_texts_independently(model):
    dense_text = "call (212) 555-0187 and " * 4_000
    assert find_pii_matches(model, dense_text) == [("phone", "(212) 555-0187")] * 4_000
    texts = [
        "Dr.",
        "Imelda Quarrington",
        "",
        "7" * 100_000,
        "a" * 100_000 + "@",
        "(212) 555-0187",
    ]
    assert model.find(texts) == [model.find([text])[0] for text in texts]


def test_redaction(spark, model):
    df = numbered(spark, ["é jo@example.org or (212) 555-0187.", None, ""])
    redacted_df = df.select(redact(F.col("text"), find_pii("text", model)))
    assert [text for (text,) in redacted_df.collect()] == [
        "é [EMAIL] or [PHONE].",
        None,
        "",
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("no cue", None), ("x", [("y", 5, 9)])]]
)
def test_model_without_usable_examples_returns_only_pattern_matches(spark, rows):
    model = fit_pii_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert find_pii_matches(model, "jo@example.org (212) 555-0187") == [
        ("email", "jo@example.org")
    ]


def test_report_counts_and_hashes_pattern_spans(spark, tmp_path):
    text = "+1 (212) 555-0187 or jo@example.org or (212) 555-0188 " + generate_prose(
        0, 9
    )
    numbered(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "phone:0:17,email:21:35"
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    report = queries.personal_data(spark, str(tmp_path)).collect()
    assert report == [(0, 1, 0, 0, 1, digest, f"{base_spans},phone:39:53", 3)]
