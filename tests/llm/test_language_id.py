"""Test Kneser-Ney against a recursive reference, and language identification on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockflow.arrow_files import open_file
from stockflow.llm import kneser_ney, queries
from stockflow.llm.kneser_ney import (
    DISCOUNT,
    ORDER,
    CharacterModel,
    character_ngrams,
    cross_entropies,
    ngram_probabilities,
)
from stockflow.llm.language_id import fit_language_models, identify_language
from tests.llm.corpora import documents, numbered, generate_prose

LANGUAGES = ("north", "south", "east")
TRAINING_ROWS = [
    (n, generate_prose(n, 5 + n % 70, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(900)
]


def create_labelled_df(spark, rows):
    return documents(spark, *rows, names="doc_id text lang")


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(create_labelled_df(spark, TRAINING_ROWS).repartition(3))


def reference_ngrams(text):
    padded = "\0" * (ORDER - 1) + "".join(
        f"{w} " for w in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    discounted_count = max(counts[ngram] - DISCOUNT, 0)
    return (
        (discounted_count + DISCOUNT * len(context_counts) * backoff_prob)
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def test_cross_entropy_matches_reference_and_probabilities_sum_to_one():
    texts = [generate_prose(n, 30, "south") for n in range(3)]
    ngrams, counts = np.unique(character_ngrams(texts)[0], return_counts=True)
    model = CharacterModel.from_counts(ngrams, counts)
    reference_counts = Counter(
        ngram for text in texts for ngram in reference_ngrams(text)
    )
    eval_texts = [generate_prose(9, 6, "south"), "Q", "12 other, words"]
    neg_log_probs = [
        [
            -math.log2(reference_probability(reference_counts, n))
            for n in reference_ngrams(text)
        ]
        for text in eval_texts
    ]
    assert cross_entropies([model], eval_texts)[0][:, 0] == pytest.approx(
        [*map(np.mean, neg_log_probs)]
    )
    for context in (*(ngrams[::60] >> 16), np.uint64(12345)):
        continuations = context << 16 | np.arange(1 << 16, dtype=np.uint64)
        assert next(ngram_probabilities([model], continuations)).sum() == pytest.approx(
            1
        )


def test_held_out_texts_are_classified_correctly_and_accepted(models):
    true_labels = [LANGUAGES[n % 3] for n in range(300)]
    predictions = models.judge(
        [generate_prose(-n, 4 + n, language) for n, language in enumerate(true_labels)]
    )
    assert predictions["lang"].tolist() == true_labels
    assert not predictions["rejected"].any()
    assert (predictions["score"] > 0.9).all()


def test_unknown_language_gets_closest_label_but_is_rejected(models):
    predictions = models.judge(
        [generate_prose(0, 60, "unheard"), "совсем другой язык " * 9, "𝒳𝒴 " * 50]
    )
    assert set(predictions["lang"]) <= set(LANGUAGES)
    assert predictions["rejected"].all()
    assert (predictions["score"] < 0.5).all()


def test_texts_without_letters_are_undetermined(spark, models):
    predictions_df = numbered(spark, [None, "", "12 ?! 😀 Ⅷ"]).select(
        identify_language("text", models)
    )
    assert [prediction[:4] for (prediction,) in predictions_df.collect()] == [
        ("und", 0, True, None)
    ] * 3


def test_shards_that_fit_in_cache_are_opened_once(spark, monkeypatch):
    sharded_models = fit_language_models(
        create_labelled_df(spark, TRAINING_ROWS), max_ngrams=1_500
    )
    open_counts = Counter()
    monkeypatch.setattr(
        kneser_ney, "open_file", lambda uri: open_counts.update([uri]) or open_file(uri)
    )
    reader = sharded_models.models["north"].levels[0][0].reader
    reader.room, texts = 1_500, [generate_prose(-1, 50, name) for name in LANGUAGES]
    for _ in range(3):
        assert sharded_models.judge(texts)["lang"].tolist() == [*LANGUAGES]
    assert 0 < sum(len(hashes) for hashes, _ in reader.kept.values()) <= 1_500
    assert open_counts == {uri: 1 if uri in reader.kept else 3 for uri in open_counts}


def test_sharded_models_match_in_memory_predictions(spark, models):
    sharded_models = fit_language_models(
        create_labelled_df(spark, TRAINING_ROWS), max_ngrams=500
    )
    df = numbered(
        spark, [generate_prose(-1, 50, name) for name in (*LANGUAGES, "unheard")]
    )
    predictions_df = df.select(
        identify_language("text", sharded_models), identify_language("text", models)
    )
    for actual, expected in predictions_df.collect():
        assert actual.asDict() == pytest.approx(expected.asDict())
    assert sharded_models.limits == models.limits
    shards = [
        shard
        for model in sharded_models.models.values()
        for shard in model.levels[-1][0].shards
    ]
    assert max(pq.read_metadata(shard).num_rows for shard in shards) <= 500


def test_ngram_counts_are_exact_within_max_ngrams(spark):
    texts = ["ab " * 5_000, "seldom seen"]
    ngrams, counts = np.unique(character_ngrams(texts)[0], return_counts=True)
    training_df = create_labelled_df(
        spark, [(n, text, "only") for n, text in enumerate(texts)]
    )
    fitted_model = fit_language_models(training_df, max_ngrams=len(ngrams)).models[
        "only"
    ]
    entropies, _ = cross_entropies(
        [fitted_model, CharacterModel.from_counts(ngrams, counts)], texts
    )
    assert entropies[:, 0] == pytest.approx(entropies[:, 1])


def test_ties_break_alphabetically_and_empty_model_rejects_nothing(spark):
    rows = [(1, "same", "b"), (2, "same", "a"), (3, "1", "c")]
    tied_models = fit_language_models(create_labelled_df(spark, rows))
    assert tied_models.judge(["same"])["lang"].tolist() == ["a"]
    prediction = fit_language_models(
        create_labelled_df(spark, [(1, "unlabelled", None)])
    ).judge(["text"])
    assert (prediction["lang"][0], prediction["rejected"][0]) == ("und", False)


def test_report_excludes_held_out_rows_from_training(spark, tmp_path):
    held_out_ids = {
        n for n, _, _ in TRAINING_ROWS if zlib.crc32(str(n).encode()) % 3 == 1
    }
    rows = [
        (n, text, "leaked" if n in held_out_ids else lang)
        for n, text, lang in TRAINING_ROWS
    ]
    create_labelled_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.languages(spark, str(tmp_path)).select(
        "doc_id", "held_out", "lang_pred"
    )
    assert sorted(report_df.collect()) == [
        (n, n in held_out_ids, lang) for n, _, lang in TRAINING_ROWS
    ]
