"""Language identification using one character language model per language.

Spark counts the n-grams of all labelled documents. Each text is assigned the language with the
lowest cross-entropy (bits per character), and is rejected if that exceeds the language's threshold.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.kneser_ney import (
    CharacterModel,
    character_ngrams,
    cross_entropies,
    build_sharded_models,
)
from stockflow.llm.tasks import (
    Batches,
    ColumnOrName,
    map_batches,
    map_texts,
    iter_text_chunks,
)
from stockflow.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
_HOLDOUT_MODULUS = 10
_PREDICTION_SCHEMA = (
    "struct<lang string, score double, rejected boolean, bits double, runner_up_bits double,"
    " characters bigint>"
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models. A limit ``(a, b)`` rejects texts above ``a + b / sqrt(length)`` bits."""

    models: Mapping[str, CharacterModel]
    limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def judge(self, texts: list[str]) -> dict[str, np.ndarray]:
        entropies, lengths = cross_entropies(list(self.models.values()), texts)
        entropies[lengths == 0] = np.inf
        # Pad with two infinite-cost sentinels in case there is no best or second-best language.
        entropies = np.pad(entropies, ((0, 0), (2, 0)), constant_values=np.inf)
        languages = [UNDETERMINED, UNDETERMINED, *self.models]
        best, (bits, runner_up) = entropies.argmin(1), np.sort(entropies)[:, :2].T
        base, margin = np.array(
            [self.limits.get(lang, (np.inf, 0)) for lang in languages]
        )[best].T
        sqrt_lengths = np.sqrt(np.maximum(lengths, 1))
        threshold = base + margin / sqrt_lengths
        is_scored = np.isfinite(bits)

        # Include an "unknown language" class in the softmax, with a cost equal to the threshold.
        costs = (np.column_stack((entropies, threshold)) * sqrt_lengths[:, None])[
            is_scored
        ]
        score = np.zeros(len(texts))
        score[is_scored] = np.exp2(
            -(bits * sqrt_lengths)[is_scored] - np.logaddexp2.reduce(-costs, axis=1)
        )
        return {
            "lang": np.array(languages, object)[best],
            "score": np.minimum(score, 1),
            "rejected": (lengths == 0) | (bits > threshold),
            "bits": np.ma.masked_invalid(bits),
            "runner_up_bits": np.ma.masked_invalid(runner_up),
            "characters": lengths,
        }


def identify_language(text: ColumnOrName, models: LanguageModels) -> Column:
    """Classify each full text, returning ``lang``, ``score``, ``rejected`` and supporting metrics.

    ``lang`` is the best-matching trained language even if rejected; ties are broken by name.
    ``score`` ranges from 0 to 1 and is below 0.5 for rejected texts. A text that is null or has no
    letters is ``und``, scores 0 and is rejected. If no models were trained, all other texts are
    also ``und``, but not rejected. Duplicate rows get identical predictions, and empty input gives
    empty output. A very long text uses about 40 bytes of task memory per character.
    """
    return map_texts(text, models.judge, _PREDICTION_SCHEMA)


def fit_language_models(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 2_000_000,
) -> LanguageModels:
    """Fit models on all labelled rows containing at least one letter, including duplicates.

    Rejection thresholds are calibrated on a 10% holdout set, scored by models trained without it,
    to reject at most ``false_rejection_rate`` of each language's own texts. A language with no
    holdout texts is never rejected.

    The models include every n-gram in the corpus with its exact count. Up to ``max_ngrams`` in
    total, each task gets a copy. Larger models give the same scores, but tasks read them from a
    scratch folder in shards of at most that many entries. Raises on more than ``MAX_LANGUAGES``
    distinct labels, as these are unlikely to be languages. Empty input produces no models.
    """
    labelled_df = documents.select(
        F.col(label).cast("string").alias("lang"),
        (F.pmod(F.xxhash64(text), F.lit(_HOLDOUT_MODULUS)) == 0).alias("held_back"),
        F.col(text).cast("string").alias("text"),
    ).dropna()
    counts_df = materialize(
        map_batches(
            labelled_df,
            _count_ngrams,
            "lang string, held_back boolean, ngram long, count long",
        )
        .groupBy("lang", "ngram")
        .agg(
            F.sum("count").alias("in_all"),
            F.sum(F.when(~F.col("held_back"), F.col("count"))).alias("in_rest"),
        )
    )
    calibration_models = LanguageModels(_build_models(counts_df, "in_rest", max_ngrams))
    limits = _calibrate(
        labelled_df.filter("held_back"), calibration_models, false_rejection_rate
    )
    return LanguageModels(_build_models(counts_df, "in_all", max_ngrams), limits)


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        indexed_table = pa.table(batch).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        groups = indexed_table.group_by(["lang", "held_back"], use_threads=False)
        for group in groups.aggregate([("row", "list")]).to_pylist():
            partial_counts = [
                np.unique(character_ngrams(chunk)[0], return_counts=True)
                for _, chunk in iter_text_chunks(batch["text"].take(group["row_list"]))
            ]
            all_ngrams, counts = map(np.concatenate, zip(*partial_counts))
            ngrams, ngram_ids = np.unique(all_ngrams, return_inverse=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(group["lang"], len(ngrams)),
                    "held_back": pa.repeat(group["held_back"], len(ngrams)),
                    "ngram": ngrams.view(np.int64),
                    "count": np.bincount(ngram_ids, counts).astype(np.int64),
                }
            )


def _build_models(
    counts_df: DataFrame, count_col: str, max_ngrams: int
) -> dict[str, CharacterModel]:
    observed_df = counts_df.select(
        "lang", "ngram", F.col(count_col).alias("count")
    ).dropna()
    sizes = dict(observed_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not (languages := sorted(sizes)):
        return {}
    if sum(sizes.values()) > max_ngrams:
        return build_sharded_models(observed_df, languages, max_ngrams)
    counts_table = observed_df.toArrow().sort_by("ngram")
    tables = {lang: counts_table.filter(pc.field("lang") == lang) for lang in languages}
    return {
        lang: CharacterModel.from_counts(
            table["ngram"].to_numpy().view(np.uint64), table["count"].to_numpy()
        )
        for lang, table in tables.items()
    }


def _calibrate(
    holdout_df: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> dict[str, tuple[float, float]]:
    """Set each threshold midway between known- and unknown-language cross-entropy, plus a margin.

    The runner-up estimates a text's cross-entropy had its language not been trained. Short texts
    vary most, so the margin shrinks with length. Rounding keeps percentile aggregation state small.
    """
    predictions_df = holdout_df.select(
        "lang", identify_language("text", models).alias("verdict")
    )
    correct_df = materialize(predictions_df).filter(
        "lang = verdict.lang AND verdict.characters > 0"
    )
    bits = F.col("verdict.bits")
    unknown_bits = F.coalesce("verdict.runner_up_bits", 3 * bits)
    midpoint = F.median(F.round((bits + unknown_bits) / 2, 2))
    bases = dict(correct_df.groupBy("lang").agg(midpoint).collect())
    if not bases:
        return {}
    excess = F.greatest(bits - _lookup_by_language(bases), F.lit(0)) * F.sqrt(
        "verdict.characters"
    )
    margins_df = correct_df.groupBy("lang").agg(
        F.percentile(F.ceil(excess), 1 - false_rejection_rate)
    )
    return {lang: (bases[lang], margin) for lang, margin in margins_df.collect()}


def _lookup_by_language(values: Mapping[str, float]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("lang")
    ]
