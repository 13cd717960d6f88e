"""Mix sources according to target weights, using only built-in Spark functions.

Each source's documents are ordered by a seeded hash and repeated over multiple epochs. The mix
samples from that sequence until the source's word budget is met exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tasks import broadcast_if_small, unique_column_name
from stockflow.operators.ordered import OrderedGroups
from stockflow.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    ``weights`` is either a ``(source, weight)`` DataFrame or a list. In a DataFrame, duplicate
    sources are summed and missing sources get zero weight. A list is assigned round-robin to the
    sources in code-point order, nulls last. The target word count is ``scale`` times that of the
    corpus. Each source is read at most ``max_epochs`` times, and any shortfall is redistributed
    among the other sources by weight.
    """

    weights: DataFrame | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(
    documents: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many words the mix samples from each row, including repeats.

    Returns ``doc_id, source, text_hash, size, source_size, target, taken``. Words are delimited by
    ASCII whitespace; a null or empty text has size 0 and contributes nothing. A null source is
    treated as a separate source. Null and duplicate ids are allowed, and duplicate rows each count.
    For each source, ``taken`` sums to the rounded target regardless of partitioning. Empty input
    produces an empty plan.
    """
    stream_df = _stream(documents, mixture, id_col, text_col, source_col)
    sampled_words = (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken")
    return stream_df.select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", sampled_words
    )


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus with the columns of ``documents``, repeating rows as planned.

    For each source, the copy that exhausts the budget is truncated after its last sampled word.
    Nulls, empty texts and duplicates are handled as in ``plan_mix``. Rows with the same id, source
    and text are interchangeable, so if the cutoff falls among them, one of them supplies the
    remaining columns for all.

    Texts are not shuffled: comparing a row's sort key with its source's cutoff determines whether
    the final epoch includes it. Rows exactly at a cutoff are fetched by a second scan.
    """
    cutoff_col = unique_column_name(documents, "cut")
    partial_col = unique_column_name(documents, "part")
    cutoff = F.col(cutoff_col)
    partial = F.col(partial_col)
    stream_df = materialize(_stream(documents, mixture, id_col, text_col, source_col))
    cutoff_keys_df = (
        stream_df.filter("extra < size").groupBy("source", "epochs").agg(F.min("place"))
    )
    cutoffs_df = cutoff_keys_df.toDF("source", "epochs", "place").select(
        F.struct("*").alias(cutoff_col)
    )
    cutoffs_df = broadcast_if_small(materialize(cutoffs_df))

    def join_cutoffs(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(cutoffs_df, F.col(join_key).eqNullSafe(cutoff["source"]))

    non_blank_df = join_cutoffs(
        documents.filter(F.col(text_col).rlike(r"\S")), source_col
    )
    sort_key = _row_sort_key(mixture, F.col(id_col), F.xxhash64(text_col))
    num_copies = (cutoff["epochs"] + (sort_key < cutoff["place"]).cast("int")).cast(
        "int"
    )
    full_copies_df = non_blank_df.withColumn(
        partial_col, F.explode(F.array_repeat(F.lit(0), num_copies))
    )

    partials_df = join_cutoffs(stream_df.filter("extra > 0"), "source").filter(
        F.col("place") == cutoff["place"]
    )
    partials_df = partials_df.select(
        F.struct("source", "size", "extra").alias(partial_col)
    )
    at_cutoff_df = non_blank_df.filter(sort_key == cutoff["place"]).dropDuplicates(
        [source_col]
    )
    truncated_text = F.when(
        partial["extra"] < partial["size"],
        _first_words(F.col(text_col), partial["extra"]),
    )
    final_copies_df = at_cutoff_df.join(
        partials_df, F.col(source_col).eqNullSafe(partial["source"])
    )
    final_copies_df = final_copies_df.withColumn(
        text_col, F.coalesce(truncated_text, text_col)
    )
    return full_copies_df.drop(cutoff_col, partial_col).union(
        final_copies_df.drop(cutoff_col, partial_col)
    )


def _stream(
    documents: DataFrame, mixture: Mixture, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Compute each row's sort key (``place``), full ``epochs`` and final-epoch ``extra`` words."""
    word_counts_df = materialize(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.xxhash64(text_col).alias("text_hash"),
            F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    sort_key = _row_sort_key(mixture, F.col("doc_id"), F.col("text_hash"))
    ordered = OrderedGroups.of(
        word_counts_df.withColumn("draw", sort_key.draw), ["source"], ["draw", "doc_id"]
    )
    cumulative_df = ordered.running_sum("reached", F.col("size")).rows
    budgets_df = broadcast_if_small(
        _allocate_word_budgets(word_counts_df, mixture).withColumnRenamed(
            "source", "name"
        )
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_words = budget % epoch_size - (F.col("reached") - F.col("size"))
    return cumulative_df.join(
        budgets_df, F.col("source").eqNullSafe(F.col("name"))
    ).select(
        *word_counts_df.columns,
        "source_size",
        "target",
        sort_key.alias("place"),
        F.call_function("div", budget, epoch_size).alias("epochs"),
        F.least(F.greatest(remaining_words, F.lit(0)), "size").alias("extra"),
    )


def _row_sort_key(mixture: Mixture, doc_id: Column, text_hash: Column) -> Column:
    """Build the sort key for rows within a source. Only rows with the same id and text tie."""
    seeded_hash = F.xxhash64(F.lit(mixture.seed), doc_id, text_hash)
    return F.struct(seeded_hash.alias("draw"), doc_id.alias("doc_id"))


def _allocate_word_budgets(word_counts_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate budgets by water-filling: each source gets ``min(level * weight, cap)`` words.

    Sources saturate in order of their cap-to-weight ratio. Capping any prefix of that order and
    redistributing the remainder never overestimates the level, so the maximum is the true level.
    """
    sources_df = _with_weights(
        word_counts_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        mixture,
    )
    total_words, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = F.col("source_size") * mixture.max_epochs
    active_sources_df = sources_df.filter("weight > 0").withColumn(
        "full_at", cap / F.col("weight")
    )
    cumulative_df = (
        OrderedGroups.of(active_sources_df, [], ["full_at", "source"])
        .running_sum("caps", cap)
        .running_sum("weights", F.col("weight"))
        .rows
    )
    remaining_words = F.lit(total_words) * float(mixture.scale) - (F.col("caps") - cap)
    remaining_weight = F.lit(total_weight) - (F.col("weights") - F.col("weight"))
    (level,) = cumulative_df.agg(
        F.max(remaining_words / remaining_weight.cast("double"))
    ).first()
    target = F.least(
        cap.cast("double"), F.col("weight").cast("double") * (level or 0.0)
    )
    return sources_df.select("source", "source_size", target.alias("target"))


def _with_weights(sources_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's weight, cast to decimal so that sums do not depend on summation order."""
    if isinstance(mixture.weights, DataFrame):
        weights_df = mixture.weights.groupBy(F.col("source").alias("name")).sum(
            "weight"
        )
        df = sources_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        weight = F.col("sum(weight)")
    else:
        df = (
            OrderedGroups.of(sources_df, [], [F.asc_nulls_last("source")])
            .row_number("turn")
            .rows
        )
        weights = [float(weight) for weight in mixture.weights]
        weight = F.lit(weights)[((F.col("turn") - 1) % len(weights)).cast("int")]
    weight = F.greatest(weight, F.lit(0)).cast("decimal(27,12)")
    return materialize(df.select("source", "source_size", weight.alias("weight")))


def _first_words(text: Column, count: Column) -> Column:
    words_with_leading_space = F.split(text, r"(?<=\S)(?=\s)")
    return F.array_join(F.slice(words_with_leading_space, 1, count.cast("int")), "")
