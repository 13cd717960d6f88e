"""Bloom filter pre-filtering to avoid shuffling rows that cannot match.

A key list grows with the corpus and cannot be broadcast, but a bounded-size Bloom filter can. A row
whose bit is clear is definitely not in the list; a row whose bit is set may be. The false positive
rate rises as the filter fills up, which costs time but never changes results.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tasks import unique_column_name

# Maximum number of 64-bit words to broadcast.
BLOOM_FILTER_WORDS = 1 << 20


def with_bloom_filter_flag(
    df: DataFrame,
    keys: Sequence[Column],
    keys_df: DataFrame,
    flag_col: str,
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a flag that is true for rows whose keys are in ``keys_df``, plus some false positives."""

    def get_word_and_mask(columns: Sequence[Column]) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(*columns), F.lit(64 * n_words))
        one = F.lit(1).cast("long")
        return F.shiftright(bit_index, 6), F.call_function(
            "shiftleft", one, (bit_index % 64).cast("int")
        )

    word_index, mask = get_word_and_mask(
        [keys_df[column] for column in keys_df.columns]
    )
    word_col = unique_column_name(df, f"{flag_col}_word")
    bloom_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(flag_col)
    )
    word_index, mask = get_word_and_mask(keys)
    probed_df = df.join(
        F.broadcast(bloom_df), word_index == F.col(word_col), "left"
    ).drop(word_col)
    return probed_df.withColumn(flag_col, F.zeroifnull(flag_col).bitwiseAND(mask) != 0)


def join_sparse(
    left_df: DataFrame,
    left_key: Column,
    right_df: DataFrame,
    right_key: Column,
    how: Literal["inner", "left"] = "left",
) -> DataFrame:
    """Join a wide ``left_df`` to a narrow ``right_df``, shuffling only left rows that may match."""
    flag_col = unique_column_name(left_df, "passes")
    flagged_df = with_bloom_filter_flag(
        left_df, [left_key], right_df.select(right_key.alias("key")), flag_col
    )
    joined_df = flagged_df.filter(F.col(flag_col)).join(
        right_df.hint("shuffle_hash"), left_key == right_key, how
    )
    if how == "left":
        joined_df = joined_df.unionByName(
            flagged_df.filter(~F.col(flag_col)), allowMissingColumns=True
        )
    return joined_df.drop(flag_col)
