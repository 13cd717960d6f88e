"""Exact copies, found by progressive refinement with built-in functions only.

Texts are grouped by length, those that share a length by the hash of a prefix, and only those that
still have company are normalised and hashed in full. The first scan keeps twelve bytes a row. The
second learns which groups survived from a bit set of bounded size, so that no text is ever shuffled
to find out, however many groups there are.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.sieve import BLOOM_FILTER_WORDS, with_bloom_filter_flag
from stockflow.llm.tasks import text_or_empty, unique_column_name
from stockflow.operators.joins import join_dimension
from stockflow.operators.ranking import top_per_key
from stockflow.scratch import materialize


@dataclass(frozen=True)
class ExactDedupConfig:
    """When texts are equal, and how they are told apart on the way.

    ``ignore_case`` folds A to Z and nothing else. The other two settings change no result. A longer
    prefix spares more texts the full hash. So do more ``sieve_words``, the most 64-bit words that
    are broadcast: a text is hashed in vain if its bit is also that of a surviving group.
    """

    ignore_case: bool = False
    prefix_chars: int = 128
    sieve_words: int = BLOOM_FILTER_WORDS

    def normalised(self, text: Column) -> Column:
        text = text_or_empty(text)
        if not self.ignore_case:
            return text
        # lower() is much the faster, but beyond ASCII it would fold other letters as well.
        folded = F.translate(text, ascii_uppercase, ascii_lowercase)
        return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
            folded
        )

    def length(self, text: Column) -> Column:
        return F.octet_length(text_or_empty(text))

    def prefix_hash(self, text: Column) -> Column:
        return F.xxhash64(self.normalised(F.substring(text, 1, self.prefix_chars)))

    def full_hash(self, text: Column) -> Column:
        """The SHA-256 of the normalised text in UTF-8, as hexadecimal digits."""
        return F.sha2(self.normalised(text), 256)


def mark_exact_duplicates(
    documents: DataFrame,
    refinement: ExactDedupConfig = ExactDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every row without its text, and with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts exactly one row is kept: that of the largest key, which is the group's
    ``keep_id``. A null key is the smallest, and of rows that tie, such as repeated ones, any one is
    kept. A null text equals the empty one. Other columns pass through, but for any that has one of
    the three new names. An empty table gives no rows. A very long text takes a few times its size
    in one task while it is hashed.
    """
    digest = unique_column_name(documents, "digest")
    place = unique_column_name(documents, "place")
    hashed = _with_digests(documents, refinement, text, digest).drop(text)
    numbered = hashed.withColumn(place, F.monotonically_increasing_id())
    rows = materialize(numbered.drop("keep_id", "group_size", "kept"))
    survivors = rows.filter(F.col(digest).isNotNull())

    name = unique_column_name(rows, "group")
    last = F.max(F.struct(F.col(key).alias("key"), F.col(place).alias("place")))
    facts = F.struct(last.alias("last"), F.count("*").alias("size"))
    groups = survivors.groupBy(digest).agg(facts.alias(name))
    group = F.col(name)
    # Texts that the full hash tells apart are alone after all, and add nothing to the joined table.
    grouped = join_dimension(
        survivors, materialize(groups.filter(group["size"] > 1)), [digest]
    )
    placed = rows.filter(F.col(digest).isNull()).unionByName(
        grouped, allowMissingColumns=True
    )
    marks = {
        "keep_id": F.coalesce(group["last"]["key"], key),
        "group_size": F.coalesce(group["size"], F.lit(1)),
        "kept": group.isNull() | (group["last"]["place"] == F.col(place)),
    }
    return placed.withColumns(marks).drop(name, digest, place)


def drop_exact_duplicates(
    documents: DataFrame,
    refinement: ExactDedupConfig = ExactDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows that ``mark_copies`` would keep, with all their columns.

    Only surviving texts are shuffled, and each task sends on one row of each group.
    """
    digest = unique_column_name(documents, "digest")
    place = unique_column_name(documents, "place")
    rows = _with_digests(documents, refinement, text, digest)
    survivors = rows.filter(F.col(digest).isNotNull())
    leaders = top_per_key(survivors, [digest], [F.desc_nulls_last(key)], 1, place).drop(
        place
    )
    return rows.filter(F.col(digest).isNull()).unionByName(leaders).drop(digest)


def _with_digests(
    documents: DataFrame, refinement: ExactDedupConfig, text: str, name: str
) -> DataFrame:
    """Add the full hash of each text that its length and prefix leave in doubt, otherwise null."""
    body, words = F.col(text), refinement.sieve_words
    length = refinement.length(body)
    prefix = refinement.prefix_hash(body)
    outlines = materialize(
        documents.select(length.alias("length"), prefix.alias("prefix"))
    )
    by_length = with_bloom_filter_flag(
        outlines, [F.col("length")], _shared(outlines, "length"), "passes", words
    )
    by_prefix = _shared(by_length.filter("passes"), "length", "prefix")
    sifted = with_bloom_filter_flag(documents, [length, prefix], by_prefix, name, words)
    return sifted.withColumn(
        name, F.when(F.col(name), F.unhex(refinement.full_hash(body)))
    )


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
