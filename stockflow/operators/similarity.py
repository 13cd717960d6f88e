"""Fuzzy text matching with MinHash locality-sensitive hashing (LSH)."""

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import trigrams
from stockflow.operators.joins import join_repeated
from stockflow.scratch import materialize
from stockflow.session import task_count

_HASHES_PER_BAND = 6
_MISS_RATE = 0.002


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Fuzzy-join two DataFrames on ``text``, returning ``(left_text, right_text, similarity)``.

    Similarity is the Jaccard index of the texts' trigrams. Only texts that match on a whole band
    of MinHash values are compared (Broder, "On the resemblance and containment of documents",
    1997). Every reported similarity is exact and meets the threshold. Equal trigram sets always
    match; a pair right at the threshold is missed 0.2% of the time, and closer pairs less often.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("Banding pays off only for a threshold from 0.5 to 1")
    band_match_prob = threshold**_HASHES_PER_BAND
    num_bands = ceil(log(_MISS_RATE) / log(1 - band_match_prob)) if threshold < 1 else 1
    texts = left.select("text", F.lit(True).alias("is_left")).unionByName(
        right.select("text", F.lit(False).alias("is_left"))
    )
    buckets = materialize(
        _build_lsh_buckets(texts.filter(F.length("text") >= 3).distinct(), num_bands)
    )

    def nest_as(alias: str, df: DataFrame) -> DataFrame:
        return df.select("bucket", F.struct("text", "grams", "bitmap").alias(alias))

    candidates = join_repeated(
        nest_as("a", buckets.filter("is_left")),
        nest_as("b", buckets.filter("NOT is_left")),
        ["bucket"],
    )
    similarity = _jaccard_similarity(
        trigrams(F.col("left_text")), trigrams(F.col("right_text"))
    )
    return (
        candidates.filter(_may_meet_threshold(F.col("a"), F.col("b"), threshold))
        .select(F.col("a.text").alias("left_text"), F.col("b.text").alias("right_text"))
        .distinct()
        .withColumn("similarity", similarity)
        .filter(F.col("similarity") >= threshold)
    )


def _build_lsh_buckets(texts: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per text and band, where ``bucket`` is a hash of the band's MinHash values.

    ``grams`` counts the text's trigrams, and ``bitmap`` has one of its 64 bits set for each.
    """
    seeds = (
        F.col("band") * _HASHES_PER_BAND + position
        for position in range(_HASHES_PER_BAND)
    )
    num_tasks = task_count(texts.sparkSession)
    # Grouping by a hash, not by the text, keeps the cost linear in the text's length.
    keyed = texts.withColumn("key", F.xxhash64(*texts.columns)).repartition(
        num_tasks, "key"
    )
    signatures = (
        keyed.select("key", F.explode(trigrams(F.col("text"))).alias("gram"))
        .withColumn("gram", F.xxhash64("gram"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("key", "band")
        .agg(
            F.xxhash64(*(F.min(F.xxhash64(seed, "gram")) for seed in seeds)).alias(
                "bucket"
            ),
            F.count("*").alias("grams"),
            F.bit_or(F.expr("shiftleft(1L, INT(gram & 63))")).alias("bitmap"),
        )
    )
    return signatures.join(keyed.hint("shuffle_hash"), "key").drop("key", "band")


def _may_meet_threshold(left: Column, right: Column, threshold: float) -> Column:
    """Cheap prefilter with no false negatives: each differing bit implies an unshared trigram."""
    hamming_distance = F.bit_count(left["bitmap"].bitwiseXOR(right["bitmap"]))
    max_distance = (left["grams"] + right["grams"]) * (1 - threshold) / (1 + threshold)
    return hamming_distance <= F.ceil(max_distance)


def _jaccard_similarity(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))
