"""Detect cliques of near-duplicate texts in dense clusters without all-pairs comparison.

Given any pivot set of ``p`` shingles, suppose a text is missing ``m`` of them and has ``e`` extra.
Two texts then have an intersection of at least ``p - m1 - m2`` shingles and a union of at most
``p + e1 + e2``. So all texts whose ``(p - 2m) / (p + 2e)`` reaches the threshold form a clique.

A cluster (the ``mass`` column) is a connected component of oversized LSH forest nodes. Its pivots
are built from a small sample of its texts, the pivot candidates, and every text is compared with
those pivots. Pivot choice only affects performance: texts outside any clique fall back to pairwise
comparison.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm import forest_tiles
from stockflow.llm.arrays import run_start_mask
from stockflow.llm.lsh_forest import LshForest, ShingleSets
from stockflow.llm.tasks import Batches, iter_group_chunks
from stockflow.operators.graphs import connected_components
from stockflow.operators.joins import join_dimension
from stockflow.operators.ranking import top_per_key
from stockflow.scratch import materialize

# For nodes with at most this many texts, pairwise comparison is faster than clique detection.
MASS_TEXTS = 256
_NUM_PIVOT_CANDIDATES = 15

# Clique ids are negative, so a text outside any clique can use its text_no without a collision.
MEMBER_SCHEMA = "text_no long, clique long"


def assign_tiles_with_pivot_candidates(
    oversized_nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Hash-partition each cluster into tiles and replicate its pivot candidates to all of them."""
    members = materialize(
        _group_overlapping_nodes(oversized_nodes).join(
            texts.select("text_no", "shingles"), "text_no"
        )
    )
    num_blocks = F.least(F.ceil(forest_tiles.load()), F.count("*")).alias("blocks")
    with_block_counts = join_dimension(
        members, materialize(members.groupBy("mass").agg(num_blocks)), ["mass"]
    )
    assigned = with_block_counts.withColumn(
        "block", F.pmod(F.xxhash64("text_no"), "blocks")
    )

    is_short = F.col("shingles") * _NUM_PIVOT_CANDIDATES <= forest_tiles.BLOCK_SHINGLES
    candidates = (
        top_per_key(
            with_block_counts,
            ["mass"],
            [F.xxhash64("text_no"), F.col("text_no")],
            _NUM_PIVOT_CANDIDATES,
            "place",
        )
        .filter(is_short | (F.col("place") == 1))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return assigned.unionByName(candidates, allowMissingColumns=True).select(
        "text_no",
        F.xxhash64("mass", "block").alias("tile"),
        F.isnotnull("place").alias("votes"),
    )


def prove(forest: LshForest, batches: Batches) -> Batches:
    """Yield ``MEMBER_SCHEMA`` rows per complete tile. A cluster's tiles derive the same pivots."""
    for tiles in iter_group_chunks(batches, "tile", "text"):
        starts = np.flatnonzero(run_start_mask(tiles["tile"].to_numpy()))
        for start, stop in pairwise([*starts, len(tiles)]):
            yield _find_clique_members(forest, tiles[start:stop].sort_by("text_no"))


def count_clique_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Count links within cliques without enumerating them, as ``text_no, connected_to, links``."""
    with_copies = members.join(texts.select("text_no", "copies"), "text_no")
    totals = materialize(
        with_copies.groupBy("clique").agg(F.sum("copies").alias("total"))
    )
    return join_dimension(with_copies, totals, ["clique"]).select(
        "text_no",
        F.col("clique").alias("connected_to"),
        (F.col("total") - F.col("copies")).alias("links"),
    )


def _group_overlapping_nodes(oversized_nodes: DataFrame) -> DataFrame:
    """Cluster nodes that share a text and return ``text_no, mass``.

    Each text belongs to at most one node per tree.
    """
    texts = materialize(
        oversized_nodes.groupBy("text_no").agg(F.collect_list("node").alias("nodes"))
    )
    with_min_node = texts.withColumn("node", F.array_min("nodes"))
    components = connected_components(
        with_min_node.select("node", F.explode("nodes")).toDF("a", "b")
    )
    with_component = join_dimension(
        with_min_node.drop("nodes"), materialize(components), ["node"]
    )
    return with_component.select(
        "text_no", F.coalesce("component", "node").alias("mass")
    )


def _find_clique_members(forest: LshForest, tile: pa.Table) -> pa.RecordBatch:
    """Greedily assign a tile's texts to cliques.

    Build a pivot from the candidates similar to the first one, then repeat with the rest.
    """
    sets = ShingleSets(*forest.shingles(tile["text"].to_pylist()))
    text_ids = tile["text_no"].to_numpy()
    is_candidate = tile["votes"].to_numpy()
    cliques = np.zeros(len(tile), np.int64)
    candidates = np.flatnonzero(is_candidate)
    while len(candidates):
        is_similar = (
            sets.similarity(np.full(len(candidates), candidates[0]), candidates)
            >= forest.threshold
        )
        is_member = sets.assured_similarity(candidates[is_similar]) >= forest.threshold
        cliques[is_member & (cliques == 0)] = -1 - text_ids[candidates[0]]
        candidates = candidates[~is_similar]
    return pa.record_batch({"text_no": text_ids, "clique": cliques}).filter(
        (cliques < 0) & ~is_candidate
    )
