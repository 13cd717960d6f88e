"""Partition the nodes of an LSH forest into tiles, each small enough for one task to search.

Small nodes with the same minimum ``text_no`` share a tile, so a group of near-duplicates is
shuffled roughly once rather than once per tree. Other nodes are hash-partitioned into blocks. Each
block gets its own tile, and each pair of blocks is compared in another tile, as sides 1 and -1. No
candidates are capped or dropped.

Each layout returns tile assignments ``(text_no, tile, side, trees)``, where ``trees`` is a bitmask
of the trees to search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.lsh_forest import DEPTH, LABEL_BITS, LshForest
from stockflow.llm.tasks import broadcast_if_small
from stockflow.operators.joins import join_dimension, lookup
from stockflow.scratch import materialize

BLOCK_SHINGLES = 500_000
# Minimum load per text, in shingles. This also bounds the number of texts and pairs per block.
_MIN_LOAD = 1_000
_SMALL_NODES_PER_BLOCK = 8


def load() -> Column:
    """Return an aggregate expression for the size of a group of texts, in blocks."""
    return F.sum(F.greatest("shingles", F.lit(_MIN_LOAD))) / BLOCK_SHINGLES


def find_shared_nodes(texts_df: DataFrame, forest: LshForest) -> DataFrame:
    """Return one row per text and node, for nodes at depth ``forest.floor`` with multiple texts."""
    prefix = F.shiftrightunsigned("path", LABEL_BITS * (DEPTH - forest.floor))
    entries_df = texts_df.select(
        "text_no", "shingles", F.posexplode("paths").alias("tree", "path")
    )
    entries_df = entries_df.withColumn("node", F.xxhash64("tree", prefix))
    shared_df = materialize(
        entries_df.groupBy("node")
        .agg(
            F.when(load() <= 1 / _SMALL_NODES_PER_BLOCK, F.min("text_no")).alias(
                "packed_with"
            ),
            F.count("*").alias("texts"),
            F.least(F.ceil(load()), F.count("*")).alias("blocks"),
        )
        .filter("texts > 1")
    )
    count, max_texts = shared_df.agg(F.count("*"), F.max("texts")).first()
    members_df = entries_df.select("node", "tree", "text_no")
    joined_df = lookup(
        members_df, broadcast_if_small(shared_df, count), ["node"], max_texts or 0
    )
    return joined_df.filter("texts > 1")


def tile_all_pairs(nodes_df: DataFrame) -> DataFrame:
    """Assign tiles that cover every pair of texts in each node."""
    return _assign_tiles(
        nodes_df,
        _hash_to_block(F.col("blocks")),
        F.sequence(F.lit(0), F.col("blocks") - 1),
    )


def tile_within_blocks(nodes_df: DataFrame) -> DataFrame:
    """Assign tiles that cover only pairs of texts in the same block."""
    block = _hash_to_block(F.col("blocks"))
    return _assign_tiles(nodes_df, block, F.array(block))


def tile_outside_largest_component(
    nodes_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Assign tiles that cover every pair in a node, except pairs within its largest component."""
    component = F.coalesce("component", "text_no")
    labelled_df = nodes_df.join(components_df, "text_no", "left").withColumn(
        "component", component
    )
    labelled_df = materialize(labelled_df)
    sizes_df = labelled_df.groupBy("node", "component").count()
    largest_df = sizes_df.groupBy("node").agg(
        F.max(F.struct("count", "component")).alias("main")
    )

    def count_blocks(num_texts: Column) -> Column:
        return F.ceil(F.col("blocks") * num_texts / F.col("texts"))

    blocks_inside = count_blocks(F.col("main.count"))
    blocks_outside = count_blocks(F.col("texts") - F.col("main.count"))
    in_largest = F.col("component") == F.col("main.component")
    block = F.when(
        in_largest, blocks_outside + _hash_to_block(blocks_inside)
    ).otherwise(_hash_to_block(blocks_outside))
    other_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, blocks_outside).otherwise(blocks_outside + blocks_inside)
        - 1,
    )
    multi_component_df = join_dimension(
        labelled_df, materialize(largest_df), ["node"]
    ).filter(blocks_outside > 0)
    return _assign_tiles(multi_component_df, block, other_blocks)


def tile_outside_largest_clique(
    nodes_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Assign tiles that cover every pair in a node, except pairs within its largest clique."""
    nodes_df = materialize(nodes_df)
    member_counts_df = (
        nodes_df.join(members_df, "text_no")
        .groupBy("node")
        .agg(F.count("*").alias("members"))
    )
    joined_df = join_dimension(nodes_df, materialize(member_counts_df), ["node"])
    has_pair = F.zeroifnull("members") > 1
    pruned_df = tile_outside_largest_component(
        joined_df.filter(has_pair), members_df.toDF("text_no", "component")
    )
    return tile_all_pairs(joined_df.filter(~has_pair)).union(pruned_df)


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("text_no", "node"), num_blocks)


def _assign_tiles(
    nodes_df: DataFrame, block: Column, other_blocks: Column
) -> DataFrame:
    other_block = F.col("other")
    block_pair = F.xxhash64(
        "node", F.least(block, other_block), F.greatest(block, other_block)
    )
    tile = F.when(F.col("packed_with").isNull(), block_pair).otherwise(
        F.xxhash64("packed_with")
    )
    return (
        nodes_df.withColumn("other", F.explode(other_blocks))
        .groupBy(
            "text_no",
            tile.alias("tile"),
            F.signum(other_block - block).cast("int").alias("side"),
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, tree)")).alias("trees"))
    )
