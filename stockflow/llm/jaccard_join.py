"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Compute a signature for every row and deduplicate identical texts.
2. Truncate the forest's tries at the minimum search depth and fetch only texts that share a node
   at that depth. Partition the nodes into tiles of bounded size (``forest_tiles``).
3. Search from full paths, shortening the matched prefix one label at a time and verifying each new
   candidate pair exactly, down to the depth at which every individual link meets the target recall.
4. Emit link counts and a spanning forest instead of pairs. Its connected components are the
   near-duplicate clusters.

In skewed nodes, all pairs in a dense cluster are proven to be linked in bulk (``cliques``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm import cliques, forest_tiles
from stockflow.llm.lsh_forest import DEPTH, LshForest
from stockflow.llm.sieve import join_sparse
from stockflow.llm.tasks import (
    Batches,
    as_column,
    map_batches,
    map_texts,
    unique_column_name,
    iter_group_chunks,
)
from stockflow.operators.graphs import connected_components
from stockflow.operators.joins import join_dimension
from stockflow.scratch import materialize

_LINK_REPORT_SCHEMA = "text_no long, connected_to long, links long"


class JaccardJoinResult(NamedTuple):
    """Result rows, search depth, and a lower bound on the probability of finding each link."""

    rows: DataFrame
    depth: int
    recall: float


def jaccard_join(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    key: str = "doc_id",
    text: str = "text",
) -> JaccardJoinResult:
    """Link documents by full-text similarity, returning ``doc_id, class_id, n_links`` per row.

    ``class_id`` is the minimum id in the row's cluster, a connected component of linked rows.
    ``n_links`` counts other rows that meet the similarity threshold, including exact duplicates.

    Text is lower-cased and split on ASCII whitespace, and shingles are compared by 64-bit hash.
    A text shorter than the shingle size forms one shingle. Null texts and texts without words have
    no links. The threshold is inclusive. Repeated rows are treated like any other duplicates, null
    ids sort last, and empty input gives empty output.

    A dense cluster of texts that are all close to one central text takes linear time. An outlier
    in the cluster is compared with every other member.
    """
    corpus = _Corpus.signed_by(forest, documents, key, text)
    result = corpus.count_links()
    return result._replace(rows=corpus.members(result.rows))


def group_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the same ``doc_id, class_id`` as ``jaccard_join``, without counting links.

    Edge cases are handled identically. A large near-duplicate cluster has a quadratic number of
    links, but takes linear time here.
    """
    corpus = _Corpus.signed_by(forest, documents, key, text)
    return corpus.members(corpus.connect()).drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``group_near_duplicates`` cluster, with all columns.

    Ties on both id and text are broken arbitrarily. Texts without words are always kept. Only
    near-duplicate candidates have their text shuffled.
    """
    corpus = _Corpus.signed_by(forest, documents, key, text)
    temp_col = unique_column_name(documents, "surplus")
    duplicates_df = materialize(
        corpus.surplus(corpus.connect()).select(F.struct("*").alias(temp_col))
    )
    join_key = _row_join_key(F.col(key), F.col(text))
    duplicate = F.col(temp_col)
    unique_df = (
        join_sparse(documents, join_key, duplicates_df, duplicate["row"])
        .filter(duplicate.isNull())
        .drop(temp_col)
    )
    repeated_canonical_df = duplicates_df.filter(duplicate["leads"])
    if repeated_canonical_df.isEmpty():
        return unique_df
    repeated_rows_df = join_sparse(
        documents, join_key, repeated_canonical_df, duplicate["row"], "inner"
    ).drop(temp_col)
    return unique_df.union(repeated_rows_df.dropDuplicates([key, text]))


@dataclass(frozen=True)
class _Corpus:
    """Input rows ``(doc_id, text)``, their hashes ``(doc_id, digest)``, and the distinct texts."""

    forest: LshForest
    rows: DataFrame
    digests: DataFrame
    texts: DataFrame

    @classmethod
    def signed_by(
        cls, forest: LshForest, documents: DataFrame, key: str, text: str
    ) -> _Corpus:
        rows_df = documents.select(key, F.col(text).cast("string")).toDF(
            "doc_id", "text"
        )
        signature = map_texts(
            "text", forest.sign, "struct<shingles long, paths array<long>>"
        )
        signatures_df = rows_df.select(
            "doc_id", F.md5("text").alias("digest"), signature.alias("signature")
        )
        signatures_df = materialize(
            signatures_df.select("doc_id", "digest", "signature.*")
        )
        texts_df = materialize(
            signatures_df.filter("shingles > 0")
            .groupBy("digest", "shingles", "paths")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
            .withColumn("text_no", F.monotonically_increasing_id())
        )
        return cls(forest, rows_df, signatures_df.select("doc_id", "digest"), texts_df)

    def count_links(self) -> JaccardJoinResult:
        """Report all links, proving those within cliques in bulk and verifying others pairwise."""
        nodes_df = forest_tiles.find_shared_nodes(self.texts, self.forest)
        if (
            skewed_df := nodes_df.filter(F.col("texts") > cliques.MASS_TEXTS)
        ).isEmpty():
            return self.search(forest_tiles.tile_all_pairs(nodes_df))
        tiles_df = self._tiles(
            materialize(
                cliques.assign_tiles_with_pivot_candidates(skewed_df, self.texts)
            )
        )
        prove_cliques = partial(cliques.prove, self.forest)
        members_df = materialize(
            map_batches(tiles_df, prove_cliques, cliques.MEMBER_SCHEMA)
        )
        assignments_df = forest_tiles.tile_outside_largest_clique(
            nodes_df, members_df
        ).join(members_df, "text_no", "left")
        result = self.search(assignments_df, F.coalesce("clique", "text_no"))
        return result._replace(
            rows=result.rows.unionByName(
                cliques.count_clique_links(members_df, self.texts)
            )
        )

    def search(
        self, assignments_df: DataFrame, clique: Column | str = "text_no"
    ) -> JaccardJoinResult:
        """Verify all pairs that collide at ``forest.floor`` or deeper and differ in ``clique``.

        As a result, other texts cannot reduce the probability of finding a link.
        """
        forest = self.forest
        tiles_df = self._tiles(materialize(assignments_df)).withColumn(
            "clique", as_column(clique)
        )
        reports_df = materialize(
            map_batches(tiles_df, partial(_link_tiles, forest), _LINK_REPORT_SCHEMA)
        )
        return JaccardJoinResult(
            reports_df, forest.floor, forest.chance(forest.threshold, forest.floor)
        )

    def connect(self) -> DataFrame:
        """Report enough links to connect every cluster.

        Skewed nodes are searched within each block first. A second pass covers only pairs with a
        text outside the node's largest component.
        """
        nodes_df = forest_tiles.find_shared_nodes(self.texts, self.forest)
        reports_df = self.search(forest_tiles.tile_within_blocks(nodes_df)).rows
        if (skewed_df := nodes_df.filter("blocks > 1")).isEmpty():
            return reports_df
        remaining_df = forest_tiles.tile_outside_largest_component(
            skewed_df, _find_components(reports_df)
        )
        return reports_df.unionByName(self.search(remaining_df).rows)

    def members(self, reports_df: DataFrame) -> DataFrame:
        return join_dimension(
            self.digests, self.classes(reports_df), ["digest"]
        ).select(
            "doc_id",
            F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def classes(self, reports_df: DataFrame) -> DataFrame:
        """Return ``digest, leader, n_links`` for each text with a link or an exact duplicate."""
        link_counts_df = reports_df.groupBy("text_no").agg(
            F.sum("links").alias("links")
        )
        clustered_df = materialize(
            self.texts.join(link_counts_df, "text_no", "left")
            .join(_find_components(reports_df), "text_no", "left")
            .select(
                "doc_id",
                "digest",
                F.coalesce("component", "text_no").alias("component"),
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            )
            .filter("n_links > 0")
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        canonical_df = materialize(
            clustered_df.groupBy("component").agg(F.min(sort_key).alias("leader"))
        )
        joined_df = join_dimension(clustered_df, canonical_df, ["component"])
        return joined_df.select("digest", "leader", "n_links")

    def surplus(self, reports_df: DataFrame) -> DataFrame:
        """Return ``row`` keys of non-canonical rows and of repeated canonical rows (``leads``)."""
        row_counts_df = self.digests.groupBy("doc_id", "digest").agg(
            F.count("*").alias("repeats")
        )
        is_canonical = F.expr("doc_id <=> leader.doc_id AND digest = leader.digest")
        return (
            join_dimension(row_counts_df, self.classes(reports_df), ["digest"])
            .filter(
                F.col("leader").isNotNull() & (~is_canonical | (F.col("repeats") > 1))
            )
            .select(
                F.struct("doc_id", "digest").alias("row"), is_canonical.alias("leads")
            )
        )

    def _tiles(self, assignments_df: DataFrame) -> DataFrame:
        """Join texts to their tile assignments, then range-partition and sort by tile."""
        text_ids_df = assignments_df.select("text_no").distinct()
        candidates_df = materialize(
            self.texts.join(text_ids_df, "text_no", "left_semi")
        )
        keys_df = candidates_df.select(
            "text_no", F.struct("doc_id", "digest").alias("wanted")
        )
        join_key = _row_join_key(F.col("doc_id"), F.col("text"))
        return (
            join_sparse(self.rows, join_key, keys_df, F.col("wanted"), "inner")
            .select("text_no", "text")
            .dropDuplicates(["text_no"])
            .join(candidates_df.select("text_no", "copies", "paths"), "text_no")
            .join(assignments_df, "text_no")
            .repartitionByRange("tile")
            .sortWithinPartitions("tile")
        )


def _link_tiles(forest: LshForest, batches: Batches) -> Batches:
    for members in iter_group_chunks(batches, "tile", "text"):
        for depth in range(DEPTH, forest.floor - 1, -1):
            yield forest.link(members, depth)


def _find_components(reports_df: DataFrame) -> DataFrame:
    edges_df = reports_df.select("text_no", "connected_to").toDF("a", "b")
    return connected_components(edges_df).toDF("text_no", "component")


def _row_join_key(key: Column, text: Column) -> Column:
    """Build a join key from the id and text hash. Including the id avoids skew from duplicates."""
    return F.struct(key.alias("doc_id"), F.md5(text.cast("string")).alias("digest"))
