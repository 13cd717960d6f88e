"""Graph algorithms implemented as iterative joins.

In both, the number of iterations is logarithmic in the longest path and is not capped. Every
iteration is materialized to shared storage, so losing an executor costs only one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.joins import join_dimension, lookup
from stockflow.scratch import materialize, row_count


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``(node, component)`` for the graph with undirected edges ``(a, b)``.

    Each component is labelled with one of its nodes. Nodes with only self-loops are excluded.

    Each iteration rehashes the nodes and merges each into the lowest-hashed of itself and its
    neighbours, so any graph shrinks geometrically (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). The contracted graph is then labelled recursively.
    """
    edges = _normalize_edges(edges)
    max_nodes = 2 * row_count(edges)
    if max_nodes == 0:
        return edges.toDF("node", "component")
    labels = _label_by_min_neighbour(edges, seed)
    contracted = _relabel(
        _relabel(edges, "a", labels, max_nodes), "b", labels, max_nodes
    )
    return _relabel(
        labels, "component", connected_components(contracted, seed + 1), max_nodes
    )


def follow_links(links: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``(node, goal, hops, distance)`` for the first goal reachable from each node.

    ``links`` is ``(node, target, distance)`` with one row per node, and ``goals`` is distinct
    ``(node)``. A goal resolves to itself. Nodes whose path ends or cycles before reaching a goal
    are excluded, and any null distance makes the total null.

    Uses pointer jumping: unresolved paths double in length on every iteration. If an iteration
    resolves none, no longer path to a goal can exist, so the remaining paths are treated as cycles.
    """
    goal_paths = goals.select(
        "node",
        F.col("node").alias("target"),
        F.lit(0).cast("bigint").alias("hops"),
        F.lit(0.0).alias("distance"),
        F.lit(True).alias("arrived"),
    )
    first_hops = links.join(goals, "node", "left_anti").withColumns(
        {"hops": F.lit(1), "arrived": F.lit(False)}
    )
    paths = materialize(goal_paths.unionByName(first_hops))
    resolved = paths.filter("arrived")
    while len(counts := dict(paths.groupBy("arrived").count().collect())) == 2:
        pending = paths.filter(~F.col("arrived"))
        paths = materialize(
            _extend_paths(pending, resolved.unionByName(pending), counts[False])
        )
        resolved = resolved.unionByName(paths.filter("arrived"))
    return resolved.select("node", F.col("target").alias("goal"), "hops", "distance")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    canonical = non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct())


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("end")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("end")["node"].alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, max_nodes: int
) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = join_dimension(df, mapping, [column], max_nodes)
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _extend_paths(paths: DataFrame, known: DataFrame, max_rows: int) -> DataFrame:
    """Extend each path with the known path that starts at its target, dropping dead ends."""
    suffixes = known.select(
        F.col("node").alias("target"), F.struct(*known.columns).alias("onward")
    )
    return (
        lookup(paths, suffixes, ["target"], max_rows)
        .filter(F.col("onward").isNotNull())
        .select(
            "node",
            "onward.target",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
            (F.col("distance") + F.col("onward.distance")).alias("distance"),
            "onward.arrived",
        )
    )
