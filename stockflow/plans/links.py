"""Link branches and requests through graph traversal and fuzzy matching where no join key exists."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.addresses import normalize_address
from stockflow.functions.dates import date_literal
from stockflow.functions.keys import branch_key
from stockflow.functions.quantities import finite_or_null
from stockflow.operators.graphs import connected_components, follow_links
from stockflow.operators.joins import join_repeated, lookup
from stockflow.operators.series import number_runs
from stockflow.operators.similarity import find_similar_texts
from stockflow.plans.directory import master_addresses
from stockflow.plans.requests import explode_request_keys, is_urgent
from stockflow.plans.schedule import has_hours
from stockflow.scratch import materialize
from stockflow.settings import DEFAULTS, Settings

# Enough decimals to preserve the source precision while rounding off floating-point error.
_KM_DECIMALS = 10


def branch_identity_groups(requests: DataFrame) -> DataFrame:
    """Group branch keys that are transitively connected by shared departments.

    A department belongs to one office, so a group of several keys is usually one branch that was
    mistyped, renumbered or merged. ``main_vsp`` is the group's most frequent key.
    """
    counts = materialize(
        requests.filter(F.col("vsp").isNotNull()).groupBy("vsp", "dep_id").count()
    )
    link_keys = counts.select(F.col("vsp").alias("node"), F.col("dep_id").alias("tie"))
    branches = counts.groupBy(F.col("vsp").alias("node")).agg(
        F.sum("count").alias("requests")
    )
    members = _with_component(branches, link_keys).withColumnRenamed("node", "vsp")
    groups = members.groupBy("component").agg(
        F.min("vsp").alias("group_vsp"),
        F.count("*").alias("group_size"),
        F.min_by("vsp", F.struct(-F.col("requests"), "vsp")).alias("main_vsp"),
    )
    return lookup(members, groups, ["component"]).drop("component", "requests")


def repeat_request_clusters(
    requests: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster urgent requests that the repeat rule connects directly or transitively.

    Request dates are first sessionized per branch or department into runs with no gap longer than
    ``settings.repeat_days``. Runs are the graph's nodes, so a high-volume branch adds a single
    node instead of pairwise edges between its requests.
    """
    urgent = requests.filter(is_urgent()).withColumn("dt", F.to_date("dttm"))
    keys = ["kind", "key"]
    keyed = explode_request_keys(urgent).select("id", *keys, "dt")
    gap = F.datediff("dt", F.lag("dt").over(Window.partitionBy(*keys).orderBy("dt")))
    runs = number_runs(
        keyed.drop("id").distinct(), keys, ["dt"], gap > settings.repeat_days, "run"
    )
    run_id = F.concat_ws(":", "kind", "run", "key")
    request_runs = (
        lookup(keyed, runs, [*keys, "dt"])
        .groupBy("id")
        .agg(F.min(run_id).alias("node"), F.max(run_id).alias("tie"))
    )
    request_nodes = materialize(
        urgent.select("id", "dt")
        .join(request_runs, "id", "left")
        .withColumn("node", F.coalesce("node", F.concat(F.lit("request:"), "id")))
    )
    members = _with_component(
        request_nodes, request_nodes.select("node", "tie").distinct()
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return lookup(members.select("id", "component"), clusters, ["component"]).drop(
        "component"
    )


def nearest_duty_branch(master: DataFrame, hours: DataFrame, day: date) -> DataFrame:
    """Follow each branch's nearest-neighbour chain to the first branch open on ``day``.

    If master data lists several neighbours for a branch, the closest is used. The result is null
    if the chain ends or cycles before reaching an open branch.
    """
    branches = master_addresses(master).select(
        F.col("vsp_mod").alias("node"),
        F.col("near_key").alias("target"),
        finite_or_null(F.col("near_vsp_dist")).alias("distance"),
    )
    neighbour = F.struct(F.col("distance").isNull(), "distance", "target")
    edges = materialize(
        branches.filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min(F.when(F.col("target") != F.col("node"), neighbour)).alias("closest")
        )
        .select("node", "closest.target", "closest.distance")
    )
    open_branches = (
        hours.filter((F.col("dt") == date_literal(day)) & has_hours())
        .dropna(subset=["gosb", "vsp"])
        .select(branch_key(F.col("gosb"), F.col("vsp")).alias("node"))
        .distinct()
    )
    paths = follow_links(edges.filter(F.col("target").isNotNull()), open_branches)
    return (
        edges.select("node")
        .join(paths, "node", "left")
        .select(
            "node", "goal", F.col("hops").cast("int"), F.round("distance", _KM_DECIMALS)
        )
        .toDF("vsp_mod", "duty_vsp", "hops", "distance")
    )


def match_request_addresses(
    requests: DataFrame, master: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Suggest branches for requests with a missing or unknown key by fuzzy matching on address.

    Addresses are deduplicated across requests and branches, so each is compared only once.
    """
    branches = materialize(
        master_addresses(master)
        .filter(F.col("vsp_mod").isNotNull())
        .select("vsp_mod", normalize_address(F.col("fact_address")).alias("text"))
        .distinct()
    )
    known_keys = branches.select(
        F.col("vsp_mod").alias("vsp"), F.lit(True).alias("is_known")
    ).distinct()
    unmatched_requests = materialize(
        lookup(requests.select("id", "vsp", "address"), known_keys, ["vsp"])
        .filter(F.col("is_known").isNull())
        .select("id", normalize_address(F.col("address")).alias("text"))
    )
    matches = materialize(find_similar_texts(unmatched_requests, branches, threshold))
    suggestions = (
        join_repeated(
            matches, branches.withColumnRenamed("text", "right_text"), ["right_text"]
        )
        .groupBy(F.col("left_text").alias("text"), "vsp_mod")
        .agg(F.max("similarity").alias("similarity"))
    )
    return join_repeated(unmatched_requests, suggestions, ["text"]).drop("text")


def _with_component(df: DataFrame, link_keys: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``node``, linking nodes that share a ``tie`` value.

    Each node is linked only to the minimum node with the same ``tie``, avoiding all-pairs edges.
    """
    valid_keys = link_keys.filter(F.col("tie").isNotNull())
    min_nodes = valid_keys.groupBy("tie").agg(F.min("node").alias("b"))
    edges = lookup(valid_keys, min_nodes, ["tie"]).select(F.col("node").alias("a"), "b")
    labelled = lookup(df, connected_components(edges), ["node"])
    return materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
