"""The k-core of the rating graph, in which every user and movie meets a minimum support.

Every user and movie is a node whose ``slack`` is its degree minus the minimum support. Each iteration
prunes the nodes with negative slack and decrements their neighbours' slack, until none is negative.

A cascade of removals would take one iteration per edge. To speed this up, low-slack nodes are periodically
grouped into connected regions of bounded size, and each region is peeled to convergence within one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr

from halfstar.functions.arrow import as_codes
from halfstar.functions.hashing import hash_bucket
from halfstar.operators.components import connected_components
from halfstar.operators.lookup import HotKeys, KeyedFacts, attach, join_movies_and_users
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.sources.scratch import checkpoint, spill

MIN_SUPPORT = 5
# Most graphs converge within this many iterations. One that does not probably has a long cascade of removals.
STEPS_PER_SHORTCUT = 8
# Approximate maximum number of nodes per region. The slack limit bounds each node's degree.
REGION_NODES = 2**15
REGION_SLACK = 64
# Rewrite the stored pairs once the fraction still active drops below this threshold.
LIVE_SHARE = 0.5

NODE = ["is_user", "id"]


def _take_stock(nodes: DataFrame) -> Measured:
    conditions = {
        "n_fallen": "slack < 0",
        "n_fragile": f"slack <= {REGION_SLACK}",
        "n_users": "is_user",
    }
    totals = {
        name: expr(f"count_if({condition})") for name, condition in conditions.items()
    }
    return checkpoint_and_measure(
        nodes, user_slack=expr("sum(if(is_user, slack, 0))"), **totals
    )


def _peel_region(links: pa.Table) -> pa.Table:
    """Return the nodes pruned by peeling one region, given its edges as ``a, a_slack, b, b_slack``."""
    node_keys = pa.chunked_array(links["a"].chunks + links["b"].chunks)
    codes, n_nodes = as_codes(node_keys)
    order = np.argsort(codes)
    neighbours = np.roll(codes, len(links))[order]
    offsets = np.searchsorted(codes[order], np.arange(n_nodes + 1))
    slack = np.concatenate([links["a_slack"], links["b_slack"]])[order[offsets[:-1]]]
    to_prune = np.flatnonzero(slack < 0).tolist()
    while to_prune:
        node = to_prune.pop()
        adjacent = neighbours[offsets[node] : offsets[node + 1]]
        slack[adjacent] -= 1
        to_prune += adjacent[slack[adjacent] == -1].tolist()
    return pa.table({"node": node_keys.take(order[offsets[:-1]][slack < 0])})


def _find_prunable_nodes(nodes: Measured, links: KeyedFacts) -> Measured:
    """Peel each region locally and mark the pruned nodes by setting their slack to -1."""
    low_slack = nodes.where(col("slack") <= REGION_SLACK, nodes.totals["n_fragile"])
    node_key = expr("concat(if(is_user, 'user ', 'movie '), id)")
    from_users = links.attach(low_slack).where("is_user").withColumn("a", node_key)
    to_movies = from_users.selectExpr(
        "a", "slack AS a_slack", "false AS is_user", "partner AS id"
    )
    low_slack_edges = attach(to_movies, low_slack, NODE).withColumn("b", node_key)
    edges = checkpoint(
        low_slack_edges.selectExpr("a", "a_slack", "b", "slack AS b_slack")
    )

    # A component can exceed the size limit when many merge at once, so split oversized ones by hash.
    components = connected_components(
        edges, REGION_NODES if low_slack.n_rows > REGION_NODES else None
    )
    sizes = checkpoint_and_measure(components.groupBy("component").count())
    with_sizes = attach(
        components, sizes, HotKeys(sizes.rows, "component", counted_by="count")
    )
    split_id = hash_bucket(ceil(col("count") / (4 * REGION_NODES)), "node")
    regions = edges.join(
        with_sizes.select(col("node").alias("a"), "component", split_id.alias("part")),
        "a",
    )
    pruned = (
        regions.groupBy("component", "part")
        .applyInArrow(_peel_region, "node string")
        .distinct()
    )
    marked = nodes.rows.join(pruned, node_key == col("node"), "left")
    return _take_stock(marked.selectExpr(*NODE, "if(node IS NULL, slack, -1) AS slack"))


def _filter_pairs_by_nodes(pairs: DataFrame, nodes: Measured) -> DataFrame:
    is_user = col("is_user")
    n_users = nodes.totals["n_users"]
    users = nodes.where(is_user, n_users).select(user_id=col("id"))
    movies = nodes.where(~is_user, nodes.n_rows - n_users).select(movie_id=col("id"))
    return join_movies_and_users(pairs, movies, users, "left_semi").select(
        pairs.columns
    )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, true, user_id, movie_id, false, movie_id, user_id) (is_user, id, partner)"
    )


def compute_k_core(pairs: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Return the largest subset of distinct pairs where each user and movie occurs at least ``min_support`` times."""

    def count_active_pairs(nodes: Measured) -> int:
        return nodes.totals["user_slack"] + min_support * nodes.totals["n_users"]

    pairs, n_iterations = spill(pairs), 0
    nodes = _take_stock(
        _to_bidirectional_edges(pairs)
        .groupBy(NODE)
        .agg((count("*") - min_support).alias("slack"))
    )
    while nodes.totals["n_fallen"]:
        if n_iterations:
            pairs = spill(_filter_pairs_by_nodes(pairs, nodes))
        n_stored = count_active_pairs(nodes)
        with KeyedFacts(_to_bidirectional_edges(pairs), *NODE) as links:
            while (
                nodes.totals["n_fallen"]
                and count_active_pairs(nodes) >= LIVE_SHARE * n_stored
            ):
                n_iterations += 1
                if n_iterations % STEPS_PER_SHORTCUT == 0:
                    nodes = _find_prunable_nodes(nodes, links)
                removed_edges = links.attach(
                    nodes.where(expr("slack < 0"), nodes.totals["n_fallen"]),
                    "left_semi",
                )
                decrements = removed_edges.groupBy(
                    expr("NOT is_user AS is_user"), expr("partner AS id")
                ).count()
                remaining = nodes.rows.where("slack >= 0").join(
                    decrements, NODE, "left"
                )
                nodes = _take_stock(
                    remaining.selectExpr(*NODE, "slack - coalesce(count, 0) AS slack")
                )
    return _filter_pairs_by_nodes(pairs, nodes)
