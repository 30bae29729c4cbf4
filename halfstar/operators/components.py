"""Connected components by random contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from halfstar.functions.arrow import as_codes
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.sources.scratch import checkpoint

# Once at most this many edges remain, finish in a single task instead of running more iterations.
LAST_EDGES = 100_000


def _compute_local_components(edges: pa.Table) -> pa.Table:
    """Return ``old, new``, mapping each node to the label of its connected component."""
    nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    codes, n_nodes = as_codes(nodes)
    parents = np.arange(n_nodes)
    endpoints = codes.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    labels = nodes.take(np.unique(codes, return_index=True)[1])
    return pa.table({"old": labels, "new": labels.take(parents)})


def _propagate_labels(edges: DataFrame, iteration: int) -> Measured:
    """Return ``old, new, degree``, giving each node a random label from among its neighbours and itself.

    Odd iterations pick the smallest label instead, which contracts the star around that node in one step.
    """
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (old, offer)")
    priority = col("offer") if iteration % 2 else xxhash64(lit(iteration), "offer")
    return checkpoint_and_measure(
        candidates.groupBy("old").agg(
            min_by("offer", priority).alias("new"), count("*").alias("degree")
        )
    )


def _relabel_members(members: DataFrame, labels: Measured) -> DataFrame:
    joined = attach(
        members,
        labels.select("old", "new").renamed("component", "new"),
        "component",
        "left",
    )
    return checkpoint(
        joined.selectExpr("node", "coalesce(new, component) AS component")
    )


def _contract_edges(edges: DataFrame, labels: Measured) -> DataFrame:
    for endpoint in ("a", "b"):
        mapping = labels.renamed(endpoint, f"new_{endpoint}", "degree")
        edges = attach(
            edges,
            mapping.select(endpoint, f"new_{endpoint}"),
            HotKeys(mapping.rows, endpoint, counted_by="degree"),
        )
    return edges.selectExpr("new_a AS a", "new_b AS b").where("a != b").distinct()


def _drop_capped_component_edges(
    edges: DataFrame, members: DataFrame, max_nodes: int
) -> DataFrame:
    capped = checkpoint_and_measure(
        members.groupBy("component")
        .count()
        .where(col("count") >= max_nodes)
        .select("component")
    )
    for endpoint in ("a", "b") if capped.n_rows else ():
        edges = attach(
            checkpoint(edges), capped.renamed(endpoint), endpoint, "left_anti"
        )
    return edges


def connected_components(edges: DataFrame, max_nodes: int | None = None) -> DataFrame:
    """Return ``node, component`` for both endpoints of every edge ``a, b``. A component's label is one of its nodes.

    Each iteration relabels the nodes and merges those that share a label. This shrinks a component by a
    constant factor, regardless of its diameter.

    With ``max_nodes``, a component stops growing once it reaches that size, so larger components are split.
    """
    edges = checkpoint(edges.select("a", "b"))
    iteration = 1
    labels = _propagate_labels(edges, iteration)
    members = labels.rows.selectExpr("old AS node", "new AS component")
    while True:
        edges = _contract_edges(edges, labels)
        remaining = checkpoint_and_measure(
            _drop_capped_component_edges(edges, members, max_nodes)
            if max_nodes
            else edges
        )
        edges, iteration = remaining.rows, iteration + 1
        if not remaining.n_rows:
            return members
        if remaining.n_rows <= LAST_EDGES and not max_nodes:
            return _relabel_members(
                members,
                checkpoint_and_measure(
                    edges.groupBy().applyInArrow(
                        _compute_local_components, edges.toDF("old", "new").schema
                    )
                ),
            )
        labels = _propagate_labels(edges, iteration)
        members = _relabel_members(members, labels)
