"""Find tree roots and connected components in a number of joins logarithmic in path length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.sources.scratch import materialize

_JUMPS_PER_PASS = 3


def find_roots(
    nodes: DataFrame, group_col: str, node_col: str, parent_col: str
) -> DataFrame:
    """Add each node's ``root`` ancestor and its ``depth`` below that root.

    A parent must be null or another node in the same group. Nodes that lead into a cycle get nulls.
    Pointer jumping multiplies the distance covered in each pass. Depths are contiguous, so once a
    pass resolves no new nodes, all remaining nodes lead into cycles. Each pass materializes only
    the nodes it updated.
    """
    initial_state = {
        "root": F.coalesce(parent_col, node_col),
        "depth": F.isnotnull(parent_col).cast("bigint"),
        "_done": F.isnull(parent_col),
    }
    state = materialize(nodes.withColumns(initial_state), "roots")
    resolved_dfs = []
    active_count = state.filter(~F.col("_done")).count()
    previous_count = None
    while active_count not in (0, previous_count):
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, state)
        pointers = all_nodes.select(
            group_col, node_col, F.struct(*initial_state).alias("_ahead")
        )
        resolved_dfs.append(state.filter("_done"))
        active = state.filter(~F.col("_done"))
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(
                skew_join(active, pointers, {group_col: group_col, node_col: "root"})
            )
        state = materialize(active, "roots")
        active_count, previous_count = (
            state.filter(~F.col("_done")).count(),
            active_count,
        )
    state = reduce(DataFrame.unionByName, resolved_dfs, state)
    result_cols = {
        name: F.when(F.col("_done"), F.col(name)) for name in ("root", "depth")
    }
    return state.withColumns(result_cols).drop("_done")


def _jump_pointers(state: DataFrame) -> DataFrame:
    updates = {
        "root": F.col("_ahead.root"),
        "depth": F.col("depth") + F.col("_ahead.depth"),
        "_done": F.col("_ahead._done"),
    }
    return state.withColumns(updates).drop("_ahead")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the lowest reachable id.

    The smallest node of each component is omitted. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every
    component is a star. Neither step adds edges, and high-degree nodes are reduced by aggregation.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("low", "high"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    summary = by_node.agg(
        F.min("neighbour").alias("least"), F.count("*").alias("degree")
    )
    return summary.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        _symmetrize_edges(edges).groupBy("node").agg(F.min("neighbour").alias("least"))
    )
    joined = skew_join(edges, min_neighbours, {"node": "low"})
    return joined.select("high", F.least("low", "least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, min_neighbours, ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()
