"""Shared helpers for both near-duplicate searches: exact deduplication, tiling and clustering.

Exact duplicates collapse into one *node* whose ``weight`` is their count. Nodes are compared in
*tiles*, which pair two blocks of bounded size. Instead of matching pairs, a tile emits each node's
link count and local component root, so its output is never larger than its input.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from tripgrid.functions.sql import exprs
from tripgrid.kernels import graphs, ragged
from tripgrid.llm.frames import join_aggregates
from tripgrid.operators.components import connected_components
from tripgrid.runtime import checkpoint

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, n_links bigint"


def deduplicate_by_digest(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per ``digest`` with a ``node`` id, ``weight`` (row count) and ``first_id``."""
    deduplicated = df.groupBy("digest").agg(
        *exprs("count(*) AS weight", "min(id) AS first_id"), *extra_aggs
    )
    return checkpoint(deduplicated.withColumn("node", monotonically_increasing_id()))


def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
    """Add the ``tile`` key for each block pair, and flags for the row's side(s) of the tile."""
    return df.selectExpr(
        "*",
        f"struct(least({block_col}, {other_block_col}) AS low, greatest({block_col}, {other_block_col}) AS high) AS tile",
        f"{block_col} <= {other_block_col} AS is_left",
        f"{block_col} >= {other_block_col} AS is_right",
    )


class TileLinkSummary:
    """Accumulates link counts and component roots for a tile with ``node`` and ``weight`` columns."""

    def __init__(self, tile: pa.Table):
        self._nodes, self._weights = (
            ragged.to_numpy(tile[name]) for name in ("node", "weight")
        )
        self._roots = np.arange(len(tile))
        self._n_links = np.zeros(len(tile), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the given row indices. Each pair must be added at most once."""
        np.add.at(self._n_links, left, self._weights[right])
        np.add.at(self._n_links, right, self._weights[left])
        merged_roots = graphs.least_connected(
            len(self._roots), self._roots[left], self._roots[right]
        )
        self._roots = merged_roots[self._roots]

    def to_arrow(self) -> pa.Table:
        columns = {
            "node": self._nodes,
            "root": self._nodes[self._roots],
            "n_links": self._n_links,
        }
        return pa.table(columns).filter(self._n_links > 0)


def assign_components(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Add connected-component columns to ``nodes``. They apply to all exact duplicates of a node.

    The columns are ``n_links``, ``component_id`` (the minimum id in the component) and ``leads``,
    which is true for the one node in each component that holds that id.
    """
    link_summaries = checkpoint(link_summaries)
    edges = link_summaries.filter("node != root")
    components = connected_components(
        edges.selectExpr("struct(node) AS a", "struct(root AS node) AS b")
    )
    link_counts = link_summaries.groupBy("node").agg(expr("sum(n_links) AS n_links"))
    labelled = (
        nodes.join(link_counts, "node", "left")
        .join(
            components.selectExpr("node.node", "component.node AS component"),
            "node",
            "left",
        )
        .withColumn("component", expr("coalesce(component, node)"))
        .withColumn("n_links", expr("coalesce(n_links, 0) + weight - 1"))
    )
    leader_expr = "min_by(node, struct(first_id IS NULL, first_id, digest)) AS leader"
    groups = labelled.groupBy("component").agg(
        *exprs("min(first_id) AS component_id", leader_expr)
    )
    return join_aggregates(labelled, groups, "component").selectExpr(
        *nodes.columns, "n_links", "component_id", "node = leader AS leads"
    )
