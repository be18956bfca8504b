"""Connected components by iterative graph contraction.

Each task contracts the components in its own bounded partition of the edges. Nodes that appear in
several partitions connect those local components, giving a smaller graph for the next pass.
Representatives are chosen at random, so the graph shrinks geometrically regardless of topology, and
a path of a billion edges takes only a few passes (Bögeholz, Brand and Todor, 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripgrid.kernels import graphs, ragged
from tripgrid.runtime import (
    checkpoint,
    checkpoint_and_count,
    apply_join_hint,
    get_num_partitions,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the minimum node of its ``component``.

    Nodes are structs of non-null numbers, dates or strings.
    """
    edges, n_edges = checkpoint_and_count(edges.selectExpr("a", "b"))
    n_tasks = get_num_partitions(edges.sparkSession, n_edges)
    if n_tasks == 1:
        return apply_join_hint(_label_local_components(edges.coalesce(1)), 2 * n_edges)
    labels = _label_by_representative(edges, n_tasks, seed=0)
    min_nodes = labels.groupBy("leader").agg(expr("min(node) AS component"))
    return labels.join(min_nodes, "leader", "left").selectExpr("node", "component")


def label_nodes(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``node``. An isolated node is its own component."""
    labelled = df.join(components, "node", "left")
    return labelled.withColumn("component", expr("coalesce(component, node)"))


def _label_by_representative(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Label each node with an arbitrary representative (``leader``) shared by its component."""
    if n_tasks == 1:
        return _label_local_components(edges.coalesce(1)).withColumnRenamed(
            "component", "leader"
        )

    # Range partitioning co-locates a node's edges but still splits those of high-degree nodes.
    partitioned = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").repartitionByRange(
        2 * n_tasks, "a", "b"
    )
    salted_nodes = (
        f"struct(xxhash64({seed}, {side}) AS lot, {side}.*) AS {side}" for side in "ab"
    )
    local_labels = checkpoint(
        _label_local_components(partitioned.selectExpr(*salted_nodes))
    )
    parents = checkpoint(
        local_labels.groupBy("node").agg(expr("min(component) AS parent"))
    )

    cross_edges = local_labels.join(parents, "node").filter("component != parent")
    contracted, n_edges = checkpoint_and_count(
        _drop_salt(cross_edges, a="component", b="parent").distinct()
    )
    representatives = _label_by_representative(
        contracted, get_num_partitions(edges.sparkSession, n_edges), seed + 1
    )
    return checkpoint(
        _drop_salt(parents, node="node", parent="parent")
        .join(representatives.withColumnRenamed("node", "parent"), "parent", "left")
        .selectExpr("node", "coalesce(leader, parent) AS leader")
    )


def _drop_salt(df: DataFrame, **source_cols: str) -> DataFrame:
    return df.select(
        *(col(old).dropFields("lot").alias(new) for new, old in source_cols.items())
    )


def _label_local_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node reachable through edges in the same partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = list(batches)
        if partition:
            endpoints = pa.concat_arrays(
                [batch.column(side) for side in "ab" for batch in partition]
            )
            ranks, unique_indices = ragged.dense_ranks(
                [ragged.to_numpy(f) for f in endpoints.flatten()]
            )
            nodes = endpoints.take(unique_indices)
            min_ranks = graphs.least_connected(len(nodes), *ranks.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "component": nodes.take(min_ranks)})

    node_type = edges.schema["a"].dataType.simpleString()
    cast_edges = edges.selectExpr(
        *(f"CAST({side} AS {node_type}) AS {side}" for side in "ab")
    )
    return cast_edges.mapInArrow(
        contract_partition, f"node {node_type}, component {node_type}"
    )
