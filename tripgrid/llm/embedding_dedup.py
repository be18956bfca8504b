"""Semantic deduplication: cluster the embeddings, and compare only within cells.

This follows SemDeDup (Abbas et al., 2023), with four additions:

* Each vector is assigned to enough cells that nearly every similar pair shares one. A pair is
  counted only in the first cell that it shares.
* When one sample cannot produce enough cells, each cell is reclustered in its own task. This keeps
  cells small regardless of the number of vectors.
* Each cell is split into blocks that are multiplied pairwise, so a skewed cell is distributed
  across many tasks.
* Vectors within half the threshold angle of a centroid are all linked to one another, so a large
  *core* of such vectors is never compared with itself.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from tripgrid.functions.sql import exprs
from tripgrid.kernels import ragged
from tripgrid.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    TileLinkSummary,
    assign_components,
    assign_tiles,
    deduplicate_by_digest,
)
from tripgrid.llm.frames import CachedBroadcast
from tripgrid.llm.kernels.cells import Cells, Division, to_bitsets, close_pairs
from tripgrid.llm.vectors import (
    IS_USABLE,
    Shape,
    as_vectors,
    sample_unit_vectors,
    sample_limit,
    to_matrix,
    l2_normalize,
)
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint

# Cosine similarities this close to the threshold are recomputed from the original vectors.
_ROUNDING_TOLERANCE = 1e-12
_FITTED_CELLS_SCHEMA = (
    "cell bigint, n_parts bigint, centres array<array<double>>, n_homes bigint"
)


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    n_cells: int | None = None,
    sample_size: int = 100_000,
    block_size: int = 4096,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) with a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the minimum id in the connected component) and ``kept`` (true for rows with
    that id). Pairs below the threshold are never linked. Pairs at the threshold are found with a
    probability of about ``recall``, and more similar pairs with a higher one. The number of cells
    scales with the number of distinct vectors unless ``n_cells`` is set. Each clustering is fitted
    on up to about ``sample_size`` vectors, and each block holds about ``block_size`` vectors.

    Vectors that are null, empty or zero, or that contain null or non-finite values, are never
    linked. Shorter vectors are zero-padded. Repeated rows are treated as ordinary duplicates. A row
    with a null id is linked as usual, but is kept only if all ids in its component are null. Other
    columns are ignored, and empty input produces empty output.
    """
    vectors_df = as_vectors(embeddings).withColumn(
        "digest",
        expr(f"IF({IS_USABLE}, array(xxhash64(vector), xxhash64(1, vector)), NULL)"),
    )
    nodes = deduplicate_by_digest(
        vectors_df.filter("digest IS NOT NULL"), expr("first(vector) AS vector")
    )
    n_nodes, n_dims = Shape.of(nodes)
    division = Division.plan(
        n_nodes, n_cells, sample_limit(sample_size, n_dims), block_size
    )
    distinct_vectors = nodes.selectExpr("first_id AS id", "vector")
    sample = sample_unit_vectors(distinct_vectors, division.sample_size, n_dims)
    cells = division.fit(sample, threshold, recall)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_right")
        vectors = to_matrix(tile["vector"], n_dims)
        summary = TileLinkSummary(tile)
        earlier_cells = to_bitsets(tile["earlier"])
        sides = (
            np.flatnonzero(ragged.to_numpy(tile[side]))
            for side in ("is_left", "is_right")
        )
        for a, b, cosines in close_pairs(
            l2_normalize(vectors), *sides, threshold - _ROUNDING_TOLERANCE
        ):
            borderline = np.flatnonzero(cosines < threshold + _ROUNDING_TOLERANCE)
            cosines[borderline] = _cosine_similarities(
                vectors[a[borderline]], vectors[b[borderline]]
            )
            is_link = cosines >= threshold
            for bits in earlier_cells.T:
                is_link &= bits[a] & bits[b] == 0
            summary.add(a[is_link], b[is_link])
        return summary.to_arrow()

    assignments = _assign_cells(nodes, cells, n_dims, threshold, block_size)
    root_members = assignments.selectExpr(
        "*", "0L AS cell", "CAST(array() AS array<bigint>) AS earlier"
    )
    members = _explode_cell_assignments(root_members, division)
    for _ in range(1, division.n_levels):
        members = _explode_cell_assignments(
            _subdivide_cells(members, division, n_dims, threshold, recall), division
        )
    tile_links = (
        _replicate_to_tiles(members, block_size)
        .groupBy("cell", "tile")
        .applyInArrow(find_tile_links, LINK_SUMMARY_SCHEMA)
    )
    core_links = assignments.filter("core >= 0").selectExpr(
        "node", "root", "core_weight - weight"
    )
    components = assign_components(nodes.drop("vector"), tile_links.union(core_links))
    valid_df = vectors_df.join(components, "digest").select(
        "id", "n_links", "component_id"
    )
    invalid_df = vectors_df.filter("digest IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return valid_df.union(invalid_df).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _assign_cells(
    nodes: DataFrame, cells: Cells, n_dims: int, threshold: float, block_size: int
) -> DataFrame:
    """Add each node's assigned cells (``homes``) and its ``core`` (-1 unless in a large core)."""
    broadcast_cells = CachedBroadcast(nodes.sparkSession, cells)
    core_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE

    @arrow_udf("homes array<int>, core int")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = l2_normalize(to_matrix(vectors, n_dims))
        cell_ids = broadcast_cells.get().homes(unit_vectors)
        cosines = (unit_vectors * broadcast_cells.get().centres[cell_ids[:, 0]]).sum(
            axis=1
        )
        core_ids = np.where(cosines >= core_threshold, cell_ids[:, 0], -1)
        return ragged.to_structs(homes=_matrix_to_lists(cell_ids), core=core_ids)

    assignments = nodes.withColumn("place", assign_batch("vector"))
    assignments = checkpoint(assignments.select("node", "weight", "vector", "place.*"))
    core_aggs = exprs(
        "count(*) AS n_nodes", "sum(weight) AS core_weight", "min(node) AS root"
    )
    large_cores = (
        assignments.groupBy("core")
        .agg(*core_aggs)
        .filter(f"core >= 0 AND n_nodes > {block_size}")
    )
    with_cores = assignments.join(
        apply_join_hint(large_cores, len(cells.centres)), "core", "left"
    )
    return with_cores.withColumn("core", expr("IF(root IS NULL, -1, core)"))


def _explode_cell_assignments(assignments: DataFrame, division: Division) -> DataFrame:
    """Explode ``homes`` into one row per new ``cell``, tracking the node's ``earlier`` cells."""
    cell_ids = expr(f"transform(homes, home -> cell * {division.n_cells} + home)")
    exploded = assignments.withColumn("homes", cell_ids).withColumn(
        "cell", explode("homes")
    )
    earlier_expr = "concat(earlier, filter(homes, home -> home < cell)) AS earlier"
    return exploded.selectExpr("node", "weight", "vector", "core", "cell", earlier_expr)


def _subdivide_cells(
    members: DataFrame, division: Division, n_dims: int, threshold: float, recall: float
) -> DataFrame:
    """Recluster each ``cell`` and add each member's assigned subcells as ``homes``.

    Each cell is hash-partitioned into sample-sized parts. Centroids are fitted on the first part
    and replicated to all parts.
    """

    def fit_subcells(part: pa.Table) -> pa.Table:
        sample = l2_normalize(to_matrix(part.sort_by("lot")["vector"], n_dims))
        centroids, n_assignments = division.fit(sample, threshold, recall)
        model = part.select(["cell", "n_parts"])[:1]
        centroid_lists = ragged.to_lists([len(centroids)], _matrix_to_lists(centroids))
        return model.append_column("centres", centroid_lists).append_column(
            "n_homes", pa.array([n_assignments])
        )

    def assign_subcells(part: pa.Table, model: pa.Table) -> pa.Table:
        cells = Cells(
            to_matrix(model["centres"][0].values, n_dims), model["n_homes"][0].as_py()
        )
        cell_ids = cells.homes(l2_normalize(to_matrix(part["vector"], n_dims)))
        return part.append_column("homes", _matrix_to_lists(cell_ids))

    members = checkpoint(members.withColumn("lot", xxhash64("cell", "vector")))
    n_parts = expr(f"ceil(count(*) / {division.sample_size}) AS n_parts")
    part_counts = apply_join_hint(
        *checkpoint_and_count(members.groupBy("cell").agg(n_parts))
    )
    partitioned = members.join(part_counts, "cell").withColumn(
        "part", pmod("lot", "n_parts")
    )
    models = checkpoint(
        partitioned.filter("part = 0")
        .groupBy("cell")
        .applyInArrow(fit_subcells, _FITTED_CELLS_SCHEMA)
    )
    replicated_models = models.selectExpr(
        "*", "explode(sequence(0, n_parts - 1)) AS part"
    )
    cogrouped = partitioned.groupBy("cell", "part").cogroup(
        replicated_models.groupBy("cell", "part")
    )
    schema = StructType([*partitioned.schema, *StructType.fromDDL("homes array<int>")])
    return checkpoint(cogrouped.applyInArrow(assign_subcells, schema))


def _replicate_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each node to every (cell, tile) in which it is compared."""
    n_blocks = expr(f"ceil(count(*) / {block_size}) AS n_blocks")
    block_counts = apply_join_hint(
        *checkpoint_and_count(members.groupBy("cell", "core").agg(n_blocks))
    )
    candidate_blocks = (
        members.join(block_counts, ["cell", "core"])
        .join(block_counts.toDF("cell", "host", "host_blocks"), "cell")
        .filter("core < 0 OR core != host")
        .selectExpr("*", "explode(sequence(0, host_blocks - 1)) AS host_block")
    )
    own_block = "array(core, pmod(xxhash64(node), n_blocks))"
    other_block = "array(host, host_block)"
    return assign_tiles(candidate_blocks, own_block, other_block).select(
        "cell", "tile", "is_left", "is_right", "node", "weight", "vector", "earlier"
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return ragged.to_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def _cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
