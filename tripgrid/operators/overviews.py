"""Road usage at low zoom levels: dissolve touching pieces with the same trip count or bucket."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripgrid.functions.geodesy import length_m
from tripgrid.functions.planar import Box
from tripgrid.functions.scales import usage_bucket
from tripgrid.functions.sql import exprs
from tripgrid.kernels import proximity, ragged
from tripgrid.operators.components import connected_components, label_nodes
from tripgrid.operators.grid import CELL, TOLERANCE_DEG, Grid
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint
from tripgrid.schemas import BOUNDS_COLUMNS, PIECE_KEY, get_columns_ddl

# Lines within this distance, in degrees, are treated as touching.
TOUCH_TOLERANCE_DEG = 1e-12
# Minimum zoom for each level of detail, and the length a group must exceed to appear in "low".
LEVEL_MIN_ZOOMS = {"detail": 12, "medium": 9, "low": 0}
LOW_LEVEL_MIN_LENGTH_M = 100

GROUP = ("group_way_id", "group_segment_id")
LEVEL_FOR_ZOOM = "CASE {} END".format(
    " ".join(
        f"WHEN z >= {zoom} THEN '{level}'" for level, zoom in LEVEL_MIN_ZOOMS.items()
    )
)

_GRID = Grid(per_degree=50)
_LOCAL_GROUP_FIELDS = "count_way_id bigint, count_segment_id int, bucket_way_id bigint, bucket_segment_id int"
_UNPIVOT_BY_BASIS = """stack(2,
    true, count, count_way_id, count_segment_id,
    false, bucket, bucket_way_id, bucket_segment_id
) AS (by_count, level_value, local_way_id, local_segment_id)"""


def group_pieces(road_stats: DataFrame) -> DataFrame:
    """Label each piece with its connected component, returning one row per piece and ``basis``.

    Touching pieces are connected if they have equal trip counts (basis ``count``) or equal usage
    buckets (basis ``bucket``). Components are computed per district, then merged through the pieces
    that span several districts.
    """

    def label_local_components(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(name, "ascending") for name in PIECE_KEY])
        geoms = ragged.Lines.from_arrow(pieces["geom"])
        for basis in ("count", "bucket"):
            root_idx = proximity.connected(
                geoms, ragged.to_numpy(pieces[basis]), TOUCH_TOLERANCE_DEG
            )
            for name in PIECE_KEY:
                pieces = pieces.append_column(
                    f"{basis}_{name}", pieces[name].take(root_idx)
                )
        return pieces

    box = Box.named().grown(TOLERANCE_DEG)
    piece_cells = _GRID.cover_boxes(road_stats, box).selectExpr(
        *CELL,
        *PIECE_KEY,
        "geom",
        "trip_count AS count",
        f"BIGINT({usage_bucket('trip_count')}) AS bucket",
        f"{_GRID.count_cells(box)} > 1 AS is_shared",
        f"{_GRID.overlap_here(box, box)} AS is_at_home",
    )
    schema = (
        f"{get_columns_ddl(piece_cells, piece_cells.columns)}, {_LOCAL_GROUP_FIELDS}"
    )
    labelled = checkpoint(
        piece_cells.groupBy(*CELL).applyInArrow(label_local_components, schema)
    )
    unpivoted = labelled.selectExpr(
        *PIECE_KEY, "geom", "is_shared", "is_at_home", _UNPIVOT_BY_BASIS
    )
    piece_node = "struct(by_count, way_id, segment_id)"
    local_root = (
        "struct(by_count, local_way_id AS way_id, local_segment_id AS segment_id)"
    )
    edges = unpivoted.filter("is_shared").selectExpr(
        f"{piece_node} AS a", f"{local_root} AS b"
    )
    deduplicated = unpivoted.filter("is_at_home").selectExpr(
        "*", f"{local_root} AS node"
    )
    # Few local components are relabelled, so broadcast the new labels if they are small enough.
    global_labels = (
        edges.selectExpr("b AS node")
        .distinct()
        .join(connected_components(edges), "node")
    )
    changed_labels = apply_join_hint(
        *checkpoint_and_count(global_labels.filter("node != component"))
    )
    return label_nodes(deduplicated, changed_labels).selectExpr(
        "IF(by_count, 'count', 'bucket') AS basis",
        *PIECE_KEY,
        "level_value",
        *(f"component.{name} AS group_{name}" for name in PIECE_KEY),
        "geom",
    )


def overview_lines(groups: DataFrame) -> DataFrame:
    """Return each group's geometry as one row per piece, since a group can span a whole city.

    Each piece is simplified to a straight line between its endpoints, or null if they coincide.
    """
    first, last = "geom[0]", "element_at(geom, -1)"
    return groups.selectExpr(
        "basis",
        *GROUP,
        "level_value AS trip_count",
        f"IF({first} != {last}, array({first}, {last}), NULL) AS geom",
    )


def summarise_levels(lines: DataFrame) -> DataFrame:
    """Aggregate ``overview_lines`` into a piece count, length and bounds per level and group."""
    group_stats = (
        lines.withColumn("metres", length_m("geom"))
        .groupBy("basis", *GROUP, "trip_count")
        .agg(
            expr("count(*) AS n_pieces"),
            expr("CAST(rint(sum(metres)) AS BIGINT) AS length_m"),
            *exprs(*Box.around("geom").union().columns()),
        )
    )
    levels = f"""CASE WHEN basis = 'count' THEN array('detail')
        WHEN length_m > {LOW_LEVEL_MIN_LENGTH_M} THEN array('medium', 'low')
        ELSE array('medium') END"""
    return group_stats.selectExpr(
        f"explode({levels}) AS level",
        *GROUP,
        "trip_count",
        "n_pieces",
        "length_m",
        *BOUNDS_COLUMNS,
    )


def lines_by_level(lines: DataFrame, levels: DataFrame) -> DataFrame:
    """Return the non-null ``overview_lines``, once for each level that includes their group.

    Only "low" filters out groups, so the other two levels need no join.
    """
    drawable = lines.filter("geom IS NOT NULL")
    output_columns = (*GROUP, "trip_count", "geom")
    low_groups = apply_join_hint(
        *checkpoint_and_count(levels.filter("level = 'low'").select(*GROUP))
    )
    low_lines = drawable.filter("basis = 'bucket'").join(
        low_groups, list(GROUP), "left_semi"
    )
    other_lines = drawable.selectExpr(
        "IF(basis = 'count', 'detail', 'medium') AS level", *output_columns
    )
    return other_lines.union(low_lines.selectExpr("'low' AS level", *output_columns))
