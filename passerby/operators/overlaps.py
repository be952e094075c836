"""Detect screens whose viewing circles overlap and whose audiences are therefore double-counted."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr

from passerby.functions.cube import conditional_sum
from passerby.functions.geometry import METRES_PER_DEGREE, ground_distance_sql
from passerby.functions.sql import stack_rows
from passerby.operators.components import connected_components
from passerby.operators.joins import join_lookup
from passerby.operators.viewsheds import CIRCLE_COLUMNS, get_site_circles
from passerby.runtime import repartition_by_keys, materialise

logger = logging.getLogger(__name__)

_CELL_KEY = ["size_class", "cell_row", "cell_column"]

# A circle of size class k has a radius of at most 2^k metres. Grid cells for that class are slightly
# wider than twice that radius, so overlapping circles fall in the same cell or in adjacent cells.
_CELL_DEGREES = f"(2.02D * pow(2, size_class) / {METRES_PER_DEGREE})"

# Coordinates beyond this bound, including infinite ones, cannot be assigned to a grid cell.
_HAS_FINITE_COORDINATES = "greatest(abs(lat), abs(lon)) < 1e9"


def find_overlap_groups(sites: DataFrame) -> DataFrame:
    """Return each geolocated site's overlap count and its connected component in the overlap graph.

    Identical circles are deduplicated. Each circle is compared only with blocks of nearby circles,
    and a block that is entirely within range is counted without expanding its members, which avoids
    generating every pair in dense areas. Sites with invalid coordinates (a billion degrees or more)
    are treated as having no overlaps and trigger a warning.
    """
    invalid_stats = Observation()
    invalid_id = expr(f"IF({_HAS_FINITE_COORDINATES}, NULL, site_id)")
    observed = get_site_circles(sites).observe(
        invalid_stats,
        count(invalid_id).alias("count"),
        F.min(invalid_id).alias("first"),
    )
    viewsheds = materialise(observed)
    if invalid_stats.get["count"]:
        logger.warning(
            "%(count)d sites, the first being %(first)s, have coordinates that are no position.",
            invalid_stats.get,
        )
    circles = materialise(_assign_circles_to_blocks(viewsheds))
    overlap_summary = materialise(_aggregate_overlaps(_find_overlaps(circles)))

    components = connected_components(
        overlap_summary.filter("other IS NOT NULL").select("node", "other")
    )
    members = circles.join(
        components.withColumnRenamed("node", "block"), "block", "left"
    )
    members = members.withColumn("component", coalesce("component", "block"))
    group_sizes = members.groupBy("component").agg(
        expr("min(circle) AS group_id"), conditional_sum("sites", "group_size")
    )

    overlap_counts = overlap_summary.filter("other IS NULL").select("node", "reach")
    circle_stats = (
        join_lookup(
            members, materialise(group_sizes), ["component"], "inner", ["circle"]
        )
        .join(overlap_counts.toDF("circle", "own_reach"), "circle", "left")
        .join(overlap_counts.toDF("block", "block_reach"), "block", "left")
        .selectExpr(
            *CIRCLE_COLUMNS,
            "coalesce(own_reach, 0) + coalesce(block_reach, 0) - IF(radius > 0, 1, 0) AS neighbours",
            "group_id",
            "group_size",
        )
    )
    return join_lookup(
        viewsheds, materialise(circle_stats), CIRCLE_COLUMNS, "left", ["site_id"]
    ).selectExpr(
        "site_id",
        "coalesce(neighbours, 0) AS neighbours",
        "IF(neighbours > 0, group_id, site_id) AS group_id",
        "IF(neighbours > 0, group_size, 1) AS group_size",
    )


def _cell_column_sql(offset: str = "0") -> str:
    """Build SQL for the grid column index, sizing columns for the most poleward latitude of the adjacent grid rows."""
    lon_scale = f"greatest(abs(cos(radians((cell_row + 0.5D) * {_CELL_DEGREES}))) - radians(1.5D * {_CELL_DEGREES}), 0)"
    return f"floor(lon * {lon_scale} / {_CELL_DEGREES}) + {offset}"


def _assign_circles_to_blocks(viewsheds: DataFrame) -> DataFrame:
    """Deduplicate circles, identify each by its smallest site ID, and assign it a grid cell and ``block``.

    A block is no wider than the radii it contains, so all its circles overlap each other and
    connected components can be computed at block level. Denser cells are split into smaller blocks.
    Circles without a positive radius never overlap each other, so each gets its own block.
    """
    circles = (
        viewsheds.filter(_HAS_FINITE_COORDINATES)
        .groupBy(*CIRCLE_COLUMNS)
        .agg(expr("min(site_id) AS circle"), expr("count(*) AS sites"))
        .selectExpr("*", "ceil(log2(greatest(radius, 1))) AS size_class")
        .selectExpr("*", f"floor(lat / {_CELL_DEGREES}) AS cell_row")
        .selectExpr("*", f"{_cell_column_sql()} AS cell_column")
    )
    cell_resolution = circles.groupBy(*_CELL_KEY).agg(
        expr("greatest(cbrt(count(*)), 4.1D) AS blocks_across")
    )
    block_indices = (
        f"floor({coord} * blocks_across / {_CELL_DEGREES})" for coord in ("lat", "lon")
    )
    block_id_sql = f"concat_ws('/', {', '.join((*_CELL_KEY, *block_indices))}, IF(radius > 0, NULL, circle))"
    return join_lookup(
        circles, cell_resolution, _CELL_KEY, "inner", ["circle"]
    ).selectExpr("*", f"{block_id_sql} AS block")


def _join_nearby_blocks(circles: DataFrame) -> DataFrame:
    """Join each circle to the bounds of every block in its 3x3 cell neighbourhood, for its size class and larger ones."""
    bounds = (
        expr(f"{func}({name}) AS {func}_{name}")
        for name in CIRCLE_COLUMNS
        for func in ("min", "max")
    )
    blocks = circles.groupBy(*_CELL_KEY, col("block").alias("other_block")).agg(
        *bounds, conditional_sum("sites", "block_sites")
    )
    size_classes = (
        circles.select("size_class").distinct().agg(collect_list("size_class")).scalar()
    )
    probes = (
        repartition_by_keys(circles, "circle")
        .selectExpr(
            *CIRCLE_COLUMNS, "circle", "sites", "block", "size_class AS own_class"
        )
        .withColumn("classes", size_classes)
        .selectExpr("*", "explode(classes) AS size_class")
        .filter("size_class >= own_class")
        .selectExpr("*", "explode(sequence(0, 8)) AS step")
        .selectExpr("*", f"floor(lat / {_CELL_DEGREES}) + step DIV 3 - 1 AS cell_row")
        .selectExpr("*", f"{_cell_column_sql('pmod(step, 3) - 1')} AS cell_column")
    )
    return join_lookup(probes, blocks, _CELL_KEY, "inner", ["circle"])


def _find_overlaps(circles: DataFrame) -> DataFrame:
    """Find each circle's overlaps, including with itself.

    Blocks entirely within range match as a whole. Blocks partly within range are checked circle by circle.
    """
    min_delta = {
        name: f"greatest(min_{name} - {name}, {name} - max_{name}, 0)"
        for name in ("lat", "lon")
    }
    max_delta = {
        name: f"greatest({name} - min_{name}, max_{name} - {name})"
        for name in ("lat", "lon")
    }
    lon_scale = "abs(cos(radians((lat + (min_lat + max_lat) / 2) / 2)))"
    margin = "radians((max_lat - min_lat) / 4)"
    min_distance = ground_distance_sql(
        min_delta["lat"], min_delta["lon"], f"greatest({lon_scale} - {margin}, 0)"
    )
    max_distance = ground_distance_sql(
        max_delta["lat"], max_delta["lon"], f"({lon_scale} + {margin})"
    )
    candidates = (
        _join_nearby_blocks(circles)
        .filter(f"{min_distance} < double(radius) + max_radius")
        .selectExpr(
            "*",
            f"IF({max_distance} < double(radius) + min_radius, NULL, other_block) AS edge_block",
        )
    )
    other_cols = (
        f"{name} AS other_{name}" for name in (*CIRCLE_COLUMNS, "circle", "sites")
    )
    block_members = circles.selectExpr("block AS edge_block", *other_cols)
    distance = ground_distance_sql(
        "lat - other_lat", "lon - other_lon", "cos(radians((lat + other_lat) / 2))"
    )
    return (
        join_lookup(candidates, block_members, ["edge_block"], "left", ["circle"])
        .filter(f"edge_block IS NULL OR {distance} < double(radius) + other_radius")
        .selectExpr(
            "circle",
            "block",
            "sites",
            "other_block",
            "coalesce(other_circle, other_block) AS target",
            "coalesce(other_sites, block_sites) AS target_sites",
            "size_class > own_class AS one_sided",
        )
    )


def _aggregate_overlaps(overlaps: DataFrame) -> DataFrame:
    """Reduce overlaps to graph edges and site counts, using map-side aggregation.

    A row with a non-null ``other`` is an edge between two blocks. In the remaining rows, ``reach`` is the number
    of sites overlapping a circle or block. Overlaps across size classes are only detected from the smaller class,
    so they are also counted for the larger one.
    """
    row_exprs = (
        ("block", "other_block", "0L"),
        ("circle", "NULL", "target_sites"),
        ("IF(one_sided, target, NULL)", "NULL", "sites"),
    )
    stacked = overlaps.select(stack_rows(("node", "other", "reach"), row_exprs)).filter(
        "node IS NOT NULL"
    )
    return stacked.groupBy("node", "other").agg(conditional_sum("reach", "reach"))
