"""An exact geospatial nearest-neighbour join whose cost per point doesn't grow with site density.

Sites are indexed in a 3D grid, and dense cells are subdivided recursively. Each point first probes
the cells within its radius. At each level, cell summaries give an upper bound on the distance to the
nearest site, and cells beyond that bound are pruned. A point is compared with individual sites only
in the remaining sparse cells, so a dense cluster never produces a Cartesian product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    when,
)

from entrymart.functions.geo import to_cartesian, great_circle_km
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.operators.ranking import top_n_per_group
from entrymart.operators.unions import union_all
from entrymart.storage.scratch import ScratchFolder, scratch, create_workspace

MAX_SITES_PER_CELL = 16

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# Compare distances at micrometre precision so that floating-point noise doesn't break ties.
_ROUNDING_DIGITS = 9
_TOLERANCE_KM = 1e-8


def find_nearest_other_site(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``nearest_id`` and ``distance_km`` to each distinct point; both are null if no site is within the radius.

    Both inputs must have non-null ``id, lat, lon`` columns. Sites with the point's own id are excluded,
    and ties are broken by the smallest id.
    """
    with scratch(points.sparkSession, "cells") as folder:
        return create_workspace(points.sparkSession, "nearest").keep(
            _search_grid(points, sites, radius_km, folder)
        )


def _search_grid(
    points: DataFrame, sites: DataFrame, radius_km: float, folder: ScratchFolder
) -> DataFrame:
    site_index = folder.keep(_assign_root_cells(sites, radius_km))
    small = fits_broadcast(
        site_index
    )  # Every later site or cell table is reduced from this one.
    probes = _initial_probes(points, radius_km)
    pairs = []
    while True:
        cells = folder.keep(_summarise_cells(site_index))
        dense_cells = cells.filter(col("sites") > MAX_SITES_PER_CELL)
        is_last_level = dense_cells.isEmpty()
        candidates = _prune_cells(
            join_lookup(probes, cells, ["parent"], small=small), points.columns
        )
        candidates = candidates if is_last_level else folder.keep(candidates)
        leaves = candidates.filter(col("sites") <= MAX_SITES_PER_CELL).select(
            *points.columns, "cell"
        )
        pairs.append(
            join_lookup(
                leaves,
                _sites_in_leaf_cells(site_index, dense_cells, small),
                ["cell"],
                small=small,
            )
        )
        if is_last_level:
            return _select_nearest(points, union_all(pairs), radius_km)
        probes = (
            candidates.filter(col("sites") > MAX_SITES_PER_CELL)
            .withColumnRenamed("cell", "parent")
            .drop("sites")
        )
        site_index = folder.keep(_split_dense_cells(site_index, dense_cells, small))


def _cartesian_position() -> dict[str, Column]:
    scale = 10.0**_ROUNDING_DIGITS
    return {
        axis: rint(km * scale) / scale
        for axis, km in to_cartesian(col("lat"), col("lon")).items()
    }


def _assign_root_cells(sites: DataFrame, radius_km: float) -> DataFrame:
    """Assign sites to root cells. Only the two smallest ids per position are kept, as no other can be nearest."""
    eligible = top_n_per_group(
        sites.withColumns(_cartesian_position()).dropDuplicates(["id", *_AXES]),
        _AXES,
        ["id"],
        2,
    )
    cell = concat_ws(
        ",", *(floor(col(axis) / _root_cell_size(radius_km)) for axis in _AXES)
    )
    site_columns = (
        col(name).alias(f"site_{name}") for name in ("id", "lat", "lon", *_AXES)
    )
    return eligible.select(cell.alias("parent"), cell.alias("cell"), *site_columns)


def _root_cell_size(radius_km: float) -> float:
    return 2 * (radius_km + _TOLERANCE_KM)


def _initial_probes(points: DataFrame, radius_km: float) -> DataFrame:
    """Pair each point with the root cells, at most eight, that its search radius may intersect."""
    radius = radius_km + _TOLERANCE_KM
    cell_size = _root_cell_size(radius_km)
    probes = points.withColumns(_cartesian_position())
    for axis in _AXES:
        indices = sequence(
            floor((col(axis) - radius) / cell_size),
            floor((col(axis) + radius) / cell_size),
        )
        probes = probes.withColumn(f"step_{axis}", explode(indices))
    parent = concat_ws(",", *(f"step_{axis}" for axis in _AXES))
    return probes.select(
        *points.columns,
        *_AXES,
        lit(float(radius_km)).alias("bound"),
        parent.alias("parent"),
    )


def _summarise_cells(site_index: DataFrame) -> DataFrame:
    """Compute each cell's site count, bounding box and two sample sites: those with the minimum and maximum id."""
    site = struct("site_id", *(f"site_{axis}" for axis in _AXES))
    cells = site_index.groupBy("parent", "cell").agg(
        count("*").alias("sites"),
        *(F.min(f"site_{axis}").alias(f"low_{axis}") for axis in _AXES),
        *(F.max(f"site_{axis}").alias(f"high_{axis}") for axis in _AXES),
        F.min(site).alias("first"),
        F.max(site).alias("last"),
    )
    samples = (
        f"{prefix}.site_{name} AS {prefix}_{name}"
        for prefix in ("first", "last")
        for name in ("id", *_AXES)
    )
    return cells.selectExpr("* EXCEPT (first, last)", *samples)


def _prune_cells(candidates: DataFrame, point_key: Sequence[str]) -> DataFrame:
    """Tighten each point's distance bound using the sample sites, and prune cells whose bounding box is beyond it.

    Uses Euclidean distances, which rank sites in the same order as great-circle distances.
    """
    to_box = _euclidean_norm(
        [f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)" for axis in _AXES]
    )
    to_samples = (
        when(
            col(f"{prefix}_id") != col("id"),
            _euclidean_norm([f"{prefix}_{axis} - {axis}" for axis in _AXES]),
        )
        for prefix in ("first", "last")
    )
    within_bound = col("to_box") <= col("bound") + _TOLERANCE_KM
    return (
        candidates.select(
            *point_key,
            *_AXES,
            "cell",
            "sites",
            to_box.alias("to_box"),
            least("bound", *to_samples).alias("bound"),
        )
        .filter(within_bound)
        .withColumn("bound", F.min("bound").over(Window.partitionBy(*point_key)))
        .filter(within_bound)
        .drop("to_box")
    )


def _euclidean_norm(offsets: Sequence[str]) -> Column:
    return sqrt(expr(" + ".join(f"({offset}) * ({offset})" for offset in offsets)))


def _sites_in_leaf_cells(
    site_index: DataFrame, dense_cells: DataFrame, small: bool
) -> DataFrame:
    sites = site_index.select("cell", "site_id", "site_lat", "site_lon")
    return join_lookup(
        sites, dense_cells.select("cell"), ["cell"], "left_anti", small=small
    )


def _split_dense_cells(
    site_index: DataFrame, dense_cells: DataFrame, small: bool
) -> DataFrame:
    """Reassign the sites in dense cells to child cells.

    The child grid spans the sites' bounding box rather than the cell, so even a tight cluster splits in one step.
    """
    cell_size = (
        greatest(*(col(f"high_{axis}") - col(f"low_{axis}") for axis in _AXES))
        / _SPLITS_PER_AXIS
    )
    grids = dense_cells.select(
        "cell", *(f"low_{axis}" for axis in _AXES), cell_size.alias("side")
    )
    indices = (
        expr(f"least(floor((site_{axis} - low_{axis}) / side), {_SPLITS_PER_AXIS - 1})")
        for axis in _AXES
    )
    return (
        join_lookup(site_index, grids, ["cell"], small=small)
        .withColumns({"parent": col("cell"), "cell": concat_ws(",", "cell", *indices)})
        .select(*site_index.columns)
    )


def _select_nearest(points: DataFrame, pairs: DataFrame, radius_km: float) -> DataFrame:
    distance = great_circle_km(col("lat"), col("lon"), col("site_lat"), col("site_lon"))
    matches = (
        pairs.filter("site_id != id")
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
    )
    sort_key = struct(
        rint(col("distance_km") * 10.0**_ROUNDING_DIGITS), "site_id", "distance_km"
    )
    return (
        matches.select(*points.columns, sort_key.alias("offer"))
        .unionByName(points, allowMissingColumns=True)
        .groupBy(*points.columns)
        .agg(F.min("offer").alias("best"))
        .select(
            *points.columns, col("best.site_id").alias("nearest_id"), "best.distance_km"
        )
    )
