"""Spatial operators for breweries: density grids, nearest-neighbor search and distance-based clustering.

Listings with the same coordinates are deduplicated into one site, and sites are joined on a grid of
cubes. Pairwise comparison within a dense cube would be quadratic, so dense areas are processed on
progressively finer grids instead. The results are exact in both cases.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from taplake.functions.geo import (
    AXES,
    to_cartesian,
    chord_length,
    great_circle_m,
    has_valid_coordinates,
)
from taplake.operators.components import connected_components, label_components
from taplake.operators.history import get_latest_listings
from taplake.operators.joins import lookup_join
from taplake.runtime import materialize

NEIGHBOR_RADIUS_M = 2_000
WALKING_DISTANCE_M = 500
CELLS_PER_DEGREE = 4

DENSE_CUBE_THRESHOLD = 512
DENSE_CELL_THRESHOLD = 32

_REFINEMENT_FACTOR = 8
_REFINEMENT_BITS = 2
_CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]


def get_located_listings(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return the latest row for each id, provided that row has valid coordinates."""
    return get_latest_listings(snapshots, "latitude", "longitude", *fields).filter(
        has_valid_coordinates()
    )


def build_density_grid(
    listings: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count breweries per grid cell and find each cell's most common type, breaking ties by ascending type name."""
    cell_y = floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y")
    cell_x = floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x")
    sort_key = struct((-col("count")).alias("rank"), "type_brewery", "count")
    top_type = F.min(when(isnotnull("type_brewery"), sort_key))
    return (
        listings.groupBy(cell_y, cell_x, "type_brewery")
        .count()
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum("count").alias("breweries"),
            top_type["type_brewery"].alias("top_type"),
            coalesce(top_type["count"], lit(0)).alias("top_type_count"),
        )
    )


def _with_cube(sites: DataFrame, radius: float) -> DataFrame:
    """Add each site's cube indices in a grid with side length `2 * radius`."""
    return sites.withColumns(
        {
            name: floor(col(axis) / (2 * radius))
            for name, axis in zip(_CUBE_COLUMNS, AXES)
        }
    )


def _explode_neighbor_cubes(sites: DataFrame, radius: float) -> DataFrame:
    """Explode each site into one row for each of the eight cubes its search sphere can intersect."""
    corners = array(
        *[
            struct(*[lit(offset).alias(axis) for offset, axis in zip(offsets, AXES)])
            for offsets in product((0, 1), repeat=3)
        ]
    )
    min_cube = {axis: floor((col(axis) - radius) / (2 * radius)) for axis in AXES}
    cube_indices = {
        name: min_cube[axis] + col("corner")[axis]
        for name, axis in zip(_CUBE_COLUMNS, AXES)
    }
    return (
        sites.withColumn("corner", explode(corners))
        .withColumns(cube_indices)
        .drop("corner")
    )


def _squared_length(vector: list[Column]) -> Column:
    return sum(
        component.cast("double") * component.cast("double") for component in vector
    )


def _squared_distance(a: str, b: str) -> Column:
    return _squared_length([col(f"{a}.{axis}") - col(f"{b}.{axis}") for axis in AXES])


def _join_within_radius(
    query_sites: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Join each query site (`a`) to the sites (`b`) within `radius`. Callers must keep `query_sites` sparse."""
    candidate_pairs = (
        _explode_neighbor_cubes(query_sites, radius)
        .alias("a")
        .join(_with_cube(sites, radius).alias("b"), _CUBE_COLUMNS)
    )
    return candidate_pairs.filter(_squared_distance("a", "b") <= radius**2)


def _find_nearest_sites(
    query_sites: DataFrame, sites: DataFrame, radius: float, crowd: int
) -> DataFrame:
    """Find the `nearest` other site within `radius` of each query site, if there is one.

    Cubes with more than `crowd` query sites are searched with a much smaller radius first. The unmatched
    query sites are far apart, so each cube holds few of them and a full-radius search stays cheap.
    """
    indexed_queries = _with_cube(query_sites, radius)
    dense_cubes = materialize(
        indexed_queries.groupBy(*_CUBE_COLUMNS)
        .count()
        .filter(col("count") > crowd)
        .select(*_CUBE_COLUMNS)
    )
    dense_matches = None
    if not dense_cubes.isEmpty():
        dense_queries = indexed_queries.join(
            dense_cubes, _CUBE_COLUMNS, "left_semi"
        ).drop(*_CUBE_COLUMNS)
        candidates = (
            _explode_neighbor_cubes(sites, radius)
            .join(dense_cubes, _CUBE_COLUMNS, "left_semi")
            .drop(*_CUBE_COLUMNS)
            .distinct()
        )
        dense_matches = materialize(
            _find_nearest_sites(
                materialize(dense_queries),
                materialize(candidates),
                radius / _REFINEMENT_FACTOR,
                crowd,
            )
        )
        query_sites = query_sites.join(dense_matches, "site", "left_anti")
    sparse_matches = (
        _join_within_radius(query_sites, sites, radius)
        .filter(col("a.site") != col("b.site"))
        .groupBy("a.site")
        .agg(min_by("b.site", _squared_distance("a", "b")).alias("nearest"))
    )
    return (
        sparse_matches
        if dense_matches is None
        else sparse_matches.unionByName(dense_matches)
    )


def find_nearest_neighbors(
    listings: DataFrame,
    radius_m: float = NEIGHBOR_RADIUS_M,
    crowd: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Return each geolocated listing's nearest neighbor and its distance, or nulls if none is within `radius_m`."""
    listing = struct("id_brewery", "latitude", "longitude").alias("me")
    points = materialize(listings.withColumns(to_cartesian()).select(listing, *AXES))
    sites = points.groupBy(*AXES).agg(
        F.min("me").alias("first"), F.max("me").alias("last")
    )
    sites = materialize(sites.withColumn("site", monotonically_increasing_id()))

    positions = sites.select("site", *AXES)
    single_listing_sites = sites.filter(
        col("first.id_brewery") == col("last.id_brewery")
    ).select("site", *AXES)
    nearest = (
        _find_nearest_sites(
            single_listing_sites, positions, chord_length(radius_m), crowd
        )
        .join(
            sites.select(col("site").alias("nearest"), col("first").alias("beyond")),
            "nearest",
        )
        .select("site", "beyond")
    )
    neighbor = (
        when(col("me.id_brewery") != col("first.id_brewery"), col("first"))
        .when(col("me.id_brewery") != col("last.id_brewery"), col("last"))
        .otherwise(col("beyond"))
    )
    return (
        points.join(sites.join(nearest, "site", "left"), list(AXES))
        .withColumn("neighbor", neighbor)
        .select(
            "me.id_brewery",
            col("neighbor.id_brewery").alias("neighbor_id"),
            great_circle_m(col("me"), col("neighbor")).alias("distance_m"),
        )
    )


def _box_key(bits: int) -> Column:
    """Return the key of the grid box of side 2**bits containing a site. Boxes nest within those of coarser grids."""
    return concat_ws(" ", *[shiftright(axis, bits) for axis in AXES])


def _aggregate_boxes(sites: DataFrame, bits: int, parent_bits: int) -> DataFrame:
    """Return each non-empty grid box with the bounding box of its sites and one representative site."""
    bounds = [
        agg_func(axis).alias(f"{agg_func.__name__}_{axis}")
        for axis in AXES
        for agg_func in (F.min, F.max)
    ]
    boxes = sites.groupBy(
        "cell", _box_key(parent_bits).alias("parent"), _box_key(bits).alias("box")
    )
    return (
        boxes.agg(*bounds, F.min(struct(*AXES)).alias("witness"))
        .select("*", "witness.*")
        .drop("witness")
    )


def _link_dense_cells(sites: DataFrame, bits: int, radius: float) -> DataFrame:
    """Return the pairs of dense cells that have sites within `radius` of each other.

    A box pair is linked if its representative sites are within `radius`, and pruned if its bounding boxes are
    not. Other pairs are subdivided. This terminates because both checks are exact for single-site boxes.
    """
    axis_gaps = [
        greatest(
            col(f"a.min_{axis}") - col(f"b.max_{axis}"),
            col(f"b.min_{axis}") - col(f"a.max_{axis}"),
            lit(0),
        )
        for axis in AXES
    ]
    cells = _aggregate_boxes(sites, bits, bits)
    candidate_pairs = _join_within_radius(cells, cells, 3 * radius).filter(
        col("a.cell") < col("b.cell")
    )
    edges = None
    while True:
        evaluated_pairs = materialize(
            candidate_pairs.filter(_squared_length(axis_gaps) <= radius**2).select(
                col("a.cell").alias("cell_a"),
                col("b.cell").alias("cell_b"),
                col("a.box").alias("box_a"),
                col("b.box").alias("box_b"),
                (_squared_distance("a", "b") <= radius**2).alias("linked"),
            )
        )
        new_edges = (
            evaluated_pairs.filter("linked").select("cell_a", "cell_b").distinct()
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        unresolved_pairs = evaluated_pairs.join(
            new_edges, ["cell_a", "cell_b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return edges.toDF("a", "b")
        unresolved_boxes = unresolved_pairs.select(
            explode(array("box_a", "box_b")).alias("open")
        )
        sites = materialize(
            sites.join(unresolved_boxes, _box_key(bits) == col("open"), "left_semi")
        )
        parent_bits = bits
        bits = max(bits - _REFINEMENT_BITS, 0)
        child_boxes = _aggregate_boxes(sites, bits, parent_bits)
        candidate_pairs = unresolved_pairs.join(
            child_boxes.alias("a"), col("box_a") == col("a.parent")
        ).join(child_boxes.alias("b"), col("box_b") == col("b.parent"))


def cluster_districts(
    listings: DataFrame,
    radius_m: float = WALKING_DISTANCE_M,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Group geolocated listings into districts by single-linkage clustering with distance threshold `radius_m`.

    Grid cells are sized so that all sites in a cell are within `radius_m` of each other. The graph can
    therefore use cells as vertices, which bounds the number of edges per cell regardless of density.
    """
    radius = chord_length(radius_m)
    bits = math.floor(math.log2(radius / math.sqrt(3)))
    points = materialize(
        listings.withColumns(to_cartesian()).select(
            "id_brewery", *AXES, _box_key(bits).alias("cell")
        )
    )
    sites = points.select("cell", *AXES).distinct()
    dense_cells = materialize(
        sites.groupBy("cell").count().filter(col("count") > crowd).select("cell")
    )

    edges = _join_within_radius(
        lookup_join(sites, dense_cells, ["cell"], "left_anti"), sites, radius
    )
    edges = edges.select(col("a.cell").alias("a"), col("b.cell").alias("b"))
    if not dense_cells.isEmpty():
        edges = edges.unionByName(
            _link_dense_cells(
                lookup_join(sites, dense_cells, ["cell"], "left_semi"), bits, radius
            )
        )
    components = connected_components(
        points.select("id_brewery", "cell"), "cell", edges
    )
    return label_components(components, "id_brewery", "district_id", "district_size")
