"""Spatial joins without a quadratic self-join.

``nearest_positions`` finds, for every distinct position, the geodesic
distance to the nearest other position of the same group. Positions are
bucketed into square grid cells; each unresolved position is matched with
the 3x3 block of cells around it (an equi-join on group and cell). A match
is final when its distance does not exceed the smallest distance any point
outside the block could have; other positions move on to a grid four times
coarser. Once a cell spans the whole extent every position is resolved, so
the answer is exact.

``points_in_polygons`` joins points to the polygons containing them. Each
polygon is listed on a grid whose cells are as large as the polygon, so a
street block and a country each touch at most a few cells. Each distinct
position is looked up in its cell of every grid in use, and the exact even-odd
test runs only on equal cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import add_geodesic_distance, metres_per_degree_lower_bound, point_in_polygon
from tessera.sources.sinks import materialize

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


# Most distinct positions one (group, cell) may hold in the first round, whose
# 3x3 block join is quadratic in the cell's positions.
CELL_CAPACITY = 64
# Side of the finest grid of polygons, in degrees (about a tenth of a millimetre).
SMALLEST_CELL = 1e-9


def _fullest_cell(positions: DataFrame, group: str, lon: str, lat: str, cell: float) -> int:
    counts = positions.groupBy(group, F.floor(F.col(lon) / cell), F.floor(F.col(lat) / cell)).count()
    return int(counts.agg(F.max("count")).first()[0] or 0)


def _grid_start(positions: DataFrame, group: str, lon: str, lat: str) -> tuple[float, float]:
    """(first cell size, extent): mean spacing, refined until no cell is crowded.

    The first cell follows the mean density of the positions. Where a
    cluster packs more than ``CELL_CAPACITY`` positions into one cell, the
    cell shrinks until the fullest holds no more, so the first round's join
    stays linear. Coarser rounds only see positions with no close
    neighbour, which are spread out and meet few candidates each.
    """
    row = positions.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max(lon) - F.min(lon)).alias("w"), (F.max(lat) - F.min(lat)).alias("h")).first()
    n, w, h = row["n"] or 0, float(row["w"] or 0.0), float(row["h"] or 0.0)
    extent = max(w, h, 1e-9)
    if n <= 1:
        return extent, extent
    cell = min(math.sqrt(max(w, 1e-9) * max(h, 1e-9) / n) * 2, extent)
    floor = extent * 1e-9
    fullest = _fullest_cell(positions, group, lon, lat, cell)
    while fullest > CELL_CAPACITY and cell > floor:
        cell = max(cell / max(2.0, math.sqrt(fullest / CELL_CAPACITY)), floor)
        fullest = _fullest_cell(positions, group, lon, lat, cell)
    return cell, extent


def _neighbour_pairs(positions: DataFrame, others: DataFrame, group: str, lon: str, lat: str, cell: float) -> DataFrame:
    """Pairs of different positions in the same or adjoining cells, with their distance ``_d``.

    ``others`` has the longitude to find a position by in ``_x``.
    """
    keyed = positions.select(group, lon, lat, F.floor(F.col(lon) / cell).alias("_cx"), F.floor(F.col(lat) / cell).alias("_cy"))
    candidates = others.select(F.col(group).alias("_g"), F.col(lon).alias("_lon2"), F.col(lat).alias("_lat2"),
                               F.floor(F.col("_x") / cell).alias("_cx"), F.floor(F.col(lat) / cell).alias("_cy"))
    shifts = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEIGHBOURS]))
    probes = keyed.select("*", shifts.alias("_s")).select(
        group, lon, lat, (F.col("_cx") + F.col("_s.dx")).alias("_cx"), (F.col("_cy") + F.col("_s.dy")).alias("_cy"))
    pairs = probes.join(candidates, (F.col(group) == F.col("_g")) & (probes["_cx"] == candidates["_cx"])
                        & (probes["_cy"] == candidates["_cy"]))
    pairs = pairs.where((F.col(lon) != F.col("_lon2")) | (F.col(lat) != F.col("_lat2")))
    return add_geodesic_distance(pairs.select(group, lon, lat, "_lon2", "_lat2"), lon, lat, "_lon2", "_lat2", "_d")


def closest_positions(positions: DataFrame, group: str, lon: str, lat: str) -> DataFrame:
    """The rows of ``nearest_positions`` with the least distance of all, without the search for the others.

    Positions that share a cell bound that distance from above. One join on cells as wide as the bound
    then meets every pair within it.
    """
    pts = materialize(positions.select(group, lon, lat).distinct(), "closest-points")
    cell, extent = _grid_start(pts, group, lon, lat)
    here = pts.select(group, F.col(lon).alias("_lon1"), F.col(lat).alias("_lat1"))
    bound = None
    while bound is None and cell < extent:
        def cells(x: str, y: str) -> list:
            return [F.floor(F.col(x) / cell).alias("_cx"), F.floor(F.col(y) / cell).alias("_cy")]

        shared = pts.select(group, lon, lat, *cells(lon, lat)).join(here.select("*", *cells("_lon1", "_lat1")), [group, "_cx", "_cy"])
        ordered = (F.col(lon) < F.col("_lon1")) | ((F.col(lon) == F.col("_lon1")) & (F.col(lat) < F.col("_lat1")))
        bound = add_geodesic_distance(shared.where(ordered), lon, lat, "_lon1", "_lat1", "_d").agg(F.min("_d")).first()[0]
        cell *= 4
    degree = pts.agg(F.min(metres_per_degree_lower_bound(F.abs(F.col(lat)) + 1))).first()[0]
    if bound is None or extent > 180 or bound / degree >= min(extent, 1.0):
        near = nearest_positions(pts, group, lon, lat)  # too few or too spread out for a bound to help
    else:
        pairs = _neighbour_pairs(pts, pts.withColumn("_x", F.col(lon)), group, lon, lat, max(bound / degree, SMALLEST_CELL))
        near = pairs.where(F.col("_d") <= bound).select(
            group, lon, lat, F.col("_d").alias("dist"), F.col("_lon2").alias("near_lon"), F.col("_lat2").alias("near_lat"))
    near = materialize(near, "closest-pairs")
    return near.join(F.broadcast(near.agg(F.min("dist").alias("_least"))), F.col("dist") == F.col("_least")).drop("_least")


def nearest_positions(positions: DataFrame, group: str, lon: str, lat: str) -> DataFrame:
    """For distinct ``(group, lon, lat)`` rows: ``dist`` to the nearest other position of the group.

    Also returns that neighbour as ``near_lon, near_lat`` (the smallest one
    when several are equally near). Positions alone in their group are
    absent. Distances are ellipsoidal metres from ``add_geodesic_distance``.
    """
    pts = materialize(positions.select(group, lon, lat).distinct(), "nearest-points")
    cell, extent = _grid_start(pts, group, lon, lat)
    # Longitudes 180 and -180 meet: each position is also a candidate one turn further on.
    x = F.col(lon)
    turned = pts.select(group, lon, lat, F.explode(F.array(x, x - F.signum(x) * 360)).alias("_x")).where(
        F.col("_x").between(-180 - extent, 180 + extent)) if extent > 180 else pts.select(group, lon, lat, x.alias("_x"))
    pending = pts
    found = []
    while True:
        final = cell >= extent
        pairs = _neighbour_pairs(pending, turned, group, lon, lat, cell)
        nearest = F.min(F.struct(F.col("_d").alias("d"), F.col("_lon2").alias("x"), F.col("_lat2").alias("y")))
        best = pairs.groupBy(group, lon, lat).agg(nearest.alias("_n")).select(
            group, lon, lat, F.col("_n.d").alias("dist"),
            F.col("_n.x").alias("near_lon"), F.col("_n.y").alias("near_lat"))
        bound = F.lit(cell) * metres_per_degree_lower_bound(F.abs(F.col(lat)) + cell)
        resolved = best if final else best.where(F.col("dist") <= bound)
        if final:
            found.append(resolved)
            break
        found.append(resolved)
        pending = materialize(pending.join(resolved.select(group, lon, lat), [group, lon, lat], "left_anti"),
                              "nearest-pending")
        if pending.isEmpty():
            break
        cell = min(cell * 4, extent)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def bounding_cells(polygons: DataFrame, rings: str) -> DataFrame:
    """Each polygon row once per cell that its bounding box touches, at most four, with the box.

    ``_level`` is the power of two that is the side of the polygon's cells.
    """
    pts = F.flatten(F.col(rings))
    boxed = polygons.select("*",
                            F.array_min(F.transform(pts, lambda p: p["lon"])).alias("_x0"),
                            F.array_max(F.transform(pts, lambda p: p["lon"])).alias("_x1"),
                            F.array_min(F.transform(pts, lambda p: p["lat"])).alias("_y0"),
                            F.array_max(F.transform(pts, lambda p: p["lat"])).alias("_y1"))
    size = F.greatest(F.col("_x1") - F.col("_x0"), F.col("_y1") - F.col("_y0"), F.lit(SMALLEST_CELL))
    side = F.pow(F.lit(2.0), "_level")
    return (boxed.withColumn("_level", F.ceil(F.log2(size)).cast("int"))
            .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("_x0") / side), F.floor(F.col("_x1") / side))))
            .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("_y0") / side), F.floor(F.col("_y1") / side)))))


def points_in_polygons(points: DataFrame, lon: str, lat: str, polygons: DataFrame, rings: str, keep: list[str]) -> DataFrame:
    """Every point row with the ``keep`` columns of each polygon strictly containing it.

    Points inside no polygon keep NULLs (a left join). The grids in use, one number each and at most
    a few dozen, pass through Spark's driver.
    """
    cells = materialize(bounding_cells(polygons.select(*keep, rings), rings), "polygon-cells")
    levels = [r[0] for r in cells.select("_level").distinct().collect()]
    grids = F.explode(F.array(*[F.lit(level) for level in levels]).cast("array<int>"))
    side = F.pow(F.lit(2.0), "_level")
    placed = points.select(F.col(lon).alias("_lon"), F.col(lat).alias("_lat")).distinct().withColumn("_level", grids).select(
        "*", F.floor(F.col("_lon") / side).alias("_cx"), F.floor(F.col("_lat") / side).alias("_cy"))
    inside = placed.join(cells, ["_level", "_cx", "_cy"]).where(
        (F.col("_lon") > F.col("_x0")) & (F.col("_lon") < F.col("_x1")) & (F.col("_lat") > F.col("_y0")) & (F.col("_lat") < F.col("_y1"))
        & point_in_polygon(F.col("_lon"), F.col("_lat"), F.col(rings))).select("_lon", "_lat", *keep)
    joined = points.join(inside, (points[lon] == inside["_lon"]) & (points[lat] == inside["_lat"]), "left")
    return joined.select(*[points[c] for c in points.columns], *[inside[k] for k in keep])
