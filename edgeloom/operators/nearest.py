"""Exact k-nearest-neighbour search over geographic points, robust to spatial skew.

Points are converted to 3D Cartesian coordinates, so the poles and the date line need no special handling.
Neighbours along a Z-order curve give each position a search radius that contains enough points. The position is
then looked up in a grid sized to that radius, so dense areas use small cells and sparse areas use large ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.operators.ordering import sliding_windows, top_n_per_group
from edgeloom.runtime.skew import skew_safe_join, balanced_join
from edgeloom.runtime.snapshots import materialize, scoped

EARTH_RADIUS_METRES = 6_371_000
# Bits per axis. Coordinates are in metres from a corner of a cube that encloses the Earth.
COORDINATE_BITS = 24
AXES = ("x", "y", "z")


@scoped
def nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """Find the ``count`` nearest neighbours per ``id``: ``place`` (rank), ``neighbour_id`` and great-circle ``metres``.

    ``lat`` and ``lon`` are in degrees. Distances are rounded to whole metres, and ties are broken by the smaller id.
    Rows with a null id or null or out-of-range coordinates are dropped. An id with several positions uses its
    minimum (``lat``, ``lon``).
    """
    require_columns(points, "points", "id", "lat", "lon")
    if count < 1:
        raise ValueError("count must be positive")
    valid_points = points.where(
        "id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    )
    positions = valid_points.groupBy("id").agg(
        F.expr("min((double(lat) + 0 AS lat, double(lon) + 0 AS lon)) AS position")
    )
    positions = materialize(positions).frame
    # However many ids share a position, only the smallest count + 1 can be selected as neighbours.
    targets = materialize(
        top_n_per_group(positions, "position", count + 1, ["id"]).withColumn(
            "place", _to_cartesian()
        )
    )

    radii = materialize(
        _compute_search_radii(targets.frame, count + 1),
        F.collect_set("level").alias("levels"),
    )
    probes = radii.frame
    for axis in AXES:
        low, high = (
            f"shiftright(floor(place.{axis} {sign} radius), level)" for sign in "-+"
        )
        probes = probes.withColumn(axis, F.expr(f"explode(sequence({low}, {high}))"))
    levels = F.explode(F.lit(list(radii.metrics["levels"])).cast("array<int>"))
    cells = targets.frame.select(F.struct("*").alias("other"), levels.alias("level"))
    cells = cells.withColumns(
        {axis: F.expr(f"shiftright(floor(other.place.{axis}), level)") for axis in AXES}
    )

    candidates = balanced_join(probes, cells, ["level", *AXES]).where(
        _chord_distance("place", "other.place") <= F.col("radius")
    )
    metres = _haversine_distance("position", "other.position").alias("metres")
    candidates = candidates.select(
        "position", F.col("other.id").alias("neighbour_id"), metres
    )
    sort_cols = ["metres", "neighbour_id"]
    nearest = top_n_per_group(candidates, "position", count + 1, sort_cols).drop(
        "place"
    )
    neighbours = skew_safe_join(positions, nearest, "position").where(
        "id != neighbour_id"
    )
    return top_n_per_group(neighbours, "id", count, sort_cols).select(
        "id", "place", "neighbour_id", "metres"
    )


def _compute_search_radii(targets: DataFrame, size: int) -> DataFrame:
    """Compute, per ``position``, a ``radius`` that covers ``size`` targets plus any ties, and its grid ``level``."""
    octal_digit = " + ".join(
        f"{1 << shift} * getbit(floor(place.{axis}), bit)"
        for shift, axis in enumerate(AXES)
    )
    z_order_key = F.expr(
        f"array_join(transform(sequence({COORDINATE_BITS - 1}, 0), bit -> {octal_digit}), '')"
    )
    names = [f"target_{i}" for i in range(size)]
    windows = sliding_windows(
        targets.withColumn("globe", F.lit(0)), "globe", [z_order_key, "id"], names
    )

    def build_bound(name: str) -> Column:
        max_distance = F.greatest(
            *(_chord_distance(f"{name}.place", f"{other}.place") for other in names)
        )
        return F.struct(
            f"{name}.position", f"{name}.place", max_distance.alias("reach")
        )

    fallback_bounds = targets.select(
        "position", "place", F.lit(2.0 * EARTH_RADIUS_METRES)
    )
    bounds = windows.select(F.inline(F.array(*map(build_bound, names)))).union(
        fallback_bounds
    )
    # Pad the radius, since a point up to a metre farther away may round to the same distance.
    radii = bounds.groupBy("position", "place").agg(
        (F.min("reach") + 1.001).alias("radius")
    )
    return radii.withColumn("level", F.expr("int(ceil(log2(2 * radius)))"))


def _to_cartesian() -> Column:
    lat = F.radians("position.lat")
    lon = F.radians("position.lon")
    unit_vector = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    centre = 1 << COORDINATE_BITS - 1
    return F.struct(
        *(
            (centre + EARTH_RADIUS_METRES * coord).alias(axis)
            for axis, coord in zip(AXES, unit_vector)
        )
    )


def _chord_distance(one: str, other: str) -> Column:
    return F.sqrt(
        sum(F.expr(f"pow({one}.{axis} - {other}.{axis}, 2)") for axis in AXES)
    )


def _haversine_distance(one: str, other: str) -> Column:
    """Compute the great-circle distance with the haversine formula, rounded to whole metres."""
    hav_lat, hav_lon = (
        f"pow(sin(radians({one}.{angle} - {other}.{angle}) / 2), 2)"
        for angle in ("lat", "lon")
    )
    half_chord = f"sqrt(least({hav_lat} + cos(radians({one}.lat)) * cos(radians({other}.lat)) * {hav_lon}, 1))"
    return F.expr(f"floor({2 * EARTH_RADIUS_METRES} * asin({half_chord}) + 0.5D)")
