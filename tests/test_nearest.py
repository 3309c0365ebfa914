import math
import random

import pytest

from edgeloom.operators import nearest
from edgeloom.operators.nearest import nearest_neighbours
from tests.comparison import assert_same_rows
from tests.graphs import table

SCHEMA = "id long, lat double, lon double"


def metres(point_a, point_b):
    def to_unit_vector(lat, lon):
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    a, b = (to_unit_vector(*map(math.radians, point)) for point in (point_a, point_b))
    return round(
        2
        * 6_371_000
        * math.atan2(math.dist(a, b), math.dist(a, [-coord for coord in b]))
    )


def town(rng, lat, lon, width, num_points):
    return [
        (lat + rng.uniform(0, width), lon + rng.uniform(0, width))
        for _ in range(num_points)
    ]


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_neighbours_match_brute_force_across_densities_poles_and_antimeridian(
    spark, size
):
    rng = random.Random(56)
    points = [
        (90.0, 0.0),
        (-89.0, 20.0),
        (89.99, 179.0),
        (89.99, -1.0),
        (0.0, 180.0),
        (-0.0, -179.999),
        (0.0, 179.99),
    ]
    points += (
        [(48.1, 11.5)] * 30
        + town(rng, 48.1, 11.5, 0.00004, 60)
        + town(rng, 48, 11, 1, 80)
    )
    points = (points + town(rng, -60, -100, 120, 40))[:size]
    points_by_id = dict(zip(rng.sample(range(1000), len(points)), points))
    expected = [
        (id, rank, other_id, distance)
        for id in points_by_id
        for rank, (distance, other_id) in zip(
            range(1, 5),
            sorted(
                (metres(points_by_id[id], points_by_id[other_id]), other_id)
                for other_id in points_by_id
                if other_id != id
            ),
        )
    ]
    invalid_rows = [
        (None, 1.0, 1.0),
        (-1, None, 1.0),
        (-2, 91.0, 0.0),
        (-3, 0.0, float("nan")),
        (min(points_by_id), 90.0, 180.0),
    ]
    points_df = table(
        spark,
        [(id, *point) for id, point in points_by_id.items()] + invalid_rows,
        SCHEMA,
    )
    assert_same_rows(nearest_neighbours(points_df, 4), expected)


def test_colocated_and_dense_points_avoid_quadratic_join(spark, monkeypatch):
    def counting_join(left, right, keys):
        join_row_counts.append(left.join(right, keys).count())
        return left.join(right, keys)

    monkeypatch.setattr(nearest, "balanced_join", counting_join)
    join_row_counts, rng = [], random.Random(57)
    points = (
        [(10.0, 10.0)] * 4000
        + town(rng, 10, 10, 0.01, 4000)
        + town(rng, -80, -170, 160, 4000)
    )
    points_df = table(spark, [(id, *point) for id, point in enumerate(points)], SCHEMA)
    assert nearest_neighbours(points_df, 3).count() == 3 * len(points)
    assert join_row_counts[0] < 150 * len(points)
