import math
import random

import pytest

from barrilake.operators.nearest import with_nearest_neighbors
from barrilake.sources.tables import create_local_dataframe

SCHEMA = "code int, kind int, latitude double, longitude double"


def generate_points(seed: int) -> list[tuple]:
    """Generate a city-sized cluster with a dense block and duplicate coordinates, plus antimeridian, polar and global points."""
    rng = random.Random(seed)

    def sample_box(latitude, longitude, size_degrees, count):
        return [
            (
                latitude + rng.random() * size_degrees,
                longitude + rng.random() * size_degrees,
            )
            for _ in range(count)
        ]

    positions = (
        sample_box(41, -0.01, 0.02, 150)
        + sample_box(41.005, 0, 0.0001, 100)
        + sample_box(41.01, 0.001, 0, 60)
    )
    positions += sample_box(10, 179.999, 0.001, 8) + sample_box(10, -180, 0.001, 8)
    positions += [(89.9995, rng.uniform(-180, 180)) for _ in range(8)] + sample_box(
        -80, -80, 160, 12
    )
    return [(code, code % 2, *position) for code, position in enumerate(positions)] + [
        (-1, 1 + seed, 5.0, 5.0)
    ]


def haversine_metres(point, other) -> float:
    lat, lon, other_lat, other_lon = map(math.radians, (*point[2:], *other[2:]))
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize(
    ("count", "groups", "within_m", "crowd", "target_step"),
    [
        pytest.param(4, ["kind"], 3e7, 1000, 1, id="small groups"),
        pytest.param(4, ["kind"], 300.0, 150, 1, id="large groups"),
        pytest.param(4, ["kind"], 3e7, 40, 1, id="crowded cubes"),
        pytest.param(1, [], 250.0, 20, 1, id="no groups"),
        pytest.param(2, [], 3e7, 20, 25, id="few targets"),
    ],
)
def test_nearest_neighbors_match_brute_force(
    spark, count, groups, within_m, crowd, target_step
):
    points = generate_points(1)
    targets = generate_points(2)[::target_step]
    input_dfs = (
        create_local_dataframe(spark, records, SCHEMA) for records in (points, targets)
    )
    actual = (
        with_nearest_neighbors(*input_dfs, "code", count, groups, within_m, crowd)
        .select("code", "nearest")
        .collect()
    )
    assert len(actual) == len(points)
    for point, (_, nearest) in zip(sorted(points), sorted(actual)):
        candidates = sorted(
            (haversine_metres(point, target), target[0])
            for target in targets
            if not groups or target[1] == point[1]
        )
        expected = [
            (pytest.approx(distance, abs=1e-6), code)
            for distance, code in candidates
            if distance <= within_m
        ]
        assert [
            (neighbor.distance_m, neighbor.target.code) for neighbor in nearest or []
        ] == expected[:count]
