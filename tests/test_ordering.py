import random

import numpy as np
import pytest

from barrilake.operators.ordering import (
    compute_cumulative_distribution,
    compute_quantiles,
)
from barrilake.sources.tables import create_local_dataframe
from tests.support import rows

_rng = random.Random(3)
GROUPS = {
    "hot": [float(_rng.randrange(400)) for _ in range(900)] + [7.0] * 300,
    "single": [5.0],
    "even": [1.0, 2.0, 4.0, 9.0],
    None: [_rng.uniform(-1, 1) for _ in range(150)],
}
QUANTILES = {"least": 0.0, "quartile": 0.25, "median": 0.5, "most": 1.0}


@pytest.fixture
def values(cluster):
    pairs = [
        (name, value) for name, group_values in GROUPS.items() for value in group_values
    ]
    return create_local_dataframe(cluster, pairs, "name string, value double")


def test_cumulative_counts_carry_across_partitions(values):
    expected = {
        (
            name,
            value,
            group_values.count(value),
            sum(other < value for other in group_values),
            len(group_values),
        )
        for name, group_values in GROUPS.items()
        for value in set(group_values)
    }
    result = rows(compute_cumulative_distribution(values, ["name"], ["value"]))
    assert set(result) == expected and len(result) == len(expected)


@pytest.mark.parametrize("max_unsliced_rows", [0, 100, 10_000])
def test_quantiles_are_exact_for_any_group_split_threshold(values, max_unsliced_rows):
    result = rows(
        compute_quantiles(values, ["name"], "value", QUANTILES, max_unsliced_rows)
    )
    assert len(result) == len(GROUPS)
    for name, *stats in result:
        group_values = GROUPS[name]
        assert stats == pytest.approx(
            [
                len(group_values),
                np.mean(group_values),
                *np.quantile(group_values, list(QUANTILES.values())),
            ]
        )
