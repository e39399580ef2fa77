import random
import re
from functools import cache

import pytest

from barrilake.operators import fuzzy
from barrilake.operators.fuzzy import edit_distance_join
from barrilake.sources.tables import create_local_dataframe
from tests.support import get_query_plan, rows


@cache
def levenshtein(first: str, second: str) -> int:
    if not first or not second:
        return len(first) + len(second)
    substitution_cost = levenshtein(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost,
        levenshtein(first[1:], second) + 1,
        levenshtein(first, second[1:]) + 1,
    )


def make_misspelled_names(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)

    def add_typos(text: str) -> str:
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", "a", "l", " ", "🏠"])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    districts = ["", "pla", "vall alta"]
    neighborhoods = ["", "a", "aaaa", "la vila·la", "el moli de dalt"]
    return sorted(
        {
            (add_typos(rng.choice(districts)), add_typos(rng.choice(neighborhoods)))
            for _ in range(250)
        }
    )


@pytest.mark.parametrize(
    ("max_edits", "pairs_per_piece"), [(2, 10**6), (2, 12), (2, 0), (1, 12)]
)
def test_edit_distance_join_matches_brute_force_for_any_frequent_segment_threshold(
    spark, max_edits, pairs_per_piece
):
    left = make_misspelled_names(1)
    right = make_misspelled_names(2)
    all_pairs = [
        (*left_name, *right_name, sum(map(levenshtein, left_name, right_name)))
        for left_name in left
        for right_name in right
    ]
    input_dfs = (
        create_local_dataframe(spark, names, "district string, neighborhood string")
        for names in (left, right)
    )
    actual = rows(
        edit_distance_join(
            *input_dfs, ["district", "neighborhood"], max_edits, pairs_per_piece
        )
    )
    assert actual == [pair for pair in all_pairs if pair[-1] <= max_edits]


def get_join_plan(spark, pairs_per_piece: int) -> str:
    input_dfs = (
        create_local_dataframe(
            spark, make_misspelled_names(seed), "district string, neighborhood string"
        )
        for seed in (1, 2)
    )
    return get_query_plan(
        edit_distance_join(*input_dfs, ["district", "neighborhood"], 2, pairs_per_piece)
    )


def test_segments_and_deletion_variants_are_not_broadcast(spark):
    assert "Broadcast" not in get_join_plan(spark, pairs_per_piece=12)


def test_partition_count_scales_with_deletion_variant_count(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "VARIANTS_PER_TASK", 100)
    plan = get_join_plan(spark, pairs_per_piece=0)
    shuffles = re.findall(
        r"hashpartitioning\((\w+)#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert {key for key, _ in shuffles} == {"name_id", "block"}
    assert all(int(n_partitions) > 200 for _, n_partitions in shuffles)
