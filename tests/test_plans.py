"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from barrilake.catalog import discover_queries
from barrilake.plans.places import aliases
from barrilake.plans.places.aliases import suggest_matches
from barrilake.plans.zones.exploitation import add_unemployment
from barrilake.plans.zones.feeds import LISTINGS, UNEMPLOYMENT
from barrilake.sources.landing import parse_listings
from barrilake.sources.scratch import materialize
from tests.support import get_query_plan


def test_formatting_pushes_down_filters_and_avoids_shuffles_and_python_udfs(awkward):
    plan = get_query_plan(LISTINGS.formatted(awkward["listings"]))
    assert (
        "EqualTo(municipality,Barcelona)" in plan
        and "StringStartsWith(source_file,2020)" in plan
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_do_not_duplicate_json_parsing(awkward):
    """Expect three ``from_json`` calls: one to validate the file, one to split it and one to parse each listing."""
    assert (
        get_query_plan(
            LISTINGS.formatted(parse_listings(awkward["listing_files"]))
        ).count("from_json(")
        == 3
    )


def test_enrichment_join_does_not_shuffle_listings(awkward):
    listings_df = LISTINGS.formatted(awkward["listings"])
    unemployment_df = UNEMPLOYMENT.formatted(awkward["unemployment_records"])
    plan = get_query_plan(
        add_unemployment(
            listings_df,
            awkward["lookup_listings"],
            unemployment_df,
            awkward["lookup_income"],
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert not any("property_code" in columns for columns in shuffle_inputs)


def test_suggest_matches_does_not_broadcast_blocking_keys(awkward):
    plan = get_query_plan(
        suggest_matches(awkward["listings"], awkward["lookup_listings"])
    )
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput.*", plan)
    assert "block#" in plan and not any(
        "block#" in columns for columns in broadcast_inputs
    )


@pytest.mark.parametrize("matching", [aliases.suggest_matches, aliases.draft_entries])
def test_place_matching_does_not_broadcast_names(awkward, monkeypatch, matching):
    plans = []
    monkeypatch.setattr(
        aliases,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    plans.append(
        get_query_plan(matching(awkward["listings"], awkward["lookup_listings"]))
    )
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput.*", "\n".join(plans))
    assert len(plans) == 2 and not any(
        "neighborhood_n#" in columns for columns in broadcast_inputs
    )


@pytest.mark.parametrize(
    "name",
    ["unmatched_places", "time_on_market", "sale_price_cube", "listing_value_checks"],
)
def test_reports_prune_columns_and_avoid_cross_joins(spark, awkward_dir, name):
    plan = get_query_plan(discover_queries()[name](spark, awkward_dir))
    assert not re.search("thumbnail|Python|CartesianProduct|NestedLoopJoin", plan)
