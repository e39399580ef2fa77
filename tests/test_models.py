"""Test that the models have no target leakage and that the place matcher resolves held-out names."""

import pytest
from pyspark.sql.functions import col, concat, lit, pmod, when, xxhash64

from barrilake.plans.indicators.places import read_socioeconomic_indicators
from barrilake.plans.indicators.unemployment import read_monthly_series
from barrilake.plans.models import place_matcher
from barrilake.plans.models.features import (
    FIRST_TEST_DAY,
    MAIN_FEATURES,
    build_model_inputs,
)
from barrilake.plans.models.forecast import compute_forecasts
from barrilake.plans.models.place_matcher import match_places
from barrilake.plans.models.price_cuts import (
    build_price_cut_dataset,
    score_price_cuts,
    train_price_cut_model,
)
from barrilake.plans.models.valuation import Valuation
from barrilake.plans.places.directory import deduplicate_lookup
from barrilake.schemas import NAME_KEY_COLUMNS
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader, create_local_dataframe
from barrilake.sources.zones import Zone
from tests.support import get_query_plan, rows


def test_future_prices_do_not_leak_into_valuation(awkward):
    indicators_df = materialize(read_socioeconomic_indicators(awkward))

    def fit_and_predict(test_price_m2: float) -> dict[str, float]:
        price = when(
            col("snapshot_date") >= FIRST_TEST_DAY, test_price_m2 * col("size")
        )
        listings_df = awkward["listings"].withColumn(
            "price", price.otherwise(col("price"))
        )
        features_df = materialize(
            build_model_inputs(listings_df, awkward["lookup_listings"], indicators_df)
        )
        model = Valuation.fit(features_df.where(~col("is_test")), MAIN_FEATURES)
        return dict(
            rows(
                model.predict(features_df.where(col("is_test"))).select(
                    "property_code", "predicted_price"
                )
            )
        )

    baseline_predictions = fit_and_predict(1000.0)
    assert baseline_predictions and fit_and_predict(9000.0) == pytest.approx(
        baseline_predictions
    )


def test_price_cut_probability_is_null_without_training_data(spark, awkward, tmp_path):
    examples_df = build_price_cut_dataset(
        awkward["listings"], awkward["lookup_listings"]
    )
    model_zone = Zone(spark, str(tmp_path))
    train_price_cut_model(examples_df.limit(0), model_zone)
    assert rows(
        score_price_cuts(examples_df, model_zone).select("cut_probability").distinct()
    ) == [(None,)]


def test_future_months_do_not_leak_into_forecast(awkward):
    monthly_df = materialize(read_monthly_series(awkward))
    history_df = monthly_df.where((col("year") < 2020) | (col("month") < 10))
    assert rows(compute_forecasts(history_df).drop("registered")) == rows(
        compute_forecasts(monthly_df).drop("registered")
    )


def test_place_matcher_resolves_unseen_names(spark, sample_dir, tmp_path):
    tables = TableReader(spark, sample_dir)
    # Add a suffix to the neighborhood name of 20% of the listings, so that edit distance alone cannot match it.
    suffix = when(pmod(xxhash64("property_code"), 5) == 0, " zona alta").otherwise("")
    listings_df = tables["listings"].withColumn(
        "neighborhood", concat("neighborhood", suffix)
    )
    matches_df = match_places(
        listings_df,
        tables["lookup_listings"],
        tables["lookup_income"],
        Zone(spark, str(tmp_path)),
    )

    ground_truth_df = deduplicate_lookup(tables["lookup_listings"]).select(
        "district_n", concat("neighborhood_n", lit(" zona alta")), "neighborhood_id"
    )
    held_out = matches_df.join(
        ground_truth_df.toDF(*NAME_KEY_COLUMNS, "true_id"), NAME_KEY_COLUMNS
    ).toPandas()
    is_correct = held_out.neighborhood_id == held_out.true_id
    assert len(held_out) >= 50 and is_correct.mean() >= 0.9
    assert is_correct[~held_out.needs_review].mean() >= 0.98


def test_candidates_are_aggregated_after_repartitioning_by_observation_count(spark):
    string_columns = [
        *NAME_KEY_COLUMNS,
        "property_code",
        "known_place",
        "place",
        "kind",
    ]
    schema = ", ".join(f"{name} string" for name in string_columns) + ", share double"
    signals = [
        ("here", "position", 0.5),
        ("here", "address", 0.25),
        ("here", None, None),
        ("there", None, None),
    ]
    signals_df = create_local_dataframe(
        spark, [("d", "n", "1", None, *signal) for signal in signals], schema
    )
    candidates_df = place_matcher._aggregate_candidates(
        signals_df, 300 * place_matcher.OBSERVATIONS_PER_TASK
    )
    plan = get_query_plan(candidates_df)
    assert plan.count(") Exchange") == 1 and plan.index(
        ", 300), REPARTITION_BY_NUM"
    ) < plan.index("partial_max")
    shares_df = candidates_df.select("place", "position_share", "address_share")
    assert rows(shares_df) == [("here", 0.5, 0.25), ("there", None, None)]
