"""Evaluate methods for recovering missing places, using each advert's other snapshots as ground truth."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when

from barrilake.functions.columns import all_of
from barrilake.operators.grouping import get_latest_with_aggregates
from barrilake.operators.joins import join_dimension
from barrilake.operators.reshape import union_with_source_label
from barrilake.plans.market.adverts import has_property_code
from barrilake.plans.market.geography import find_nearest_resolved_listings
from barrilake.plans.places.aliases import suggest_matches
from barrilake.plans.places.directory import has_place, resolve_places
from barrilake.schemas import (
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
    PLACE_NAME_COLUMNS,
    SNAPSHOT_ORDER,
)
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader


def build_recovery_ground_truth(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return adverts whose latest snapshot is unresolved and whose resolved snapshots agree on one ``known`` place."""
    snapshots = resolve_places(
        listings.filter(has_property_code()).select(
            "property_code", *PLACE_NAME_COLUMNS, *SNAPSHOT_ORDER
        ),
        lookup,
    )
    place = when(has_place(), struct(*PLACE_ID_COLUMNS))
    adverts = get_latest_with_aggregates(
        snapshots,
        ["property_code"],
        SNAPSHOT_ORDER,
        known=F.min(place),
        other=F.max(place),
    )
    miss_kind = when(
        all_of(col(key) != "" for key in NAME_KEY_COLUMNS), "unknown_name"
    ).otherwise("missing_name")
    ground_truth = adverts.filter(~has_place() & (col("known") == col("other")))
    return ground_truth.select(
        "property_code", *NAME_KEY_COLUMNS, "known", miss_kind.alias("miss_kind")
    )


def evaluate_predictions(
    ground_truth: DataFrame, predictions_by_method: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the cases, predictions and correct predictions per method and ``miss_kind``, with precision and recall.

    Each method's DataFrame holds the predicted place ids. Its other columns are the join keys to ``ground_truth``.
    """
    joined_by_method = {
        method: join_dimension(
            ground_truth, predictions, predictions.drop(*PLACE_ID_COLUMNS).columns
        )
        for method, predictions in predictions_by_method.items()
    }
    n_cases = count("*")
    n_predicted = count_if(has_place())
    n_correct = count_if(struct(*PLACE_ID_COLUMNS) == col("known"))
    by_kind = union_with_source_label(joined_by_method, "method").groupBy(
        "method", "miss_kind"
    )
    return by_kind.agg(
        n_cases.alias("n_cases"),
        n_predicted.alias("n_guessed"),
        n_correct.alias("n_right"),
        try_divide(n_correct, n_predicted).alias("right_share"),
        (n_correct / n_cases).alias("recovered_share"),
    )


def score_place_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often fuzzy name matching and the nearest listing recover the true place of an unresolved advert."""
    tables = TableReader(spark, data_dir)
    listings = tables["listings"]
    lookup = tables["lookup_listings"]
    predictions_by_method = {
        "spelling": suggest_matches(listings, lookup).select(
            *NAME_KEY_COLUMNS, *PLACE_ID_COLUMNS
        ),
        "position": find_nearest_resolved_listings(listings, lookup).select(
            "property_code", *PLACE_ID_COLUMNS
        ),
    }
    return evaluate_predictions(
        materialize(build_recovery_ground_truth(listings, lookup)),
        predictions_by_method,
    )
