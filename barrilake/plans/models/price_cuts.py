"""Predict from a listing's first observation whether its final asking price will be lower."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, struct

from barrilake.functions.columns import clamp
from barrilake.operators.regression import LinearModel, fit_logistic
from barrilake.plans.market.adverts import has_property_code
from barrilake.plans.models.features import (
    DETAIL_FEATURES,
    HOME_FEATURES,
    feature,
    is_plausible_sale,
    get_source_columns,
)
from barrilake.plans.models.valuation import MAX_RESIDUAL, Valuation
from barrilake.plans.places.directory import resolve_places
from barrilake.schemas import PLACE_ID_COLUMNS, PLACE_NAME_COLUMNS, SNAPSHOT_ORDER
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader
from barrilake.sources.zones import Zone

FIRST_TEST_DAY = date(2020, 9, 1)
PRICE_FEATURES = [*HOME_FEATURES, *DETAIL_FEATURES]
PRICE_CUT_FEATURES = [
    "overpricing",
    "log_size",
    "needs_work",
    "is_new",
    "has_lift",
    "exterior",
]


def build_price_cut_dataset(
    listings: DataFrame, lookup: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return the initial place, price, features and ``was_cut`` label of each sale listing seen on multiple days."""
    observations = listings.filter(has_property_code() & is_plausible_sale())
    first_and_last = observations.groupBy("property_code").agg(
        F.min(
            struct(
                *SNAPSHOT_ORDER,
                "price",
                *PLACE_NAME_COLUMNS,
                *get_source_columns(PRICE_FEATURES),
            )
        ).alias("opening"),
        F.max(struct(*SNAPSHOT_ORDER, "price")).alias("closing"),
    )
    multi_day_listings = first_and_last.select("*", "opening.*").filter(
        col("closing.snapshot_date") > col("snapshot_date")
    )
    return resolve_places(multi_day_listings, lookup, source=listings).select(
        "property_code",
        *PLACE_ID_COLUMNS,
        "price",
        "size",
        *map(feature, PRICE_FEATURES),
        (col("closing.price") < col("price")).alias("was_cut"),
        (col("snapshot_date") >= first_test_day).alias("is_test"),
    )


def _with_overpricing(df: DataFrame, model_zone: Zone) -> DataFrame:
    """Add ``overpricing``, the main predictor: the clamped log ratio of initial asking price to predicted price."""
    predictions = Valuation.load(model_zone, "opening_price").predict(df)
    log_residual = ln(col("price") / col("predicted_price"))
    return predictions.withColumn(
        "overpricing", clamp(log_residual, -MAX_RESIDUAL, MAX_RESIDUAL)
    )


def train_price_cut_model(train_df: DataFrame, model_zone: Zone) -> None:
    """Fit and save a valuation model of initial asking prices and a logistic regression that uses its residuals."""
    Valuation.fit(train_df, PRICE_FEATURES).save(model_zone, "opening_price")
    fit_logistic(
        _with_overpricing(train_df, model_zone), PRICE_CUT_FEATURES, col("was_cut")
    ).save(model_zone, "price_cut_terms")


def score_price_cuts(df: DataFrame, model_zone: Zone) -> DataFrame:
    """Add ``cut_probability`` using the saved model. It is null if the model had no training data."""
    classifier = LinearModel.load(model_zone, "price_cut_terms")
    return _with_overpricing(df, model_zone).withColumn(
        "cut_probability", classifier.probability()
    )


def predict_price_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on listings first seen before September 2020, and predict the price cut probability of later ones."""
    tables = TableReader(spark, data_dir)
    model_zone = Zone.named(spark, "models")
    dataset = materialize(
        build_price_cut_dataset(tables["listings"], tables["lookup_listings"])
    )
    train_price_cut_model(dataset.filter(~col("is_test")), model_zone)
    return score_price_cuts(dataset.filter(col("is_test")), model_zone).select(
        "property_code", "was_cut", "cut_probability"
    )
