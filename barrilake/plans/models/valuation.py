"""Property valuation model: a ridge regression of log price plus a per-place premium estimated from its residuals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, ln, try_divide

from barrilake.functions.columns import clamp
from barrilake.operators.joins import join_dimension
from barrilake.operators.regression import LinearModel, fit_ridge
from barrilake.plans.models.features import (
    DETAIL_FEATURES,
    MAIN_FEATURES,
    MAX_PRICE_M2,
    MIN_PRICE_M2,
    read_model_inputs,
)
from barrilake.plans.models.hedonic import PENALTY
from barrilake.plans.places.directory import has_place
from barrilake.schemas import PLACE_ID_COLUMNS
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader
from barrilake.sources.zones import Zone

# Shrink each place's premium toward zero, as if it had this many additional listings with a zero residual.
PRIOR_LISTING_COUNT = 3
# Clamp log-price residuals to this magnitude to limit any single listing's influence on a premium.
MAX_RESIDUAL = 0.5

# Features whose price contribution is reported individually. All others are grouped as amenities.
_FEATURE_TO_COMPONENT = {
    "log_size": "size",
    "log_income": "income",
    "unemployed_per_100": "unemployment",
}


@dataclass(frozen=True)
class Valuation:
    """A fitted valuation model. ``premiums`` has one row per place and stays distributed; unseen places default to 0."""

    regression: LinearModel
    premiums: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Valuation":
        regression = fit_ridge(train_df, features, ln("price"), PENALTY)
        residual = clamp(
            ln("price") - regression.prediction(), -MAX_RESIDUAL, MAX_RESIDUAL
        )
        premium = F.sum(residual) / (count("*") + PRIOR_LISTING_COUNT)
        return cls(
            regression,
            train_df.filter(has_place())
            .groupBy(*PLACE_ID_COLUMNS)
            .agg(premium.alias("premium")),
        )

    def save(self, zone: Zone, name: str = "valuation") -> None:
        self.regression.save(zone, f"{name}_terms")
        zone.publish(f"{name}_premiums", self.premiums)

    @classmethod
    def load(cls, zone: Zone, name: str = "valuation") -> "Valuation":
        return cls(LinearModel.load(zone, f"{name}_terms"), zone[f"{name}_premiums"])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``premium`` and ``predicted_price`` (clamped to plausible prices per square meter; null if untrained)."""
        with_premiums = join_dimension(df, self.premiums, PLACE_ID_COLUMNS).fillna(
            {"premium": 0.0}
        )
        raw_price = exp(self.regression.prediction() + col("premium"))
        clamped_price = clamp(
            raw_price, MIN_PRICE_M2 * col("size"), MAX_PRICE_M2 * col("size")
        )
        return with_premiums.withColumn(
            "predicted_price", self.regression.if_trained(clamped_price)
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Decompose each prediction into the ``base_price`` of the average training listing plus additive contributions.

        The contributions are size, other property features, local income, local unemployment, the place premium, and
        clamping to the plausible price range. Each is an exact Shapley value in log space. Multiplying by the
        logarithmic mean of the base and predicted prices converts them to currency while preserving their proportions.
        """
        model = self.regression
        base_price = exp(model.mean_prediction())
        predicted_price = col("predicted_price")
        log_contributions = {
            "amenities": model.contribution(
                name for name in model.weights if name not in _FEATURE_TO_COMPONENT
            ),
            **{
                component: model.contribution([name])
                for name, component in _FEATURE_TO_COMPONENT.items()
            },
            "location": col("premium"),
            "limit": ln(predicted_price) - model.prediction() - col("premium"),
        }
        log_mean = coalesce(
            try_divide(predicted_price - base_price, ln(predicted_price / base_price)),
            base_price,
        )
        return self.predict(df).select(
            "property_code",
            *PLACE_ID_COLUMNS,
            "price",
            "predicted_price",
            base_price.alias("base_price"),
            *(
                (log_mean * value).alias(f"{component}_contribution")
                for component, value in log_contributions.items()
            ),
        )


def _train_and_hold_out(tables: TableReader) -> tuple[Valuation, DataFrame]:
    """Fit and save the model on the training split, and return the reloaded model and the test split."""
    dataset = materialize(read_model_inputs(tables, DETAIL_FEATURES))
    model_zone = Zone.named(tables.spark, "models")
    Valuation.fit(
        dataset.filter(~col("is_test")), [*MAIN_FEATURES, *DETAIL_FEATURES]
    ).save(model_zone)
    return Valuation.load(model_zone), dataset.filter(col("is_test"))


def predict_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the valuation model on earlier listings, then use it to predict the prices of later ones."""
    model, test_df = _train_and_hold_out(TableReader(spark, data_dir))
    return model.predict(test_df).select("property_code", "price", "predicted_price")


def explain_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each ``predict_sale_price`` prediction into property and neighborhood contributions."""
    model, test_df = _train_and_hold_out(TableReader(spark, data_dir))
    return model.explain(test_df)
