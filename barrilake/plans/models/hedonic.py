"""Hedonic price model: a ridge regression of log asking price on property and neighborhood features."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, ln, month

from barrilake.operators.regression import (
    compute_gram_matrices,
    fit_ridge,
    solve_ridge,
    sum_squared_errors,
)
from barrilake.plans.models.features import MAIN_FEATURES, price_model_inputs
from barrilake.sources.tables import create_local_dataframe
from barrilake.sources.zones import Zone

PENALTY = 0.0001
CANDIDATE_PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)


def cross_validate(
    train_df: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    n_folds: int = 3,
) -> DataFrame:
    """Return the pooled out-of-fold RMSE of log price for each penalty, with folds assigned by calendar month.

    All models and their errors are derived from per-fold Gram matrices computed in a single pass. Returns an empty
    DataFrame if there are fewer than two folds.
    """
    fold_grams = compute_gram_matrices(
        train_df, MAIN_FEATURES, ln("price"), fold=month("last_seen") % n_folds
    )
    n_rows = round(sum(gram[0, 0] for gram in fold_grams.values()))

    def compute_fold_sse(holdout_fold: int, penalty: float) -> float:
        train_gram = sum(
            gram for fold, gram in fold_grams.items() if fold != holdout_fold
        )
        return sum_squared_errors(
            solve_ridge(train_gram, MAIN_FEATURES, penalty), fold_grams[holdout_fold]
        )

    scores = []
    if len(fold_grams) > 1:
        rmse = {
            penalty: math.sqrt(
                sum(compute_fold_sse(fold, penalty) for fold in fold_grams) / n_rows
            )
            for penalty in penalties
        }
        best_penalty = min(penalties, key=lambda penalty: (rmse[penalty], -penalty))
        scores = [
            (penalty, n_rows, rmse[penalty], penalty == best_penalty)
            for penalty in penalties
        ]
    return create_local_dataframe(
        train_df.sparkSession,
        scores,
        "penalty double, n_rows bigint, cv_rmse double, is_best boolean",
    )


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, and return the price multiplier for a one-unit increase in each feature."""
    train_df = price_model_inputs(spark, data_dir).filter(~col("is_test"))
    model = fit_ridge(train_df, MAIN_FEATURES, ln("price"), PENALTY)
    terms = model.save(Zone.named(spark, "models"), "hedonic_terms").filter(
        col("n_train") > 0
    )
    return terms.select("term", exp("coefficient").alias("price_factor"), "n_train")


def select_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ridge penalty by cross-validation across months."""
    return cross_validate(price_model_inputs(spark, data_dir).filter(~col("is_test")))
