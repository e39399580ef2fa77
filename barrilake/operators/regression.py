"""Linear models that are fitted on the cluster and scored with native column expressions.

Ridge regression takes a single pass over the data and collects only a small Gram matrix to the driver.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, expr, lit, when

from barrilake.functions.columns import sum_of
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import create_local_dataframe
from barrilake.sources.zones import Zone


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts ``intercept`` plus a weighted sum of feature columns.

    ``means`` holds the training mean of each feature. A model fitted on no rows predicts null.
    """

    intercept: float
    weights: dict[str, float]
    means: dict[str, float]
    n_train: int

    @classmethod
    def untrained(cls, features: Sequence[str]) -> "LinearModel":
        return cls(
            0.0, dict.fromkeys(features, 0.0), dict.fromkeys(features, 0.0), n_train=0
        )

    @classmethod
    def load(cls, zone: Zone, table_name: str) -> "LinearModel":
        rows_by_term = {row.term: row for row in zone[table_name].collect()}
        intercept_row = rows_by_term.pop("intercept")
        return cls(
            intercept=intercept_row.coefficient,
            weights={term: row.coefficient for term, row in rows_by_term.items()},
            means={term: row.training_mean for term, row in rows_by_term.items()},
            n_train=intercept_row.n_train,
        )

    def save(self, zone: Zone, table_name: str) -> DataFrame:
        """Publish the model as a table with one row per term, and return that table."""
        terms = [("intercept", self.intercept, 1.0, self.n_train)]
        terms += [
            (feature, weight, self.means[feature], self.n_train)
            for feature, weight in self.weights.items()
        ]
        schema = "term string, coefficient double, training_mean double, n_train bigint"
        return zone.publish(
            table_name, create_local_dataframe(zone.spark, terms, schema).coalesce(1)
        )

    def if_trained(self, value: Column | float) -> Column:
        return when(lit(self.n_train > 0), value)

    def prediction(self) -> Column:
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return self.if_trained(self.intercept + sum_of(terms))

    def probability(self) -> Column:
        """Return the predicted probability, for a model that predicts log odds."""
        return 1 / (1 + exp(-self.prediction()))

    def mean_prediction(self) -> Column:
        return self.if_trained(
            self.intercept
            + sum(
                weight * self.means[feature] for feature, weight in self.weights.items()
            )
        )

    def contribution(self, features: Iterable[str]) -> Column:
        """Return the combined Shapley value of ``features``: their effect on a prediction relative to the mean."""
        return sum_of(
            (col(feature) - self.means[feature]) * self.weights[feature]
            for feature in features
        )


def compute_gram_matrices(
    df: DataFrame, features: Sequence[str], label: Column, fold: Column
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of (1, features, label) for each value of the low-cardinality ``fold`` column.

    The matrices are additive: summing those of several folds gives the matrix of their union.
    """
    terms = ["_one", *features, "_label"]
    design_df = df.select(
        fold.alias("fold"), lit(1.0).alias("_one"), *features, label.alias("_label")
    )
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = [expr(f"sum({terms[i]} * {terms[j]})") for i, j in zip(*upper_indices)]
    gram_matrices = {}
    for fold_id, sums in (
        design_df.groupBy("fold").agg(array(*sum_exprs).alias("sums")).collect()
    ):
        matrix = gram_matrices[fold_id] = np.zeros((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = sums
    return gram_matrices


def solve_ridge(
    gram_matrix: np.ndarray, features: Sequence[str], penalty: float
) -> LinearModel:
    """Minimize the mean squared error plus an L2 ``penalty`` on the weights. The intercept is not regularized."""
    n_rows = gram_matrix[0, 0]
    means = gram_matrix[0, 1:] / n_rows
    covariance = gram_matrix[1:, 1:] / n_rows - np.outer(means, means)
    regularized_cov = covariance[:-1, :-1] + penalty * np.eye(len(features))
    scale = np.sqrt(np.abs(np.diag(regularized_cov)))
    weights = (
        np.linalg.solve(
            regularized_cov / np.outer(scale, scale), covariance[:-1, -1] / scale
        )
        / scale
    )
    return LinearModel(
        intercept=float(means[-1] - means[:-1] @ weights),
        weights=dict(zip(features, weights.tolist())),
        means=dict(zip(features, means.tolist())),
        n_train=round(n_rows),
    )


def sum_squared_errors(model: LinearModel, gram_matrix: np.ndarray) -> float:
    """Compute the model's sum of squared errors from ``gram_matrix``, without rescanning the data."""
    residual_coefs = np.array([model.intercept, *model.weights.values(), -1.0])
    return max(float(residual_coefs @ gram_matrix @ residual_coefs), 0.0)


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit a ridge regression of ``label`` on ``features``, which must be non-null doubles and are not scaled."""
    gram_matrices = compute_gram_matrices(df, features, label, fold=lit(0))
    return (
        solve_ridge(gram_matrices[0], features, penalty)
        if gram_matrices
        else LinearModel.untrained(features)
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: Column, penalty: float = 0.001
) -> LinearModel:
    """Fit a logistic regression that predicts the log odds of the boolean ``label``.

    If only one class is present, return an intercept-only model based on the Laplace-smoothed class frequency.
    """
    train_df = materialize(df.select(*features, label.cast("double").alias("label")))
    n_rows, n_positive, *means = train_df.agg(
        count("*"), F.sum("label"), *map(avg, features)
    ).first()
    if n_rows == 0:
        return LinearModel.untrained(features)
    intercept = math.log((n_positive + 1) / (n_rows - n_positive + 1))
    weights = [0.0] * len(features)
    if 0 < n_positive < n_rows:
        vectorized_df = train_df.select(
            array_to_vector(array(*features)).alias("features"), "label"
        )
        lr_model = LogisticRegression(regParam=penalty, tol=1e-5).fit(vectorized_df)
        intercept = lr_model.intercept
        weights = lr_model.coefficients.toArray().tolist()
    return LinearModel(
        intercept, dict(zip(features, weights)), dict(zip(features, means)), n_rows
    )
