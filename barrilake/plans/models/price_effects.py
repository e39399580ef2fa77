"""Two-way effects model that separates each place's price level from the market trend.

The model is ``log price = mean + a[place] + b[month]`` with a unit ridge penalty on all effects. Given the month
effects, each place effect is a shrunken mean of its residuals. Substituting it into the normal equations leaves one
equation per month, whose coefficients Spark aggregates over places. That system is solved exactly, without iteration.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_position,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    ln,
    transform,
)

from barrilake.operators.reshape import union_with_source_label
from barrilake.plans.market.adverts import is_for_sale
from barrilake.plans.market.prices import monthly_price_stats
from barrilake.schemas import PLACE_ID_COLUMNS
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import create_local_dataframe


def _solve_month_effects(
    place_stats: DataFrame, n_cells: np.ndarray, residual_sums: np.ndarray
) -> np.ndarray:
    shrinkage = 1 / (col("n_cells") + 1)
    month_indices = lit(list(range(len(n_cells)))).cast("array<int>")
    weights = transform(
        month_indices,
        lambda month: array_contains("months", month).cast("double") * shrinkage,
    )
    place_months = place_stats.withColumn("weights", weights).withColumn(
        "month_no", explode("months")
    )
    adjustments = place_months.groupBy("month_no").agg(
        Summarizer.sum(array_to_vector("weights")),
        F.sum(col("residual_sum") * shrinkage),
    )
    lhs = np.diag(n_cells + 1.0)
    rhs = residual_sums.copy()
    for month_index, lhs_adjustment, rhs_adjustment in adjustments.collect():
        lhs[month_index] -= lhs_adjustment.toArray()
        rhs[month_index] -= rhs_adjustment
    return np.linalg.solve(lhs, rhs)


def fit_two_way_effects(prices: DataFrame) -> DataFrame:
    """Estimate a ``price_factor`` for each place and each month, given one ``median_m2`` per place-month pair."""
    log_prices = materialize(
        prices.select(
            *PLACE_ID_COLUMNS, "month_start", ln("median_m2").alias("log_price")
        )
    )
    agg_exprs = [count("*").alias("n_cells"), F.sum("log_price").alias("log_sum")]
    month_stats = sorted(log_prices.groupBy("month_start").agg(*agg_exprs).collect())
    n_cells, log_sums = (
        np.array([row[name] for row in month_stats], float)
        for name in ("n_cells", "log_sum")
    )
    global_mean = float(log_sums.sum() / max(n_cells.sum(), 1))

    month_starts = lit([row.month_start for row in month_stats]).cast("array<date>")
    month_index = array_position(month_starts, col("month_start")).cast("int") - 1
    place_stats = log_prices.groupBy(*PLACE_ID_COLUMNS).agg(
        *agg_exprs, collect_list(month_index).alias("months")
    )
    place_stats = place_stats.withColumn(
        "residual_sum", col("log_sum") - global_mean * col("n_cells")
    )
    month_effects = _solve_month_effects(
        place_stats, n_cells, log_sums - global_mean * n_cells
    )

    month_effects_col = lit(month_effects.tolist()).cast("array<double>")
    month_effect_sum = aggregate(
        "months", lit(0.0), lambda acc, month: acc + month_effects_col[month]
    )
    place_factor = exp((col("residual_sum") - month_effect_sum) / (col("n_cells") + 1))
    month_factors = create_local_dataframe(
        prices.sparkSession,
        [
            (row.month_start, factor, row.n_cells)
            for row, factor in zip(month_stats, np.exp(month_effects))
        ],
        "month_start date, price_factor double, n_cells bigint",
    )
    factors_by_kind = {
        "place": place_stats.withColumn("price_factor", place_factor),
        "month": month_factors,
    }
    return union_with_source_label(factors_by_kind, "effect_kind").select(
        "effect_kind", *PLACE_ID_COLUMNS, *month_factors.columns
    )


def place_month_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate neighborhood and month effects on sale prices, allowing for places with no listings in some months."""
    return fit_two_way_effects(
        monthly_price_stats(spark, data_dir).filter(is_for_sale())
    )
