"""Forecast registered unemployment.

Each place's time series is too short to estimate its own seasonality, and some months are missing. Month-over-month
changes are therefore pooled across all places, and only the recent level is estimated per place.
"""

from collections import defaultdict
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    lag,
    lit,
    ln,
    median,
    try_divide,
    when,
)

from barrilake.functions.dates import month_start
from barrilake.operators.grouping import top_n_per_key
from barrilake.plans.indicators.unemployment import (
    get_registered_by_period,
    unemployment_monthly,
)
from barrilake.schemas import PLACE_ID_COLUMNS
from barrilake.sources.scratch import materialize

FIRST_FORECAST_MONTH = date(2020, 10, 1)
# Number of recent months used to estimate the level. Taking their median is robust to one incomplete month.
LEVEL_MONTHS = 3


def _compute_monthly_log_changes(history: DataFrame) -> dict[int, float | None]:
    """Return the median month-over-month log change across places for each period in ``history``."""
    place_window = Window.partitionBy(*PLACE_ID_COLUMNS).orderBy("period")
    is_consecutive = lag("period").over(place_window) == col("period") - 1
    log_change = when(
        is_consecutive,
        ln(try_divide("registered", lag("registered").over(place_window))),
    )
    # median() keeps a count per distinct value. Rounding bounds that state regardless of the number of places.
    median_changes = (
        history.withColumn("change", F.round(log_change, 3))
        .groupBy("period")
        .agg(median("change"))
    )
    return dict(median_changes.collect())


def _common_trend(history: DataFrame, last_period: int) -> Column:
    """Return the pooled trend index for each row's ``period``, from the start of ``history`` to ``last_period``.

    Periods with no observed change, such as future ones, use the mean change of that calendar month in other years.
    """
    log_changes = _compute_monthly_log_changes(history)
    seasonal_changes = defaultdict(list)
    for period, change in log_changes.items():
        if change is not None:
            seasonal_changes[period % 12].append(change)
    first_period = min(log_changes, default=last_period)
    log_levels = [0.0]
    for period in range(first_period + 1, last_period + 1):
        change = log_changes.get(period)
        log_levels.append(
            log_levels[-1]
            + (
                fmean(seasonal_changes[period % 12] or [0.0])
                if change is None
                else change
            )
        )
    return exp(lit(log_levels)[col("period") - first_period])


def compute_forecasts(
    monthly: DataFrame, first_month: date = FIRST_FORECAST_MONTH, n_months: int = 3
) -> DataFrame:
    """Forecast ``n_months`` per place from ``first_month`` using only earlier months, and join the actual values."""
    start_period = first_month.year * 12 + first_month.month - 1
    periods = list(range(start_period, start_period + n_months))
    series = materialize(get_registered_by_period(monthly))
    history = series.filter(col("period") < start_period)
    actuals = series.filter(col("period").isin(periods))

    trend = _common_trend(history, periods[-1])
    recent = top_n_per_key(history, PLACE_ID_COLUMNS, [desc("period")], LEVEL_MONTHS)
    levels = recent.groupBy(*PLACE_ID_COLUMNS).agg(
        median(col("registered") / trend).alias("level")
    )
    forecasts = levels.withColumn("period", explode(lit(periods))).withColumn(
        "forecast", col("level") * trend
    )
    return forecasts.join(actuals, [*PLACE_ID_COLUMNS, "period"], "left").select(
        *PLACE_ID_COLUMNS,
        month_start("period").alias("month_start"),
        "registered",
        "forecast"
    )


def forecast_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each place's registered unemployment for Q4 2020, alongside the actual values."""
    return compute_forecasts(unemployment_monthly(spark, data_dir))
