"""Validated income data, deduplicated by place and year. ``average_family_income`` is an index (city = 100)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    max_by,
    regr_slope,
    when,
    zeroifnull,
)

from barrilake.functions.columns import is_positive
from barrilake.operators.grouping import get_latest_records
from barrilake.operators.ordering import (
    compute_cumulative_distribution,
    with_rank_counts,
)
from barrilake.plans.places.directory import has_place, resolve_places
from barrilake.plans.zones.feeds import INCOME, has_plausible_year
from barrilake.schemas import ARRIVAL_ORDER, PLACE_ID_COLUMNS
from barrilake.sources.tables import TableReader

INCOME_METRICS = ["average_family_income", "population"]
LISTING_YEAR = 2020


def filter_valid_income(raw_income_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return rows with a resolved place, a plausible year and positive metrics, keeping the arrival order columns."""
    is_valid = (
        has_plausible_year()
        & (col("population") > 0)
        & is_positive("average_family_income")
    )
    resolved_df = resolve_places(
        INCOME.typed(raw_income_df).filter(is_valid), lookup_df
    ).filter(has_place())
    return resolved_df.select(
        *PLACE_ID_COLUMNS, "year", *INCOME_METRICS, *ARRIVAL_ORDER
    )


def build_yearly_income(raw_income_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the latest valid income and population per place and year. Invalid revisions never replace valid records."""
    return get_latest_records(
        filter_valid_income(raw_income_df, lookup_df),
        [*PLACE_ID_COLUMNS, "year"],
        ARRIVAL_ORDER,
    ).drop(*ARRIVAL_ORDER)


def read_yearly_figures(tables: TableReader) -> DataFrame:
    return build_yearly_income(tables["income_rows"], tables["lookup_income"])


def get_latest_income(yearly_df: DataFrame) -> DataFrame:
    """Return each place's latest ``income_year`` and the metrics for that year."""
    latest_metrics = (max_by(metric, "year").alias(metric) for metric in INCOME_METRICS)
    return yearly_df.groupBy(*PLACE_ID_COLUMNS).agg(
        F.max("year").alias("income_year"), *latest_metrics
    )


def add_rank_and_yoy_ratio(yearly_df: DataFrame) -> DataFrame:
    """Add each place's citywide income rank for the year (highest first) and its year-over-year income ratio."""
    income = col("average_family_income")
    previous_year_window = (
        Window.partitionBy(*PLACE_ID_COLUMNS).orderBy("year").rangeBetween(-1, -1)
    )
    growth_df = yearly_df.withColumn(
        "growth_ratio", income / first(income).over(previous_year_window)
    )
    n_above = col("n_total") - col("n_below") - col("n_equal")
    return with_rank_counts(growth_df, ["year"], "average_family_income").select(
        *PLACE_ID_COLUMNS,
        "year",
        *INCOME_METRICS,
        (n_above + 1).alias("income_rank"),
        "growth_ratio"
    )


def compute_inequality(yearly_df: DataFrame) -> DataFrame:
    """Compute the population-weighted mean income and Gini coefficient per year, for each district and the city.

    In the sum of pairwise differences, each income is added once per person below it and subtracted once per person
    above it, so the coefficient can be computed from running totals without a self-join.
    """
    group_cols = ["district_id", "year"]
    exploded_df = yearly_df.withColumn(
        "district_id", explode(array("district_id", lit(None)))
    )
    distribution_df = compute_cumulative_distribution(
        exploded_df,
        group_cols,
        ["average_family_income"],
        weight="population",
        n_places=count("*"),
    )

    weighted_income = col("average_family_income") * col("n_equal")
    population = F.max("n_total")
    below_minus_above = 2 * col("n_below") + col("n_equal") - col("n_total")
    area_level = when(isnull("district_id"), "city").otherwise("district")
    return distribution_df.groupBy(area_level.alias("area_level"), *group_cols).agg(
        F.sum("n_places").alias("n_places"),
        population.alias("population"),
        (F.sum(weighted_income) / population).alias("mean_income"),
        (
            F.sum(weighted_income * below_minus_above)
            / (population * F.sum(weighted_income))
        ).alias("gini"),
    )


def compute_linear_projections(
    yearly_df: DataFrame, target_year: int = LISTING_YEAR
) -> DataFrame:
    """Project each place's income and population to ``target_year`` using least-squares linear trends."""

    def project_metric(metric: str) -> Column:
        return avg(metric) + zeroifnull(regr_slope(metric, "year")) * (
            target_year - avg("year")
        )

    return yearly_df.groupBy(*PLACE_ID_COLUMNS).agg(
        count("*").alias("n_years"),
        F.max("year").alias("last_year"),
        project_metric("average_family_income").alias("projected_income"),
        project_metric("population").alias("projected_population"),
    )


def income_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income per place and year, with its citywide rank and year-over-year ratio."""
    return add_rank_and_yoy_ratio(read_yearly_figures(TableReader(spark, data_dir)))


def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean income and inequality between neighborhoods, for each district and the city."""
    return compute_inequality(read_yearly_figures(TableReader(spark, data_dir)))


def project_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each place's income and population to the listing year."""
    return compute_linear_projections(read_yearly_figures(TableReader(spark, data_dir)))
