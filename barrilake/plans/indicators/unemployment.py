"""Cleaned unemployment time series, with refetched records deduplicated and demand types aggregated separately."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    max_by,
    struct,
    try_divide,
    when,
)

from barrilake.functions.columns import is_true
from barrilake.functions.dates import month_number, month_start
from barrilake.functions.text import equals_ignoring_ascii_case
from barrilake.operators.grouping import get_latest_records
from barrilake.operators.series import fill_gaps
from barrilake.plans.places.directory import has_place, resolve_places
from barrilake.plans.zones.feeds import UNEMPLOYMENT, has_plausible_year
from barrilake.schemas import ARRIVAL_ORDER, PLACE_ID_COLUMNS, RECORD_KEY_COLUMNS
from barrilake.sources.tables import TableReader

# The statistics office's labels for the registered unemployed, for women and for men.
REGISTERED = "Atur Registrat"
WOMEN = "Dones"
MEN = "Homes"


def build_monthly_unemployment(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sum registered unemployed (total and by sex) and other job seekers per place and month, using each record's latest version."""
    versions = UNEMPLOYMENT.typed(records, *RECORD_KEY_COLUMNS)
    latest_records = get_latest_records(versions, RECORD_KEY_COLUMNS, ARRIVAL_ORDER)
    valid_records = latest_records.filter(
        has_plausible_year() & col("month").between(1, 12) & (col("count") >= 0)
    )
    resolved = resolve_places(valid_records, lookup, source=versions).filter(
        has_place()
    )

    def sum_count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_registered = equals_ignoring_ascii_case("demand_type", REGISTERED)
    return resolved.groupBy(*PLACE_ID_COLUMNS, "year", "month").agg(
        sum_count_if(is_registered).alias("registered"),
        sum_count_if(is_registered & equals_ignoring_ascii_case("sex", WOMEN)).alias(
            "registered_women"
        ),
        sum_count_if(is_registered & equals_ignoring_ascii_case("sex", MEN)).alias(
            "registered_men"
        ),
        sum_count_if(~is_true(is_registered)).alias("other_demand"),
        count("*").alias("n_records"),
    )


def read_monthly_series(tables: TableReader) -> DataFrame:
    return build_monthly_unemployment(
        tables["unemployment_records"], tables["lookup_income"]
    )


def get_registered_by_period(monthly: DataFrame) -> DataFrame:
    """Return ``registered`` per place and ``period``, a sequential month number."""
    return monthly.select(
        *PLACE_ID_COLUMNS, month_number("year", "month").alias("period"), "registered"
    )


def get_latest_unemployment(monthly: DataFrame) -> DataFrame:
    """Return ``registered`` for each place's latest month."""
    return (
        get_registered_by_period(monthly)
        .groupBy(*PLACE_ID_COLUMNS)
        .agg(max_by("registered", "period").alias("registered"))
    )


def compute_yearly_rollup(monthly: DataFrame) -> DataFrame:
    """Compute each year's mean and peak monthly total and women's share at neighborhood, district and city level."""
    grouping_sets = [
        ["year", "month", *id_columns]
        for id_columns in (PLACE_ID_COLUMNS, ["district_id"], [])
    ]
    totals = monthly.groupingSets(
        grouping_sets, "year", "month", *PLACE_ID_COLUMNS
    ).agg(F.sum("registered").alias("total"), F.sum("registered_women").alias("women"))
    area_level = (
        when(has_place(), "neighborhood")
        .when(isnotnull("district_id"), "district")
        .otherwise("city")
    )
    return totals.groupBy(
        area_level.alias("area_level"), *PLACE_ID_COLUMNS, "year"
    ).agg(
        count("*").cast("int").alias("n_months"),
        avg("total").alias("mean_registered"),
        F.max("total").alias("peak_registered"),
        max_by("month", struct("total", -col("month"))).alias("peak_month"),
        try_divide(F.sum("women"), F.sum("total")).alias("women_share"),
    )


def compute_trends(monthly: DataFrame) -> DataFrame:
    """Compute month-over-month change, year-over-year ratio and a 3-month moving average per place.

    Missing months between a place's first and last month are included as rows.
    """
    place_window = Window.partitionBy(*PLACE_ID_COLUMNS).orderBy("period")
    return fill_gaps(
        get_registered_by_period(monthly), PLACE_ID_COLUMNS, "period"
    ).select(
        *PLACE_ID_COLUMNS,
        month_start("period").alias("month_start"),
        "registered",
        (col("registered") - lag("registered").over(place_window)).alias(
            "month_change"
        ),
        try_divide("registered", lag("registered", 12).over(place_window)).alias(
            "year_ratio"
        ),
        avg("registered").over(place_window.rowsBetween(-2, 0)).alias("mean_3_months"),
    )


def unemployment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned monthly unemployment series for every place."""
    return read_monthly_series(TableReader(spark, data_dir))


def unemployment_yearly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual unemployment as the average of monthly totals for each neighborhood, each district and the city."""
    return compute_yearly_rollup(unemployment_monthly(spark, data_dir))


def unemployment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly unemployment per place, including missing months, period-over-period changes and a moving average."""
    return compute_trends(unemployment_monthly(spark, data_dir))
