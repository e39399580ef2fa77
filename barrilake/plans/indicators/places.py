"""Income, unemployment and asking price indicators per neighborhood."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    date_sub,
    explode,
    first,
    lead,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from barrilake.functions.columns import all_not_null
from barrilake.functions.dates import month_number, month_start
from barrilake.operators.ordering import (
    compute_cumulative_distribution,
    compute_medians,
    with_rank_counts,
)
from barrilake.operators.reshape import union_all, union_with_source_label
from barrilake.plans.indicators.income import (
    LISTING_YEAR,
    get_latest_income,
    read_yearly_figures,
)
from barrilake.plans.indicators.unemployment import read_monthly_series
from barrilake.plans.market.adverts import is_for_sale, get_priced_listings
from barrilake.plans.places.directory import deduplicate_lookup, has_place
from barrilake.schemas import LOOKUP_TABLE_NAMES, PLACE_ID_COLUMNS
from barrilake.session import run_concurrently
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader, create_local_dataframe
from barrilake.sources.zones import Zone

COMPARED_INDICATORS = ["average_family_income", "unemployed_per_100", "population"]


def build_socioeconomic_indicators(
    yearly_income: DataFrame, monthly_unemployment: DataFrame, year: int = LISTING_YEAR
) -> DataFrame:
    """Full outer join each place's latest income with its mean unemployment in ``year``, and add the rate per 100 people."""
    unemployment_in_year = monthly_unemployment.filter(col("year") == year)
    mean_unemployment = unemployment_in_year.groupBy(*PLACE_ID_COLUMNS).agg(
        avg("registered").alias("mean_registered")
    )
    joined = get_latest_income(yearly_income).join(
        mean_unemployment, PLACE_ID_COLUMNS, "full"
    )
    return joined.withColumn(
        "unemployed_per_100", 100 * col("mean_registered") / col("population")
    )


def read_socioeconomic_indicators(tables: TableReader) -> DataFrame:
    return build_socioeconomic_indicators(
        read_yearly_figures(tables), read_monthly_series(tables)
    )


def aggregate_sale_prices(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the count and exact median price per square meter of sale listings for each place that has any."""
    resolved = get_priced_listings(listings, lookup, is_for_sale()).filter(has_place())
    prices = materialize(resolved.select(*PLACE_ID_COLUMNS, "price_m2"))
    return compute_medians(
        prices, PLACE_ID_COLUMNS, "price_m2", "median_price_m2"
    ).withColumnRenamed("n_values", "n_for_sale")


def get_known_places(lookups: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct place IDs that a name can resolve to through any of the lookup tables."""
    return union_all(
        deduplicate_lookup(lookup).select(*PLACE_ID_COLUMNS) for lookup in lookups
    ).distinct()


def read_indicators(tables: TableReader) -> DataFrame:
    """Return every place in either lookup table with its socioeconomic indicators and sale price aggregates."""
    return (
        get_known_places(tables.pick(LOOKUP_TABLE_NAMES).values())
        .join(read_socioeconomic_indicators(tables), PLACE_ID_COLUMNS, "left")
        .join(
            aggregate_sale_prices(tables["listings"], tables["lookup_listings"]),
            PLACE_ID_COLUMNS,
            "left",
        )
        .fillna({"n_for_sale": 0})
    )


def compute_price_correlations(indicators: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and the regression slope of median price on each of ``COMPARED_INDICATORS``."""
    with_target = indicators.withColumnRenamed("median_price_m2", "y")
    pairs = with_target.unpivot(
        [*PLACE_ID_COLUMNS, "y"], COMPARED_INDICATORS, "indicator", "x"
    ).filter(all_not_null("x", "y"))
    # Unpivot x and y into rows so that both can be ranked in a single pass.
    point_keys = ["indicator", *PLACE_ID_COLUMNS]
    ranked_values = with_rank_counts(
        pairs.unpivot(point_keys, ["x", "y"], "axis", "value"),
        ["indicator", "axis"],
        "value",
    )
    average_rank = (col("n_below") + (col("n_equal") + 1) / 2).alias("rank")
    points = (
        ranked_values.groupBy(*point_keys)
        .pivot("axis", ["x", "y"])
        .agg(first(struct("value", average_rank)))
    )

    has_variance = (F.min("x.value") < F.max("x.value")) & (
        F.min("y.value") < F.max("y.value")
    )

    def correlation(x: str, y: str) -> Column:
        return when(
            has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    slope = when(
        has_variance, try_divide(covar_pop("x.value", "y.value"), var_pop("x.value"))
    )
    all_indicators = create_local_dataframe(
        indicators.sparkSession, zip(COMPARED_INDICATORS), "indicator string"
    )
    by_indicator = union_all([points, all_indicators]).groupBy("indicator")
    return by_indicator.agg(
        count("x").alias("n_places"),
        correlation("x.value", "y.value").alias("pearson"),
        correlation("x.rank", "y.rank").alias("spearman"),
        slope.alias("slope"),
    )


def rank_by_affordability(prices: DataFrame, yearly_income: DataFrame) -> DataFrame:
    """Rank places that have both price and income data from most to least affordable."""
    price_to_income = (col("median_price_m2") / col("average_family_income")).alias(
        "ratio"
    )
    joined = prices.join(get_latest_income(yearly_income), PLACE_ID_COLUMNS)
    places = materialize(
        joined.select(*PLACE_ID_COLUMNS, "median_price_m2", price_to_income)
    )
    overall_median = (
        compute_medians(places, [], "median_price_m2").select("median").scalar()
    )
    ranked = compute_cumulative_distribution(
        places, [], ["ratio", *PLACE_ID_COLUMNS], price=F.max("median_price_m2")
    )
    return ranked.withColumn("typical", overall_median).select(
        *PLACE_ID_COLUMNS,
        (100 * col("price") / col("typical")).alias("price_index"),
        (100 * col("ratio") / col("typical")).alias("burden"),
        (col("n_below") + 1).alias("burden_rank"),
    )


def find_series_gaps(
    series: DataFrame, lookups: Iterable[DataFrame], period: Column
) -> DataFrame:
    """Find each known place's ranges of missing periods within the overall time span of ``series``.

    ``period`` is a row's sequential year or month number. Each gap runs from ``first`` to ``last``, inclusive.
    """
    observed = materialize(series.select(*PLACE_ID_COLUMNS, period.alias("period")))
    # Add a sentinel period just outside each end of the span so leading and trailing gaps need no special handling.
    bounds = observed.agg(array(F.min("period") - 1, F.max("period") + 1)).scalar()
    sentinels = (
        get_known_places(lookups)
        .withColumn("ends", bounds)
        .select(*PLACE_ID_COLUMNS, explode("ends").alias("period"))
    )
    next_period = lead("period").over(
        Window.partitionBy(*PLACE_ID_COLUMNS).orderBy("period")
    )
    candidate_gaps = observed.unionByName(sentinels).select(
        *PLACE_ID_COLUMNS, col("period") + 1, next_period - 1
    )
    return candidate_gaps.toDF(*PLACE_ID_COLUMNS, "first", "last").filter(
        col("first") <= col("last")
    )


def place_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per neighborhood that combines income, unemployment and asking prices."""
    return Zone.named(spark, "exploitation").publish(
        "place_indicators", read_indicators(TableReader(spark, data_dir))
    )


def price_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate asking prices with income, unemployment and population across neighborhoods."""
    return compute_price_correlations(read_indicators(TableReader(spark, data_dir)))


def affordability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods by price-to-income ratio."""
    tables = TableReader(spark, data_dir)
    return rank_by_affordability(
        aggregate_sale_prices(tables["listings"], tables["lookup_listings"]),
        read_yearly_figures(tables),
    )


def statistics_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each place's date ranges without valid income or unemployment data, to request from the statistics office."""
    tables = TableReader(spark, data_dir)
    # Dataset name -> (cleaned series reader, period number expression, months per period).
    feed_configs = {
        "income": (read_yearly_figures, col("year"), 12),
        "unemployment": (read_monthly_series, month_number("year", "month"), 1),
    }

    def find_dataset_gaps(dataset: str) -> DataFrame:
        read_series, period, months_per_period = feed_configs[dataset]
        return find_series_gaps(
            read_series(tables), tables.pick(LOOKUP_TABLE_NAMES).values(), period
        ).select(
            *PLACE_ID_COLUMNS,
            month_start(col("first") * months_per_period).alias("first_day"),
            date_sub(month_start((col("last") + 1) * months_per_period), 1).alias(
                "last_day"
            ),
            (col("last") - col("first") + 1).alias("n_periods"),
        )

    return union_with_source_label(
        run_concurrently(spark, find_dataset_gaps, feed_configs), "dataset"
    )
