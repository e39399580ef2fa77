"""Asking price statistics: distributions, cube aggregates, rental yields and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    grouping_id,
    isnotnull,
    struct,
    try_divide,
)

from barrilake.operators.joins import join_dimension
from barrilake.operators.ordering import compute_medians, compute_quantiles
from barrilake.operators.reshape import move_columns_to_front
from barrilake.plans.market.adverts import (
    has_property_code,
    has_price_and_size,
    is_for_sale,
    get_latest_per_month,
    price_m2,
    get_priced_listings,
)
from barrilake.plans.places.directory import has_place, resolve_places
from barrilake.schemas import PLACE_ID_COLUMNS
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader

CUBE_DIMENSIONS = ["district_id", "property_type", "status", "has_lift"]

# Grouping keys for comparable prices. The operation is included so a place's rents and sale prices are never mixed.
MARKET_KEYS = [*PLACE_ID_COLUMNS, "operation"]

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 0.6745


def aggregate_monthly_prices(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of price per square meter by place, operation and month.

    Each listing is counted once per month.
    """
    valid_listings = listings.filter(
        has_property_code() & isnotnull("operation") & has_price_and_size()
    )
    resolved = resolve_places(
        valid_listings.withColumn("price_m2", price_m2()), lookup, source=listings
    ).filter(has_place())
    monthly_prices = materialize(
        get_latest_per_month(
            resolved, ["property_code"], [*MARKET_KEYS, "price_m2"]
        ).drop("property_code")
    )
    quartiles = {"p25_m2": 0.25, "median_m2": 0.5, "p75_m2": 0.75}
    return compute_quantiles(
        monthly_prices, [*MARKET_KEYS, "month_start"], "price_m2", quartiles
    ).withColumnsRenamed({"n_values": "n_properties", "mean": "mean_m2"})


def build_price_cube(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate sale listings by every subset of ``CUBE_DIMENSIONS``. ``totalled`` is a bitmask of the rolled-up dimensions.

    Listings are pre-aggregated at the finest grain, so the cube's 16x row expansion applies to aggregates rather than listings.
    """
    sale_listings = get_priced_listings(
        listings, lookup, is_for_sale(), CUBE_DIMENSIONS[1:]
    )
    pre_aggregated = sale_listings.groupBy(*CUBE_DIMENSIONS).agg(
        count("*").alias("n_adverts"),
        F.sum("price").alias("price"),
        F.sum("size").alias("size"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("n_adverts").alias("n_properties"),
        (F.sum("price") / F.sum("n_adverts")).alias("mean_price"),
        (F.sum("price") / F.sum("size")).alias("price_m2"),
    )
    return move_columns_to_front(cube, "totalled")


def compute_gross_yields(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Divide annualized median rent by median sale price, both per square meter, for places with rent and sale listings."""
    operations = ["sale", "rent"]
    resolved = get_priced_listings(
        listings, lookup, col("operation").isin(operations)
    ).filter(has_place())
    medians = compute_medians(
        materialize(resolved.select(*MARKET_KEYS, "price_m2")), MARKET_KEYS, "price_m2"
    )
    pivoted = (
        medians.groupBy(*PLACE_ID_COLUMNS)
        .pivot("operation", operations)
        .agg(first(struct("n_values", "median")))
    )
    return pivoted.dropna(subset=operations).select(
        *PLACE_ID_COLUMNS,
        *(
            col(operation)["n_values"].alias(f"n_{operation}")
            for operation in operations
        ),
        *(
            col(operation)["median"].alias(f"{operation}_m2")
            for operation in operations
        ),
        try_divide(12 * col("rent.median"), "sale.median").alias("gross_yield"),
    )


def detect_price_outliers(
    listings: DataFrame,
    lookup: DataFrame,
    threshold: float = 3.5,
    min_group_size: int = 5,
) -> DataFrame:
    """Return listings whose price per square meter has an absolute modified z-score above ``threshold``.

    Scores are computed per place and operation. Groups with fewer than ``min_group_size`` listings are skipped.
    """
    resolved = get_priced_listings(listings, lookup, isnotnull("operation")).filter(
        has_place()
    )
    prices = materialize(resolved.select("property_code", *MARKET_KEYS, "price_m2"))
    deviation = col("price_m2") - col("median_m2")

    medians = compute_medians(prices, MARKET_KEYS, "price_m2", "median_m2").filter(
        col("n_values") >= min_group_size
    )
    with_median = join_dimension(
        prices, materialize(medians.drop("n_values")), MARKET_KEYS, "inner"
    )
    mad_by_market = compute_medians(
        with_median.withColumn("distance", F.abs(deviation)),
        MARKET_KEYS,
        "distance",
        "mad_m2",
    )
    with_mad = join_dimension(
        with_median, mad_by_market.drop("n_values"), MARKET_KEYS, "inner"
    )
    scored = with_mad.withColumn(
        "score", try_divide(MAD_TO_SIGMA * deviation, "mad_m2")
    )
    return move_columns_to_front(
        scored.filter(F.abs("score") > threshold), "property_code"
    )


def monthly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of asking prices per square meter by neighborhood, operation and month."""
    tables = TableReader(spark, data_dir)
    return aggregate_monthly_prices(tables["listings"], tables["lookup_listings"])


def sale_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale listings by every combination of district, property type, condition and lift, for dashboards."""
    tables = TableReader(spark, data_dir)
    return build_price_cube(tables["listings"], tables["lookup_listings"])


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighborhood's gross rental yield, estimated from its rent and sale adverts."""
    tables = TableReader(spark, data_dir)
    return compute_gross_yields(tables["listings"], tables["lookup_listings"])


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced far from their neighborhood's median, which may be data entry errors or bargains."""
    tables = TableReader(spark, data_dir)
    return detect_price_outliers(tables["listings"], tables["lookup_listings"])
