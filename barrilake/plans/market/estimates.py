"""Low-cost approximate aggregations over all snapshots, using fixed-size sketches that merge across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from barrilake.functions.columns import all_not_null
from barrilake.functions.text import name_key
from barrilake.operators.profiling import distinct_sketch
from barrilake.plans.market.adverts import has_price_and_size, price_m2, snapshot_month
from barrilake.sources.tables import TableReader
from barrilake.sources.zones import Zone

PERCENTILES = [5, 25, 50, 75, 95]


def estimate_price_quantiles(listings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate ``PERCENTILES`` of the price per square meter by operation and district key, and by operation overall.

    Each estimate is an observed price, with a rank error of at most about ``1 / accuracy`` of the group's row count.
    """
    valid_listings = listings.filter(
        all_not_null("district", "operation") & has_price_and_size()
    )
    with_district_key = valid_listings.withColumn("district_n", name_key("district"))
    aggregated = with_district_key.groupingSets(
        [["operation", "district_n"], ["operation"]], "operation", "district_n"
    ).agg(
        count("*").alias("n_rows"),
        percentile_approx(
            price_m2(), [percentile / 100 for percentile in PERCENTILES], accuracy
        ).alias("prices"),
    )
    exploded_percentiles = explode(map_from_arrays(lit(PERCENTILES), "prices")).alias(
        "percent_point", "price_m2"
    )
    return aggregated.select("*", exploded_percentiles).select(
        "operation", "district_n", "percent_point", "n_rows", "price_m2"
    )


def advert_sketches(listings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of property codes per district key and month."""
    by_raw_name = listings.filter(all_not_null("property_code", "district")).groupBy(
        "district", snapshot_month()
    )
    partial_sketches = by_raw_name.agg(
        count("*").alias("n_rows"), distinct_sketch("property_code").alias("sketch")
    )
    by_key = partial_sketches.withColumn("district_n", name_key("district")).groupBy(
        "district_n", "month_start"
    )
    return by_key.agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listing counts over a district and month cube, using only the output of ``advert_sketches``."""
    return sketches.cube("district_n", "month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_properties"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the price per square meter for each district and overall."""
    return estimate_price_quantiles(TableReader(spark, data_dir)["listings"])


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish listing sketches per district and month, then estimate all distinct counts from the stored sketches."""
    sketches = advert_sketches(TableReader(spark, data_dir)["listings"])
    return estimate_distinct_listings(
        Zone.named(spark, "exploitation").publish("advert_sketches", sketches)
    )
