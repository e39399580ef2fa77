"""Normalize the place names and addresses in the feeds into the keys used for matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_distinct, explode, isnotnull

from barrilake.functions.text import name_key, strip_accents
from barrilake.operators.reshape import union_all
from barrilake.plans.zones.feeds import FEEDS
from barrilake.schemas import PLACE_NAME_COLUMNS
from barrilake.sources.tables import TableReader


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct district or neighborhood spelling with its unaccented form, name key and frequency."""
    tables = TableReader(spark, data_dir)
    raw_names = union_all(
        tables[feed.archive].select(
            explode(array(*map(feed.source_of, PLACE_NAME_COLUMNS))).alias("raw_name")
        )
        for feed in FEEDS.values()
    )
    name_counts = (
        raw_names.filter(isnotnull("raw_name"))
        .groupBy("raw_name")
        .agg(count("*").alias("n_uses"))
    )
    return name_counts.select(
        "raw_name",
        strip_accents("raw_name").alias("stripped"),
        name_key("raw_name").alias("name_key"),
        "n_uses",
    )


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct address, in any script, with its unaccented form, search key and distinct property count."""
    listings = TableReader(spark, data_dir)["listings"].filter(isnotnull("address"))
    addresses = listings.groupBy("address").agg(
        count_distinct("property_code").alias("n_properties")
    )
    return addresses.select(
        "address",
        strip_accents("address").alias("stripped"),
        name_key("address").alias("address_key"),
        "n_properties",
    )
