"""Deduplicate listing snapshots, which repeat each listing, into distinct observations and current listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, trunc, try_divide

from barrilake.functions.columns import is_positive
from barrilake.operators.grouping import get_latest_records
from barrilake.plans.places.directory import resolve_places
from barrilake.schemas import (
    NAME_KEY_COLUMNS,
    PLACE_NAME_COLUMNS,
    ROW_ID_COLUMNS,
    SNAPSHOT_ORDER,
)


def has_property_code() -> Column:
    return isnotnull("property_code")


def has_price_and_size() -> Column:
    return is_positive("price") & is_positive("size")


def is_for_sale() -> Column:
    return col("operation") == "sale"


def price_m2() -> Column:
    return try_divide("price", "size")


def snapshot_month() -> Column:
    """Return the first day of the snapshot's month, aliased as ``month_start``."""
    return trunc("snapshot_date", "month").alias("month_start")


def deduplicate_observations(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the row ID and ``columns``, dropping duplicates from files that were ingested twice."""
    return listings.select(*ROW_ID_COLUMNS, *columns).distinct()


def get_latest_observations(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``last_seen`` and ``columns`` from each listing's latest observation, regardless of ingestion time."""
    observations = listings.filter(has_property_code()).select(
        "property_code", *SNAPSHOT_ORDER, *columns
    )
    return (
        get_latest_records(observations, ["property_code"], SNAPSHOT_ORDER)
        .drop(*ROW_ID_COLUMNS)
        .withColumnRenamed("snapshot_date", "last_seen")
    )


def get_current_listings(
    listings: DataFrame,
    lookup: DataFrame,
    columns: Sequence[str],
    condition: Column,
    place_metrics: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the latest observations that satisfy ``condition``, enriched with place IDs and ``place_metrics``.

    The rows match those in the persisted current listings table, but are computed in a single pass.
    """
    latest_observations = get_latest_observations(
        listings, [*PLACE_NAME_COLUMNS, *columns]
    ).filter(condition)
    return resolve_places(
        latest_observations, lookup, *place_metrics, source=listings
    ).drop(*PLACE_NAME_COLUMNS, *NAME_KEY_COLUMNS)


def get_priced_listings(
    listings: DataFrame,
    lookup: DataFrame,
    condition: Column,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return current listings that have a valid price and size and satisfy ``condition``, with ``price_m2`` added."""
    current_listings = get_current_listings(
        listings,
        lookup,
        ["operation", "price", "size", *columns],
        has_price_and_size() & condition,
    )
    return current_listings.withColumn("price_m2", price_m2())


def get_latest_per_month(
    listings: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest observation per key and calendar month, with ``month_start`` added."""
    observations = listings.select(*keys, snapshot_month(), *columns, *SNAPSHOT_ORDER)
    return get_latest_records(
        observations, [*keys, "month_start"], SNAPSHOT_ORDER
    ).drop(*SNAPSHOT_ORDER)
