"""Build the exploitation zone from the formatted zone: reconcile places, aggregate unemployment, enrich listings.

The listings portal and the statistics office spell place names differently, so each feed is joined to its own lookup
on name keys, and feeds are joined to each other on place ids. Lookups are not deduplicated: a duplicate key causes
join fan-out, and a place with two names gets two unemployment totals. ``enrichment_fanout_audit`` reports these cases.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from barrilake.operators.joins import join_dimension
from barrilake.operators.reshape import move_columns_to_front, union_with_source_label
from barrilake.plans.zones.feeds import (
    DEFAULT_SCOPE,
    UNEMPLOYMENT,
    Scope,
    aggregate_by_spelling,
)
from barrilake.plans.zones.formatting import backfill, format_landing
from barrilake.schemas import (
    DISPLAY_NAME_COLUMNS,
    LINEAGE_COLUMNS,
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
)
from barrilake.session import run_concurrently
from barrilake.sources.landing import LandingPaths
from barrilake.sources.replay import restore_landing
from barrilake.sources.tables import TableReader
from barrilake.sources.zones import Zone

LOOKUP_ENTRY_COLUMNS = [*NAME_KEY_COLUMNS, *DISPLAY_NAME_COLUMNS, *PLACE_ID_COLUMNS]
UNEMPLOYMENT_GROUP_KEYS = [*PLACE_ID_COLUMNS, *NAME_KEY_COLUMNS, *DISPLAY_NAME_COLUMNS]


def reconcile(formatted: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join display names and place ids from every lookup row with matching name keys. Unmatched rows get nulls."""
    return join_dimension(
        formatted.drop(*LINEAGE_COLUMNS),
        lookup.select(*LOOKUP_ENTRY_COLUMNS),
        NAME_KEY_COLUMNS,
    )


def sum_by_name_keys(unemployment: DataFrame) -> DataFrame:
    """Sum unemployment counts per name key pair, across all years, months, sexes and demand types."""
    by_name_keys = unemployment.groupBy(*NAME_KEY_COLUMNS)
    return by_name_keys.agg(
        F.sum("count").alias("annual_unemployment"), count("*").alias("n_rows")
    )


def reconcile_totals(totals_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Convert ``sum_by_name_keys`` output to totals per lookup entry. Duplicate entries multiply the totals.

    This is equivalent to reconciling every record and then aggregating, but joins only one row per name key pair.
    """
    entry_counts_df = lookup.groupBy(*LOOKUP_ENTRY_COLUMNS).agg(
        count("*").alias("n_copies")
    )
    n_copies = coalesce("n_copies", lit(1))
    scaled_totals = [
        (col(name) * n_copies).alias(name) for name in ("annual_unemployment", "n_rows")
    ]
    return totals_df.join(entry_counts_df, NAME_KEY_COLUMNS, "left").select(
        *UNEMPLOYMENT_GROUP_KEYS, *scaled_totals
    )


def unemployment_totals(unemployment: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute ``annual_unemployment`` per combination of place ids, name keys and display names."""
    return reconcile_totals(sum_by_name_keys(unemployment), lookup).drop("n_rows")


def read_unemployment_totals(tables: TableReader) -> DataFrame:
    """Compute ``unemployment_totals`` directly from the archive table."""
    spelling_totals_df = aggregate_by_spelling(
        UNEMPLOYMENT.formatted(tables["unemployment_records"]), count=F.sum("count")
    )
    return unemployment_totals(spelling_totals_df, tables["lookup_income"])


def enrich_listings(
    listings: DataFrame, lookup: DataFrame, *metric_dfs: DataFrame
) -> DataFrame:
    """Reconcile formatted listings and left-join each of ``metric_dfs`` to them on place ids.

    The ids come from the lookup, so the metrics are joined to the lookup first. The listings, by far the largest
    and widest side, are then joined only once regardless of the number of metrics.
    """
    places_df = lookup.select(*LOOKUP_ENTRY_COLUMNS)
    for metric_df in metric_dfs:
        places_df = places_df.join(metric_df, PLACE_ID_COLUMNS, "left")
    return move_columns_to_front(
        join_dimension(listings.drop(*LINEAGE_COLUMNS), places_df, NAME_KEY_COLUMNS),
        *PLACE_ID_COLUMNS
    )


def add_unemployment(
    listings: DataFrame,
    lookup_listings: DataFrame,
    unemployment: DataFrame,
    lookup_income: DataFrame,
) -> DataFrame:
    """Enrich each formatted listing with its place's ids, display names and unemployment total."""
    totals_df = unemployment_totals(unemployment, lookup_income)
    return enrich_listings(
        listings,
        lookup_listings,
        totals_df.select(*PLACE_ID_COLUMNS, "annual_unemployment"),
    )


# Maps each exploitation dataset to its builder function and the formatted datasets it takes as inputs.
DATASET_BUILDERS = {
    "income_extended": (reconcile, ("income", "lookup_income")),
    "listings_with_unemployment": (
        add_unemployment,
        ("listings", "lookup_listings", "unemployment", "lookup_income"),
    ),
}


def exploit(
    formatted: Zone,
    exploitation: Zone,
    datasets: Iterable[str] = tuple(DATASET_BUILDERS),
) -> None:
    """Run the second pipeline job: overwrite the exploitation zone, reading only from the formatted zone."""

    def publish_dataset(dataset: str) -> None:
        builder, input_names = DATASET_BUILDERS[dataset]
        exploitation.publish(
            dataset, builder(*(formatted[name] for name in input_names))
        )

    run_concurrently(
        exploitation.spark, publish_dataset, exploitation.pending(datasets)
    )


def refresh_zones(
    landing: LandingPaths,
    formatted: Zone,
    exploitation: Zone,
    scope: Scope = DEFAULT_SCOPE,
) -> None:
    """Run the formatting and exploitation jobs in order. If interrupted at any point, a restart redoes unfinished work."""
    format_landing(landing, formatted, scope=scope)
    exploit(formatted, exploitation)


def summarize_zone(exploitation: Zone) -> DataFrame:
    """Count rows and places and sum the main measure per exploitation dataset and district."""
    measure_columns = {
        "income_extended": "population",
        "listings_with_unemployment": "annual_unemployment",
    }
    dataset_dfs = {
        dataset: exploitation[dataset].select(
            *PLACE_ID_COLUMNS, col(measure).alias("measure")
        )
        for dataset, measure in measure_columns.items()
    }
    by_district = union_with_source_label(dataset_dfs, "dataset").groupBy(
        "dataset", "district_id"
    )
    return by_district.agg(
        count("*").alias("n_rows"),
        count_distinct("neighborhood_id").alias("n_places"),
        count("measure").alias("n_measured"),
        F.sum("measure").alias("measure_sum"),
    )


def _build_exploitation_from_archive(
    spark: SparkSession, data_dir: str, *datasets: str
) -> Zone:
    formatted = Zone.named(spark, "formatted")
    exploitation = Zone.named(spark, "exploitation")
    backfill(
        TableReader(spark, data_dir),
        formatted,
        {name for dataset in datasets for name in DATASET_BUILDERS[dataset][1]},
    )
    exploit(formatted, exploitation, datasets)
    return exploitation


def income_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the income data with place ids and display names."""
    return _build_exploitation_from_archive(spark, data_dir, "income_extended")[
        "income_extended"
    ]


def listings_with_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main dataset: the city's reconciled listings, each enriched with its place's unemployment total."""
    return _build_exploitation_from_archive(
        spark, data_dir, "listings_with_unemployment"
    )["listings_with_unemployment"]


def formatted_to_exploitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both exploitation datasets from the backfilled formatted zone, and summarize them by district."""
    return summarize_zone(
        _build_exploitation_from_archive(spark, data_dir, *DATASET_BUILDERS)
    )


def landing_to_exploitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process landed files through all three zones, and return the main columns of every published row."""
    exploitation = Zone.named(spark, "exploitation")
    refresh_zones(
        restore_landing(TableReader(spark, data_dir)),
        Zone.named(spark, "formatted"),
        exploitation,
    )
    output_columns = {
        "income_extended": ("year", "average_family_income", "population"),
        "listings_with_unemployment": ("property_code", "price", "annual_unemployment"),
    }
    dataset_dfs = {
        name: exploitation[name].select(*NAME_KEY_COLUMNS, *PLACE_ID_COLUMNS, *columns)
        for name, columns in output_columns.items()
    }
    return union_with_source_label(dataset_dfs, "dataset")
