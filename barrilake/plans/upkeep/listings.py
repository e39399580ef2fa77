"""Incremental, idempotent loading of listing batches, which may arrive out of order or more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from barrilake.operators.grouping import get_latest_with_aggregates
from barrilake.plans.market.adverts import has_property_code
from barrilake.plans.places.directory import resolve_places
from barrilake.plans.zones.feeds import DEFAULT_SCOPE, LISTINGS, Scope
from barrilake.schemas import (
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
    PLACE_NAME_COLUMNS,
    SNAPSHOT_ORDER,
)
from barrilake.sources.ledger import IngestionLedger
from barrilake.sources.replay import arrival_batches
from barrilake.sources.scratch import resolve_output_directory
from barrilake.sources.stores import MergedTable, SnapshotLog
from barrilake.sources.tables import TableReader

LISTING_STATE_COLUMNS = (
    "operation",
    "property_type",
    "status",
    "price",
    "size",
    "rooms",
    "bathrooms",
    "exterior",
    "has_lift",
    "latitude",
    "longitude",
)


def _get_latest_state(sightings: DataFrame) -> DataFrame:
    aggregations = {
        "first_seen": F.min("first_seen"),
        "n_observations": F.sum("n_observations"),
    }
    return get_latest_with_aggregates(
        sightings, ["property_code"], SNAPSHOT_ORDER, **aggregations
    )


class CurrentListingsTable:
    """A stored table holding the latest state of each listing.

    Place names are stored raw and resolved at read time, so lookup corrections do not require a rewrite.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = IngestionLedger(spark, f"{path}/ledger")
        self.table = MergedTable(
            spark, f"{path}/adverts", ["property_code"], _get_latest_state
        )

    def merge(self, listings: DataFrame) -> None:
        """Upsert listings by ``property_code``. A late or replayed batch never overwrites newer state."""
        valid_df = listings.filter(has_property_code()).select(
            "property_code",
            *PLACE_NAME_COLUMNS,
            *LISTING_STATE_COLUMNS,
            *SNAPSHOT_ORDER,
        )
        new_rows_df = self.ledger.admit(valid_df, load_no=self.table.version + 1)
        self.table.merge(
            new_rows_df.withColumns(
                {"first_seen": col("snapshot_date"), "n_observations": lit(1)}
            )
        )

    def read(self, lookup: DataFrame) -> DataFrame:
        """Return the latest state of each listing, with place ids resolved from ``lookup``."""
        resolved_df = resolve_places(
            self.table.read().withColumnRenamed("snapshot_date", "last_seen"), lookup
        )
        return resolved_df.select(
            "property_code",
            "first_seen",
            "last_seen",
            "n_observations",
            *PLACE_ID_COLUMNS,
            *LISTING_STATE_COLUMNS,
        )


def load_listings(
    dataset: SnapshotLog, batch_df: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Format a batch of raw listings and append the rows not yet loaded to their snapshot month partitions."""
    dataset.append(LISTINGS.formatted(batch_df, scope))


def summarize_month_partitions(dataset: SnapshotLog) -> DataFrame:
    """Return the counts of rows, files and distinct name key pairs, and the latest arrival, per month partition."""
    by_month = dataset.read().groupBy(col("snapshot_month").alias("month_start"))
    return by_month.agg(
        count("*").alias("n_rows"),
        count_distinct("source_file").alias("n_files"),
        count_distinct(*NAME_KEY_COLUMNS).alias("n_key_pairs"),
        F.max("landed_at").alias("last_landed_at"),
    )


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches in arrival order into a table of each listing's latest state, and return its contents."""
    tables = TableReader(spark, data_dir)
    current_table = CurrentListingsTable(
        spark, resolve_output_directory(spark, "current_listings")
    )
    for batch_df in arrival_batches(tables["listings"]):
        current_table.merge(batch_df)
    return current_table.read(tables["lookup_listings"])


def incremental_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings batch by batch into a month-partitioned formatted dataset and summarize its partitions."""
    dataset = SnapshotLog(spark, resolve_output_directory(spark, "monthly_listings"))
    for batch_df in arrival_batches(TableReader(spark, data_dir)["listings"]):
        load_listings(dataset, batch_df)
    return summarize_month_partitions(dataset)
