"""Jobs that incrementally update datasets from the raw listings stream, regardless of arrival order.

Files can arrive months late and none may be dropped, so there is no watermark. Aggregates grow with the number of
places and deduplication state grows with the full dataset, so both are stored on disk instead of in executor memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from barrilake.functions.columns import all_not_null
from barrilake.plans.indicators.income import get_latest_income, read_yearly_figures
from barrilake.plans.indicators.unemployment import (
    get_latest_unemployment,
    read_monthly_series,
)
from barrilake.plans.market.adverts import has_price_and_size
from barrilake.plans.places.directory import build_gazetteer, look_up, resolve_places
from barrilake.plans.zones.feeds import DEFAULT_SCOPE, Scope, aggregate_by_spelling
from barrilake.schemas import (
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
    PLACE_NAME_COLUMNS,
    ROW_ID_COLUMNS,
    SNAPSHOT_ORDER,
)
from barrilake.sources.ledger import IngestionLedger
from barrilake.sources.scratch import (
    materialize,
    resolve_output_directory,
    scratch_scope,
)
from barrilake.sources.stores import MergedTable, SnapshotLog
from barrilake.sources.tables import TableReader, create_empty_dataframe
from barrilake.streaming.running import run_available_now, create_checkpointed_writer

WEEKLY_KEY_COLUMNS = ["week_start", "district_id", "operation"]


def read_newest_figures(tables: TableReader) -> DataFrame:
    """Build the listings gazetteer with each place's latest income and unemployment, materialized for all batches."""
    indicator_dfs = get_latest_income(
        read_yearly_figures(tables)
    ), get_latest_unemployment(read_monthly_series(tables))
    return materialize(build_gazetteer(tables["lookup_listings"], *indicator_dfs))


def enrich_arriving_listings(
    listings: DataFrame, output: str, places: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataStreamWriter:
    """Deduplicate the city's listings, join the ``places`` gazetteer and append them to ``<output>/listings``."""
    snapshot_log = SnapshotLog(listings.sparkSession, f"{output}/listings")
    snapshot_log.create(
        look_up(
            create_empty_dataframe(listings.sparkSession, listings.schema), places
        ).schema
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_log.append(batch_df, prepare=lambda df: look_up(df, places))

    return create_checkpointed_writer(
        listings.filter(col("municipality") == scope.municipality), output
    ).foreachBatch(process_batch)


def _to_weekly_partials(observations_df: DataFrame) -> DataFrame:
    """Convert each observation to a single-row partial aggregate that can be merged into the weekly table."""
    return observations_df.select(
        trunc("snapshot_date", "week").alias("week_start"),
        "district_id",
        "operation",
        lit(1).alias("n_observations"),
        *(col("price").alias(name) for name in ("min_price", "max_price", "price_sum")),
        col("size").alias("size_sum"),
    )


def _merge_weekly_partials(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*WEEKLY_KEY_COLUMNS).agg(
        F.sum("n_observations").alias("n_observations"),
        (F.sum("price_sum") / F.sum("size_sum")).alias("price_m2"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("size_sum").alias("size_sum"),
    )


def get_weekly_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(
        spark, f"{output}/weeks", WEEKLY_KEY_COLUMNS, _merge_weekly_partials
    )


def total_arriving_weeks(
    listings: DataFrame, output: str, lookup: DataFrame
) -> DataStreamWriter:
    """Maintain counts and price statistics per week, district and operation in ``<output>/weeks``."""
    spark = listings.sparkSession
    priced_df = listings.filter(has_price_and_size()).select(
        "operation", "price", "size", *PLACE_NAME_COLUMNS, *SNAPSHOT_ORDER
    )
    ledger = IngestionLedger(spark, f"{output}/ledger")
    weekly_table = get_weekly_table(spark, output)
    weekly_table.create(
        _merge_weekly_partials(
            _to_weekly_partials(priced_df.withColumn("district_id", lit("")))
        ).schema
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows_df = ledger.admit(batch_df, load_no=weekly_table.version + 1)
        weekly_table.merge(
            _to_weekly_partials(resolve_places(new_rows_df, lookup, source=batch_df))
        )

    return create_checkpointed_writer(priced_df, output).foreachBatch(process_batch)


def _merge_name_counts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*NAME_KEY_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.min("example_name").alias("example_name"),
    )


def _get_worklist_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(
        spark, f"{output}/worklist", NAME_KEY_COLUMNS, _merge_name_counts
    )


def _filter_unmatched_names(lookup: DataFrame, names_df: DataFrame) -> DataFrame:
    # Avoid an anti join: Spark would push it below the aggregation and compute the join keys for every listing.
    lookup_keys_df = lookup.select(
        *NAME_KEY_COLUMNS, lit(True).alias("is_known")
    ).distinct()
    return (
        names_df.join(lookup_keys_df, NAME_KEY_COLUMNS, "left")
        .filter(isnull("is_known"))
        .drop("is_known")
    )


def watch_unmatched_places(
    listings: DataFrame, output: str, lookup: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataStreamWriter:
    """Merge the city's incoming name keys that have no match in ``lookup`` into ``<output>/worklist``."""

    def aggregate_unmatched(df: DataFrame) -> DataFrame:
        arrival_aggs = {
            "first_landed_at": F.min("landed_at"),
            "last_landed_at": F.max("landed_at"),
        }
        spellings_df = aggregate_by_spelling(df, n_rows=count("*"), **arrival_aggs)
        return _filter_unmatched_names(
            lookup, spellings_df.withColumnRenamed("neighborhood", "example_name")
        )

    city_listings_df = listings.filter(
        (col("municipality") == scope.municipality) & all_not_null(*PLACE_NAME_COLUMNS)
    )
    names_df = city_listings_df.select(*PLACE_NAME_COLUMNS, "landed_at")
    worklist = _get_worklist_table(listings.sparkSession, output)
    worklist.create(_merge_name_counts(aggregate_unmatched(names_df)).schema)
    return create_checkpointed_writer(names_df, output).foreachBatch(
        lambda batch_df, batch_id: worklist.merge(
            aggregate_unmatched(batch_df), batch_id
        )
    )


def read_worklist(output: str, lookup: DataFrame) -> DataFrame:
    """Read the stored worklist, excluding names that have since been added to ``lookup``."""
    return _filter_unmatched_names(
        lookup, _get_worklist_table(lookup.sparkSession, output).read()
    )


def stream_enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming listings with place IDs and the latest income and unemployment, dropping replayed rows."""
    tables = TableReader(spark, data_dir)
    output = resolve_output_directory(spark, "live_enriched_listings")
    run_available_now(
        enrich_arriving_listings(
            tables.stream("listings"), output, read_newest_figures(tables)
        )
    )
    stored_df = SnapshotLog(spark, f"{output}/listings").read()
    return stored_df.select(
        *ROW_ID_COLUMNS,
        "property_code",
        "price",
        *PLACE_ID_COLUMNS,
        "average_family_income",
        "registered",
    )


def stream_weekly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly listing counts and price statistics per district, including late-arriving files."""
    tables = TableReader(spark, data_dir)
    output = resolve_output_directory(spark, "live_weekly_market")
    run_available_now(
        total_arriving_weeks(
            tables.stream("listings"), output, tables["lookup_listings"]
        )
    )
    return get_weekly_table(spark, output).read().drop("price_sum", "size_sum")


def stream_unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track place names in incoming listings that are missing from the lookup, as a worklist for its maintainers."""
    tables = TableReader(spark, data_dir)
    output = resolve_output_directory(spark, "live_unmatched_places")
    run_available_now(
        watch_unmatched_places(
            tables.stream("listings"), output, tables["lookup_listings"]
        )
    )
    return read_worklist(output, tables["lookup_listings"])
