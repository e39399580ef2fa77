"""Jobs that build the formatted zone from landed files or archive tables.

Each dataset is written in a single pass. Feed rows keep their input file name in ``source_file``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from barrilake.operators.joins import join_dimension
from barrilake.operators.matching import inner_join_size
from barrilake.operators.reshape import flatten, union_with_source_label
from barrilake.plans.zones.feeds import DEFAULT_SCOPE, FEEDS, LISTINGS, Scope
from barrilake.plans.zones.new_fields import (
    unpivot_new_fields,
    parse_listings_with_unknown_fields,
    with_new_fields,
)
from barrilake.schemas import LOOKUP_TABLE_NAMES, NAME_KEY_COLUMNS
from barrilake.session import run_concurrently
from barrilake.sources.landing import (
    LandingPaths,
    parse_listings,
    read_files,
    read_lookup,
)
from barrilake.sources.replay import restore_landing
from barrilake.sources.tables import TableReader, create_local_dataframe
from barrilake.sources.zones import Zone

FORMATTED_DATASETS = (*FEEDS, *LOOKUP_TABLE_NAMES)


def _format_dataset(dataset: str, raw_df: DataFrame, scope: Scope) -> DataFrame:
    """Transform a dataset's raw rows for the formatted zone. Lookup tables are returned unchanged."""
    if dataset not in FEEDS:
        return raw_df
    return (
        FEEDS[dataset]
        .formatted(raw_df, scope)
        .drop("item_no", "snapshot_date", "landed_at")
    )


def format_landing(
    landing_paths: LandingPaths,
    formatted_zone: Zone,
    datasets: Iterable[str] = FORMATTED_DATASETS,
    scope: Scope = DEFAULT_SCOPE,
    keep_new_fields: bool = False,
) -> None:
    """Overwrite the formatted zone with the landing zone's feeds and lookup tables (the first pipeline stage).

    Row counts are observed during the write, so the audit does not re-parse any files. With ``keep_new_fields``,
    listings also retain ``item_no`` and store all undeclared fields in ``new_fields``.
    """

    def publish_dataset(dataset: str) -> None:
        spark = formatted_zone.spark
        path = landing_paths.path(dataset)
        read_obs = Observation()
        write_obs = Observation()
        read_count = count("*").alias("rows_read")
        if keep_new_fields and dataset == LISTINGS.name:
            raw_df = parse_listings_with_unknown_fields(
                read_files(spark, path, scope.file_prefix)
            )
            formatted_df = with_new_fields(
                LISTINGS.formatted(
                    raw_df.observe(read_obs, read_count), scope, "unlisted"
                ).drop("landed_at")
            )
        else:
            raw_df = (
                FEEDS[dataset].read_landed(spark, path, scope)
                if dataset in FEEDS
                else read_lookup(spark, path)
            )
            formatted_df = _format_dataset(
                dataset, raw_df.observe(read_obs, read_count), scope
            )
        formatted_zone.publish(
            dataset,
            formatted_df.observe(write_obs, count("*").alias("rows_written")),
            counters=[read_obs, write_obs],
        )

    run_concurrently(
        formatted_zone.spark, publish_dataset, formatted_zone.pending(datasets)
    )


def backfill(
    tables: TableReader,
    formatted_zone: Zone,
    datasets: Iterable[str] = FORMATTED_DATASETS,
    scope: Scope = DEFAULT_SCOPE,
) -> None:
    """Overwrite the formatted zone from archived raw rows, applying the same transformations as for landed files."""

    def publish_dataset(dataset: str) -> None:
        raw_df = (
            tables.for_rewrite(FEEDS[dataset].archive)
            if dataset in FEEDS
            else tables[dataset]
        )
        formatted_zone.publish(dataset, _format_dataset(dataset, raw_df, scope))

    run_concurrently(
        formatted_zone.spark, publish_dataset, formatted_zone.pending(datasets)
    )


def audit_zone(formatted_zone: Zone) -> DataFrame:
    """Return the rows read, rows written and size of the inner join with the lookup table for each dataset."""

    def audit_dataset(dataset: str) -> DataFrame:
        write_metrics = formatted_zone.receipt(dataset)
        if dataset in FEEDS:
            match_count_df = inner_join_size(
                formatted_zone[dataset],
                formatted_zone[FEEDS[dataset].lookup],
                NAME_KEY_COLUMNS,
            )
        else:
            match_count_df = create_local_dataframe(
                formatted_zone.spark, [(None,)], "rows_matched bigint"
            )
        count_cols = [
            lit(write_metrics[metric]).cast("bigint").alias(metric)
            for metric in ("rows_read", "rows_written")
        ]
        return match_count_df.select(*count_cols, "rows_matched")

    return union_with_source_label(
        {dataset: audit_dataset(dataset) for dataset in FORMATTED_DATASETS}, "dataset"
    )


def audit_files(
    raw_df: DataFrame, written_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Count rows read, rows written and written rows with a lookup match for each source file of a feed."""
    lookup_keys_df = lookup_df.select(
        *NAME_KEY_COLUMNS, lit(True).alias("is_known")
    ).distinct()
    flagged_df = join_dimension(
        written_df.select("source_file", *NAME_KEY_COLUMNS),
        lookup_keys_df,
        NAME_KEY_COLUMNS,
    ).drop(*NAME_KEY_COLUMNS)
    stages_df = union_with_source_label(
        {"read": raw_df.select("source_file"), "written": flagged_df}, "stage"
    )
    return stages_df.groupBy("source_file").agg(
        count_if(col("stage") == "read").alias("rows_read"),
        count_if(col("stage") == "written").alias("rows_written"),
        count("is_known").alias("rows_matched"),
    )


def audit_backfill(tables: TableReader, formatted_zone: Zone) -> DataFrame:
    """Run ``audit_files`` for every feed of a backfilled zone and union the results."""
    audits = {
        name: audit_files(
            tables[feed.archive], formatted_zone[name], formatted_zone[feed.lookup]
        )
        for name, feed in FEEDS.items()
    }
    return union_with_source_label(audits, "dataset")


def union_deliveries(archived_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Union archived listings with those parsed from landed files, keeping all columns and adding ``origin``."""
    return union_with_source_label(
        {"archive": archived_df, "landed": parse_listings(files_df)}, "origin"
    )


def format_stored_files(
    spark: SparkSession, data_dir: str, *datasets: str, keep_new_fields: bool = False
) -> Zone:
    """Restore the files stored in the source tables to a landing zone, then build the formatted zone from them."""
    formatted_zone = Zone.named(spark, "formatted")
    landing_paths = restore_landing(TableReader(spark, data_dir), datasets)
    format_landing(
        landing_paths, formatted_zone, datasets, keep_new_fields=keep_new_fields
    )
    return formatted_zone


def landing_to_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five formatted datasets from landed files, and count rows read, written and matched."""
    return audit_zone(format_stored_files(spark, data_dir, *FORMATTED_DATASETS))


def format_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city's listings from snapshot files with schema drift, casting types and adding name keys."""
    return format_stored_files(spark, data_dir, "listings")["listings"].drop(
        "source_file"
    )


def carry_new_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city's listings with all source fields, and return the values of the undeclared fields."""
    return unpivot_new_fields(
        format_stored_files(spark, data_dir, "listings", keep_new_fields=True)[
            "listings"
        ]
    )


def format_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly income CSV files, renaming columns, casting types and adding name keys."""
    return format_stored_files(spark, data_dir, "income")["income"].drop("source_file")


def format_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed records from the paginated API responses, adding name keys and dropping unknown locations."""
    return format_stored_files(spark, data_dir, "unemployment")["unemployment"].drop(
        "source_file"
    )


def format_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both lookup tables from CSV unchanged."""
    formatted_zone = format_stored_files(spark, data_dir, *LOOKUP_TABLE_NAMES)
    return union_with_source_label(
        {name: formatted_zone[name] for name in LOOKUP_TABLE_NAMES}, "lookup_name"
    )


def format_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the formatted zone from the archives, and count rows read, written and matched per source file."""
    tables = TableReader(spark, data_dir)
    formatted_zone = Zone.named(spark, "formatted")
    backfill(tables, formatted_zone)
    return audit_backfill(tables, formatted_zone)


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested listing fields into top-level columns, for tools that only read flat tables."""
    return flatten(TableReader(spark, data_dir)["listings"])


def union_listing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived and newly landed listings as one dataset, and return the columns where the sources differ."""
    tables = TableReader(spark, data_dir)
    combined_df = union_deliveries(
        tables.for_rewrite("listings"), tables["listing_files"]
    )
    published_df = Zone.named(spark, "formatted").publish(
        "listing_deliveries", combined_df
    )
    return published_df.select(
        "origin",
        "source_file",
        "snapshot_date",
        "property_code",
        "price",
        "has_staging",
        "new_development_finished",
        "detailed_type.sub_typology",
        "parking_space.parking_space_price",
    )
