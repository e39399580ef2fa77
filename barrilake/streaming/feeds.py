"""Streaming versions of the zone jobs that process landed JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barrilake.plans.zones.exploitation import reconcile_totals, sum_by_name_keys
from barrilake.plans.zones.feeds import DEFAULT_SCOPE, LISTINGS, UNEMPLOYMENT, Scope
from barrilake.schemas import NAME_KEY_COLUMNS, ROW_ID_COLUMNS
from barrilake.sources.landing import parse_listings, parse_unemployment
from barrilake.sources.scratch import resolve_output_directory
from barrilake.sources.stores import MergedTable
from barrilake.sources.tables import TableReader
from barrilake.streaming.running import run_available_now, create_checkpointed_writer


def format_arriving_listings(
    files: DataFrame, output: str, scope: Scope = DEFAULT_SCOPE
) -> DataStreamWriter:
    """Append the formatted listings from each incoming snapshot file to ``<output>/listings`` exactly once."""
    formatted_df = LISTINGS.formatted(parse_listings(files), scope)
    return (
        create_checkpointed_writer(formatted_df, output)
        .format("parquet")
        .option("path", f"{output}/listings")
    )


def _get_totals_table(spark: SparkSession, output: str) -> MergedTable:
    sum_exprs = [F.sum(name).alias(name) for name in ("annual_unemployment", "n_rows")]
    return MergedTable(
        spark,
        f"{output}/totals",
        NAME_KEY_COLUMNS,
        lambda df: df.groupBy(*NAME_KEY_COLUMNS).agg(*sum_exprs),
    )


def total_arriving_unemployment(
    pages: DataFrame, output: str, scope: Scope = DEFAULT_SCOPE
) -> DataStreamWriter:
    """Maintain running unemployment totals per name key in ``<output>/totals``.

    Each micro-batch merges its partial sums under its batch ID, so retries are idempotent. Executors hold no state.
    """
    records_df = UNEMPLOYMENT.formatted(parse_unemployment(pages), scope).select(
        *NAME_KEY_COLUMNS, "count"
    )
    table = _get_totals_table(pages.sparkSession, output)
    table.create(sum_by_name_keys(records_df).schema)
    return create_checkpointed_writer(records_df, output).foreachBatch(
        lambda batch_df, batch_id: table.merge(sum_by_name_keys(batch_df), batch_id)
    )


def read_totals(output: str, lookup_df: DataFrame) -> DataFrame:
    """Return the stored totals per lookup entry.

    The lookup is joined at read time, so corrections to it apply retroactively to all totals.
    """
    return reconcile_totals(
        _get_totals_table(lookup_df.sparkSession, output).read(), lookup_df
    )


def stream_format_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format incoming listing snapshot files and return the main columns of the output."""
    files_df = TableReader(spark, data_dir).stream("listing_files")
    output = resolve_output_directory(spark, "live_listings")
    run_available_now(format_arriving_listings(files_df, output))
    stored_df = spark.read.schema(
        LISTINGS.formatted(parse_listings(files_df)).schema
    ).parquet(f"{output}/listings")
    return stored_df.select(
        *ROW_ID_COLUMNS, "property_code", "price", "size", "rooms", *NAME_KEY_COLUMNS
    )


def stream_unemployment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the unemployment totals per place from incoming API pages and return the final totals."""
    tables = TableReader(spark, data_dir)
    output = resolve_output_directory(spark, "live_unemployment")
    run_available_now(
        total_arriving_unemployment(tables.stream("unemployment_pages"), output)
    )
    return read_totals(output, tables["lookup_income"])
