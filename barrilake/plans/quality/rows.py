"""Row-level data quality checks: rejected rows, silent cast failures, invalid values and duplicates."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    conv,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    md5,
    struct,
    substring,
    to_json,
    when,
)

from barrilake.functions.casts import safe_cast
from barrilake.functions.columns import is_finite, is_positive, is_true
from barrilake.functions.dates import utc_date
from barrilake.functions.geo import has_valid_coordinates
from barrilake.operators import screening
from barrilake.operators.reshape import ColumnMapping, union_with_source_label
from barrilake.plans.market.adverts import has_price_and_size, price_m2, snapshot_month
from barrilake.plans.quality.files import flag_duplicate_files
from barrilake.plans.zones.feeds import DEFAULT_SCOPE, FEEDS, Scope
from barrilake.schemas import LINEAGE_COLUMNS, PLACE_NAME_COLUMNS, ROW_ID_COLUMNS
from barrilake.session import run_concurrently
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader
from barrilake.sources.zones import Zone


def quarantine_rows(
    tables: TableReader, quarantine_zone: Zone, scope: Scope = DEFAULT_SCOPE
) -> dict[str, DataFrame]:
    """Write each feed's rejected rows to quarantine with all columns and a ``reason``, and return the stored data."""

    def publish_rejected_rows(feed_name: str) -> DataFrame:
        return quarantine_zone.publish(
            feed_name,
            screening.filter_rejected_rows(
                tables[FEEDS[feed_name].archive], FEEDS[feed_name].rules(scope)
            ),
        )

    return run_concurrently(tables.spark, publish_rejected_rows, FEEDS)


def find_cast_failures(
    raw_df: DataFrame, mappings: Iterable[ColumnMapping]
) -> DataFrame:
    """Find non-null values that cast to null, and count the affected rows and files per column and value."""
    source_types = dict(raw_df.dtypes)
    failure_columns = [
        when(
            isnull(safe_cast(source, source_types[source], target_type)),
            col(source).cast("string"),
        ).alias(source)
        for source, _, target_type in mappings
        if source_types.get(source, target_type) != target_type
    ]
    failures_df = raw_df.unpivot(
        "source_file", failure_columns, "column_name", "raw_value"
    ).filter(isnotnull("raw_value"))
    return failures_df.groupBy("column_name", "raw_value").agg(
        count("*").alias("n_rows"), count_distinct("source_file").alias("n_files")
    )


def get_listing_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each listing quality check, keyed by its output count column."""
    can_compare = has_price_and_size() & is_finite("price_by_area")
    return {
        "n_no_code": isnull("property_code"),
        "n_bad_price": ~is_true(is_positive("price")),
        "n_bad_size": ~is_true(is_positive("size")),
        "n_area_mismatch": can_compare & (F.abs(col("price_by_area") - price_m2()) > 1),
        "n_bad_position": ~is_true(has_valid_coordinates()),
        "n_late": datediff(utc_date("landed_at"), "snapshot_date") > 1,
    }


def count_monthly_quality_issues(listings: DataFrame) -> DataFrame:
    """Count total rows, failures of each ``get_listing_quality_checks`` check, and duplicates per snapshot month."""
    checks = get_listing_quality_checks()
    flags = (is_true(condition).alias(name) for name, condition in checks.items())
    row_counts_df = listings.groupBy(snapshot_month(), *ROW_ID_COLUMNS, *flags).agg(
        count("*").alias("n_copies")
    )
    return row_counts_df.groupBy("month_start").agg(
        F.sum("n_copies").alias("n_rows"),
        *(
            F.sum(col("n_copies") * col(name).cast("int")).alias(name)
            for name in checks
        ),
        F.sum(col("n_copies") - 1).alias("n_repeated"),
    )


def find_duplicate_files(archive_df: DataFrame) -> DataFrame:
    """Find archived files with the same rows, in the same positions, as an earlier file, named in ``copy_of``.

    A file's fingerprint is the order-independent XOR of 120 bits of each row's hash. Only the hashes are shuffled,
    and a large file is never collected into a single task.
    """
    row_json = to_json(
        struct(
            "item_no",
            *(name for name in archive_df.columns if name not in LINEAGE_COLUMNS),
        )
    )
    row_hashes_df = archive_df.select(
        "source_file", "landed_at", md5(row_json).alias("digest")
    ).distinct()
    hash_parts = (
        conv(substring("digest", start, 15), 16, 10).cast("bigint") for start in (1, 16)
    )
    fingerprints_df = materialize(
        row_hashes_df.groupBy("source_file").agg(
            F.min("landed_at").alias("landed_at"),
            count("*").alias("n_items"),
            array(*map(bit_xor, hash_parts)).alias("fingerprint"),
        )
    )
    flagged_df = flag_duplicate_files(fingerprints_df, "source_file", "fingerprint")
    return flagged_df.filter(isnotnull("copy_of")).select(
        "source_file", "copy_of", "n_items"
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived rows that fail validation, and return their ids, place names and rejection reasons."""
    quarantined_dfs = quarantine_rows(
        TableReader(spark, data_dir), Zone.named(spark, "quarantine")
    )

    def select_report_columns(feed_name: str) -> DataFrame:
        place_columns = (
            col(FEEDS[feed_name].source_of(column)).alias(column)
            for column in PLACE_NAME_COLUMNS
        )
        return quarantined_dfs[feed_name].select(
            *ROW_ID_COLUMNS, *place_columns, "reason"
        )

    return union_with_source_label(
        {feed_name: select_report_columns(feed_name) for feed_name in quarantined_dfs},
        "dataset",
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that silently become null when each feed's columns are cast to their target types."""
    tables = TableReader(spark, data_dir)
    failures = {
        feed.archive: find_cast_failures(tables[feed.archive], feed.columns)
        for feed in FEEDS.values()
    }
    return union_with_source_label(failures, "table_name")


def listing_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of invalid values, late-arriving rows and duplicates in the listings."""
    return count_monthly_quality_issues(TableReader(spark, data_dir)["listings"])


def resent_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived files that duplicate an earlier file under a new name and are double-counted in the zones."""
    archives = TableReader(spark, data_dir).pick(
        feed.archive for feed in FEEDS.values()
    )
    return union_with_source_label(
        run_concurrently(
            spark, lambda name: find_duplicate_files(archives[name]), archives
        ),
        "table_name",
    )
