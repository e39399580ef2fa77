"""Exploratory profiles of the raw sources, used to decide how to standardize them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barrilake.functions.columns import all_not_null
from barrilake.operators import profiling
from barrilake.operators.reshape import union_with_source_label
from barrilake.plans.zones.feeds import FEEDS
from barrilake.schemas import LOOKUP_TABLE_NAMES, PLACE_NAME_COLUMNS, ROW_ID_COLUMNS
from barrilake.session import run_concurrently
from barrilake.sources.tables import TableReader

ARCHIVE_TABLES = tuple(feed.archive for feed in FEEDS.values())


def find_frequent_spellings(listings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the raw (district, neighborhood) pairs that cover at least ``min_share`` of the listings with both names.

    The counts are exact. Spellings have low cardinality and are partially aggregated before the shuffle, so a sketch
    would save little.
    """
    named_listings = listings.filter(all_not_null(*PLACE_NAME_COLUMNS))
    counts = named_listings.groupBy(*PLACE_NAME_COLUMNS).agg(
        count("*").alias("approx_rows")
    )
    counts_with_total = counts.withColumn(
        "total_rows", named_listings.agg(count("*")).scalar()
    )
    return counts_with_total.filter(col("approx_rows") / col("total_rows") >= min_share)


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and the row, null and exact distinct counts of every archive and lookup column."""
    sources = TableReader(spark, data_dir).pick([*ARCHIVE_TABLES, *LOOKUP_TABLE_NAMES])
    return union_with_source_label(
        {name: profiling.profile(table) for name, table in sources.items()},
        "table_name",
    )


def approx_profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and approximate distinct counts of every archive column in a single scan."""
    sources = TableReader(spark, data_dir).pick(ARCHIVE_TABLES)
    return union_with_source_label(
        {name: profiling.approx_profile(table) for name, table in sources.items()},
        "table_name",
    )


def profile_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct values per column: in order of appearance for archives, ascending for lookups."""
    tables = TableReader(spark, data_dir)

    def get_sample_values(table_name: str) -> DataFrame:
        if table_name in LOOKUP_TABLE_NAMES:
            return profiling.first_distinct_values(tables[table_name])
        return profiling.first_distinct_values(
            tables[table_name].drop("snapshot_date", "landed_at"), order=ROW_ID_COLUMNS
        )

    return union_with_source_label(
        run_concurrently(
            spark, get_sample_values, [*ARCHIVE_TABLES, *LOOKUP_TABLE_NAMES]
        ),
        "table_name",
    )


def neighborhood_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's first 100 distinct neighborhood spellings in ascending order, for manual comparison."""
    tables = TableReader(spark, data_dir)
    name_columns = {
        "income_rows": "nom_barri",
        "listings": "neighborhood",
        "lookup_listings": "neighborhood",
    }
    name_lists = {
        name: profiling.smallest_distinct_values(tables[name], column, 100)
        for name, column in name_columns.items()
    }
    return union_with_source_label(name_lists, "table_name").withColumnRenamed(
        "value", "neighborhood"
    )


def frequent_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings' most frequent place spellings, which identify hot keys and the most used lookup entries."""
    return find_frequent_spellings(TableReader(spark, data_dir)["listings"])
