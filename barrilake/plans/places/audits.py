"""Audits of the manually maintained lookup tables: unmatched keys, invalid entries and join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    when,
)

from barrilake.functions.text import name_key
from barrilake.operators import screening
from barrilake.operators.joins import join_dimension
from barrilake.operators.matching import unmatched_keys
from barrilake.operators.reshape import union_with_source_label
from barrilake.plans.places.directory import filter_complete_entries, has_place
from barrilake.plans.zones.exploitation import read_unemployment_totals
from barrilake.plans.zones.feeds import (
    DEFAULT_SCOPE,
    FEEDS,
    LISTINGS,
    Feed,
    aggregate_by_spelling,
)
from barrilake.schemas import (
    LOOKUP_TABLE_NAMES,
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
    PLACE_NAME_COLUMNS,
)
from barrilake.sources.tables import TableReader


def read_spellings(tables: TableReader, feed: Feed) -> DataFrame:
    """Return each spelling in the archived rows that pass the formatting rules, with its name keys and ``n_rows``."""
    valid_df = screening.filter_valid_rows(
        tables[feed.archive], feed.rules(DEFAULT_SCOPE)
    )
    return aggregate_by_spelling(
        valid_df.select(*map(feed.source_of, PLACE_NAME_COLUMNS)).toDF(
            *PLACE_NAME_COLUMNS
        ),
        n_rows=count("*"),
    )


def find_lookup_issues(lookup: DataFrame) -> DataFrame:
    """Return one row per stored name key pair and ``issue``, with the pair's lookup row count as ``n_rows``."""
    is_stale = (lookup.district_n != name_key("district")) | (
        lookup.neighborhood_n != name_key("neighborhood")
    )
    by_entry = lookup.withColumn("is_stale", is_stale).groupBy(
        *NAME_KEY_COLUMNS, *PLACE_ID_COLUMNS
    )
    entries = by_entry.agg(
        count("*").alias("n_copies"), bool_or("is_stale").alias("is_stale")
    )
    key_counts = (
        entries.filter(has_place())
        .groupBy(*PLACE_ID_COLUMNS)
        .agg(count("*").alias("n_keys"))
    )
    entries_with_counts = join_dimension(
        entries, key_counts.filter(col("n_keys") > 1), PLACE_ID_COLUMNS
    )

    issue_conditions = {
        "null_key": isnull("district_n") | isnull("neighborhood_n"),
        "null_id": bool_or(~has_place()),
        "repeated_key": F.sum("n_copies") > 1,
        "conflicting_ids": count_if(has_place()) > 1,
        "shared_id": F.max("n_keys") > 1,
        "stale_key": bool_or("is_stale"),
    }
    issues = array(
        *(when(condition, issue) for issue, condition in issue_conditions.items())
    )
    issues_by_key = entries_with_counts.groupBy(*NAME_KEY_COLUMNS).agg(
        issues.alias("issues"), F.sum("n_copies").alias("n_rows")
    )
    return issues_by_key.select(
        *NAME_KEY_COLUMNS, explode("issues").alias("issue"), "n_rows"
    ).filter(isnotnull("issue"))


def build_crosswalk(lookup_income: DataFrame, lookup_listings: DataFrame) -> DataFrame:
    """Count each place's name keys in each lookup and in both, and classify the overlap as ``relation``."""
    entries = filter_complete_entries(
        union_with_source_label(
            {"income": lookup_income, "listings": lookup_listings}, "side"
        )
    )
    key_presence = entries.groupBy(*PLACE_ID_COLUMNS, *NAME_KEY_COLUMNS).agg(
        bool_or(col("side") == "income").alias("in_income"),
        bool_or(col("side") == "listings").alias("in_listings"),
    )
    key_counts = key_presence.groupBy(*PLACE_ID_COLUMNS).agg(
        count_if("in_income").alias("n_income_keys"),
        count_if("in_listings").alias("n_listing_keys"),
        count_if(col("in_income") & col("in_listings")).alias("n_shared_keys"),
    )
    relation = (
        when(col("n_listing_keys") == 0, "income_only")
        .when(col("n_income_keys") == 0, "listings_only")
        .when(col("n_shared_keys") > 0, "same_name")
        .otherwise("different_name")
    )
    return key_counts.withColumn("relation", relation)


def compute_join_fanout(
    spellings: DataFrame, lookup_listings: DataFrame, unemployment_totals: DataFrame
) -> DataFrame:
    """Return the name keys whose listings fan out during enrichment, computed from counts without running the join."""
    group_counts = unemployment_totals.groupBy(*PLACE_ID_COLUMNS).agg(
        count("*").alias("n_groups")
    )
    entries = lookup_listings.groupBy(*NAME_KEY_COLUMNS, *PLACE_ID_COLUMNS).agg(
        count("*").alias("n_copies")
    )
    by_name = (
        entries.join(group_counts, PLACE_ID_COLUMNS, "left")
        .fillna({"n_groups": 1})
        .groupBy(*NAME_KEY_COLUMNS)
    )
    fanout_factors = by_name.agg(
        F.sum("n_copies").alias("n_lookup_rows"),
        F.sum(col("n_copies") * col("n_groups")).alias("factor"),
    )
    listing_counts = spellings.groupBy(*NAME_KEY_COLUMNS).agg(
        F.sum("n_rows").alias("rows_in")
    )
    cause = (
        when(col("factor") == col("n_lookup_rows"), "repeated_lookup_key")
        .when(col("n_lookup_rows") == 1, "several_unemployment_groups")
        .otherwise("both")
    )
    rows_out = col("rows_in") * col("factor")
    fanout_keys = listing_counts.join(
        fanout_factors.filter(col("factor") > 1), NAME_KEY_COLUMNS
    )
    return fanout_keys.select(
        *NAME_KEY_COLUMNS,
        "rows_in",
        rows_out.alias("rows_out"),
        "n_lookup_rows",
        cause.alias("cause")
    )


def unmatched_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district keys found only in the city's listings or only in the lookup."""
    tables = TableReader(spark, data_dir)
    spellings = (
        screening.filter_valid_rows(tables["listings"], DEFAULT_SCOPE.listing_rules())
        .select("district")
        .distinct()
    )
    districts = spellings.select(name_key("district").alias("district_n"))
    return unmatched_keys(districts, tables["lookup_listings"], ["district_n"]).drop(
        "n_rows"
    )


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed, return the name keys missing from its lookup and the unused lookup keys, with row counts."""
    tables = TableReader(spark, data_dir)
    reports = {
        name: unmatched_keys(
            read_spellings(tables, feed),
            tables[feed.lookup],
            NAME_KEY_COLUMNS,
            weight="n_rows",
        )
        for name, feed in FEEDS.items()
    }
    return union_with_source_label(reports, "dataset")


def lookup_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup entries that would drop, duplicate or mismatch rows when the feeds are reconciled."""
    lookups = TableReader(spark, data_dir).pick(LOOKUP_TABLE_NAMES)
    return union_with_source_label(
        {name: find_lookup_issues(lookup) for name, lookup in lookups.items()},
        "lookup_name",
    )


def lookup_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the portal's and the statistics office's names for each place match, differ or are missing."""
    tables = TableReader(spark, data_dir)
    return build_crosswalk(tables["lookup_income"], tables["lookup_listings"])


def enrichment_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join fan-out in ``listings_with_unemployment`` and its cause for each name key pair."""
    tables = TableReader(spark, data_dir)
    return compute_join_fanout(
        read_spellings(tables, LISTINGS),
        tables["lookup_listings"],
        read_unemployment_totals(tables),
    )
