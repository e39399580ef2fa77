"""Apply manual corrections to the listings lookup and restate the listings already reconciled against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from barrilake.functions.columns import all_not_null
from barrilake.operators.grouping import get_latest_records
from barrilake.operators.joins import join_dimension
from barrilake.operators.reshape import union_all
from barrilake.plans.market.adverts import deduplicate_observations
from barrilake.plans.places.directory import deduplicate_lookup, resolve_places
from barrilake.schemas import (
    LOOKUP_SCHEMA,
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
    PLACE_NAME_COLUMNS,
    ROW_ID_COLUMNS,
)
from barrilake.sources.scratch import materialize, resolve_output_directory
from barrilake.sources.stores import VersionedTable
from barrilake.sources.tables import TableReader


def apply_edits(lookup: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest edit per key: a ``put`` replaces all of the key's rows with one, and a ``delete`` removes them.

    Upserted rows carry the ``edit_id`` of their edit. Edits with any other ``edit_kind`` or a null key are ignored.
    """
    valid_edits_df = edits.filter(
        col("edit_kind").isin("put", "delete") & all_not_null(*NAME_KEY_COLUMNS)
    )
    latest_edits_df = get_latest_records(
        valid_edits_df, NAME_KEY_COLUMNS, ["edited_at", "edit_id"]
    )
    unchanged_df = join_dimension(
        lookup,
        valid_edits_df.select(*NAME_KEY_COLUMNS).distinct(),
        NAME_KEY_COLUMNS,
        "left_anti",
    )
    return union_all(
        [unchanged_df, latest_edits_df.filter(col("edit_kind") == "put")]
    ).select(*LOOKUP_SCHEMA.names, "edit_id")


def diff_lookups(old_lookup: DataFrame, new_lookup: DataFrame) -> DataFrame:
    """Return the name keys whose place ids differ between two lookups, with ``old``, ``new`` and ``change_kind``."""
    old_df, new_df = (
        deduplicate_lookup(lookup).select(
            *NAME_KEY_COLUMNS, struct(*PLACE_ID_COLUMNS).alias(side)
        )
        for side, lookup in (("old", old_lookup), ("new", new_lookup))
    )
    change_kind = (
        when(isnull("old"), "gained")
        .when(isnull("new"), "lost")
        .when(col("old") != col("new"), "moved")
    )
    return (
        old_df.join(new_df, NAME_KEY_COLUMNS, "full")
        .withColumn("change_kind", change_kind)
        .filter(isnotnull("change_kind"))
    )


def restate_listings(
    reconciled_table: VersionedTable, old_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Update the place ids of stored listings to match ``new_lookup``, and return the listings that changed.

    The stored name keys are joined only to the changed keys, so no name is normalized or looked up again.
    """
    changes_df = materialize(diff_lookups(old_lookup, new_lookup))
    stored_df = reconciled_table.read()
    joined_df = join_dimension(stored_df, changes_df, NAME_KEY_COLUMNS)
    is_changed = isnotnull("change_kind")
    if not changes_df.isEmpty():
        updated_ids = {
            name: when(is_changed, col("new")[name]).otherwise(col(name))
            for name in PLACE_ID_COLUMNS
        }
        reconciled_table.replace(
            joined_df.withColumns(updated_ids).select(*stored_df.columns)
        )
    old_and_new_ids = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in PLACE_ID_COLUMNS
    )
    return joined_df.filter(is_changed).select(
        *ROW_ID_COLUMNS, "property_code", *old_and_new_ids, "change_kind"
    )


def apply_lookup_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log of manual corrections into a stored copy of the listings lookup."""
    tables = TableReader(spark, data_dir)
    lookup_table = VersionedTable(
        spark, resolve_output_directory(spark, "edited_lookup")
    )
    if lookup_table.version < 0:
        lookup_table.replace(tables["lookup_listings"])
    lookup_table.replace(apply_edits(lookup_table.read(), tables["lookup_edits"]))
    return lookup_table.read()


def restate_after_lookup_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reconciled listings, restate them with the corrected lookup, and report those whose place changed."""
    tables = TableReader(spark, data_dir)
    reconciled_table = VersionedTable(
        spark, resolve_output_directory(spark, "reconciled_listings")
    )
    listings = tables["listings"]
    lookup = tables["lookup_listings"]
    reconciled_table.replace(
        resolve_places(
            deduplicate_observations(listings, ["property_code", *PLACE_NAME_COLUMNS]),
            lookup,
            source=listings,
        )
    )
    return restate_listings(
        reconciled_table, lookup, apply_edits(lookup, tables["lookup_edits"])
    )
