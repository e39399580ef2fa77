"""Deduplicate the lookups to one place per name key, so that analyses can resolve feed rows without join fan-out.

A place is identified by the pair (``district_id``, ``neighborhood_id``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from barrilake.functions.columns import all_not_null
from barrilake.operators.joins import join_dimension
from barrilake.operators.reshape import move_columns_to_front, union_with_source_label
from barrilake.operators.sizing import can_broadcast, materialize_if_large
from barrilake.plans.zones.feeds import with_name_keys
from barrilake.schemas import (
    LOOKUP_TABLE_NAMES,
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
    PLACE_NAME_COLUMNS,
)
from barrilake.sources.tables import TableReader


def has_place() -> Column:
    return all_not_null(*PLACE_ID_COLUMNS)


def filter_complete_entries(lookup: DataFrame) -> DataFrame:
    """Return the lookup rows where both name keys and both place ids are non-null."""
    return lookup.filter(all_not_null(*NAME_KEY_COLUMNS, *PLACE_ID_COLUMNS))


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Return one place per stored name key pair, keeping the smallest neighborhood id of its ``n_rows`` candidates."""
    min_place = F.min(struct("neighborhood_id", "district_id")).alias("winner")
    deduplicated = (
        filter_complete_entries(lookup)
        .groupBy(*NAME_KEY_COLUMNS)
        .agg(min_place, count("*").alias("n_rows"))
    )
    return deduplicated.select(
        *NAME_KEY_COLUMNS, "winner.district_id", "winner.neighborhood_id", "n_rows"
    )


def build_gazetteer(lookup: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Map name keys to their place and left join ``metric_dfs``, each of which must have one row per place."""
    gazetteer = deduplicate_lookup(lookup).drop("n_rows")
    for metric_df in metric_dfs:
        # Force a sort-merge join: metrics can be long arrays that are small on disk, which Spark would broadcast.
        gazetteer = gazetteer.join(metric_df.hint("merge"), PLACE_ID_COLUMNS, "left")
    return gazetteer


def look_up(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Prepend name keys and append the ``gazetteer`` columns to rows with ``district`` and ``neighborhood``."""
    return join_dimension(with_name_keys(df), gazetteer, NAME_KEY_COLUMNS)


def resolve_places(
    df: DataFrame,
    lookup: DataFrame,
    *metric_dfs: DataFrame,
    source: DataFrame | None = None
) -> DataFrame:
    """Add name keys, place ids and the columns of ``metric_dfs`` to each row. Unmatched rows are kept, with nulls.

    A gazetteer that can be broadcast needs one pass over ``df``. A larger one needs a second pass to detect hot
    keys, which makes it cheaper to normalize each distinct spelling once and join on raw names. If ``df`` is expensive
    to compute, pass the scan it derives from as ``source``, and the spellings are listed and counted from that instead.
    """
    gazetteer = materialize_if_large(build_gazetteer(lookup, *metric_dfs))
    if can_broadcast(gazetteer):
        return look_up(df, gazetteer)
    # A struct join key is null-safe: a spelling with one null name still matches and keeps the other name's key.
    keyed_df, keyed_source = (
        frame.withColumn("_spelling", struct(*PLACE_NAME_COLUMNS))
        for frame in (df, source or df)
    )
    spellings = with_name_keys(keyed_source.select(*PLACE_NAME_COLUMNS).distinct())
    spellings = spellings.join(gazetteer.hint("merge"), NAME_KEY_COLUMNS, "left")
    spelling_lookup = spellings.withColumn(
        "_spelling", struct(*PLACE_NAME_COLUMNS)
    ).drop(*PLACE_NAME_COLUMNS)
    return move_columns_to_front(
        join_dimension(
            keyed_df, spelling_lookup, ["_spelling"], source=keyed_source
        ).drop("_spelling"),
        *NAME_KEY_COLUMNS
    )


def place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both lookups, each deduplicated to one place per name key pair."""
    lookups = TableReader(spark, data_dir).pick(LOOKUP_TABLE_NAMES)
    return union_with_source_label(
        {name: deduplicate_lookup(lookup) for name, lookup in lookups.items()},
        "lookup_name",
    )
