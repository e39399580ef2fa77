"""Fuzzy matching for place names missing from the lookups, and grouping of aliases for the same place."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from barrilake.functions.columns import all_of, all_not_null
from barrilake.operators.fuzzy import edit_distance_join
from barrilake.operators.graph import (
    build_shared_attribute_edges,
    with_component_totals,
    with_connected_components,
)
from barrilake.operators.joins import join_dimension
from barrilake.operators.reshape import union_all, union_with_source_label
from barrilake.plans.places.directory import (
    filter_complete_entries,
    build_gazetteer,
    has_place,
)
from barrilake.plans.zones.feeds import aggregate_by_spelling, with_name_keys
from barrilake.schemas import (
    DISPLAY_NAME_COLUMNS,
    LOOKUP_SCHEMA,
    LOOKUP_TABLE_NAMES,
    NAME_KEY_COLUMNS,
    PLACE_ID_COLUMNS,
    PLACE_NAME_COLUMNS,
)
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader

# Sentinel name key and code that the statistics office uses for records with an unknown location.
UNKNOWN_KEY = "no consta"
UNKNOWN_CODE = "99"


def _join_details(
    names: DataFrame, details: DataFrame, join_keys: Iterable[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join ``details`` (one row per name). It is small only on disk, so it must not be broadcast."""
    return names.join(details.hint("merge"), list(join_keys), how)


def find_fuzzy_matches(
    names: DataFrame, gazetteer: DataFrame, max_edits: int
) -> DataFrame:
    """Return the place and edit distance of every gazetteer entry within ``max_edits`` of each pair of name keys."""
    matched_columns = {key: f"matched_{key}" for key in NAME_KEY_COLUMNS}
    pairs = edit_distance_join(
        names,
        gazetteer.select(*NAME_KEY_COLUMNS).distinct(),
        NAME_KEY_COLUMNS,
        max_edits,
    )
    return _join_details(
        pairs, gazetteer.withColumnsRenamed(matched_columns), matched_columns.values()
    ).drop(*matched_columns.values())


def find_unresolved_names(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the name key pairs missing from the gazetteer, with ``n_rows`` and their ``commonest`` spelling."""
    spellings = aggregate_by_spelling(
        listings.filter(all_not_null(*PLACE_NAME_COLUMNS)), n_rows=count("*")
    )
    top_spelling = F.max(struct("n_rows", *PLACE_NAME_COLUMNS)).alias("commonest")
    names = spellings.groupBy(*NAME_KEY_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"), top_spelling
    )
    # Avoid an anti join: Spark would push it below the aggregation and compute name keys for every listing.
    return materialize(
        _join_details(names, gazetteer, NAME_KEY_COLUMNS)
        .filter(~has_place())
        .select(*names.columns)
    )


def suggest_matches(
    listings: DataFrame, lookup: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unresolved pair of name keys with its row count and closest place within ``max_edits``, if any."""
    gazetteer = build_gazetteer(lookup)
    unresolved = find_unresolved_names(listings, gazetteer)
    best_match = F.min(struct("edit_distance", "neighborhood_id", "district_id")).alias(
        "best"
    )
    suggestions = (
        find_fuzzy_matches(unresolved, gazetteer, max_edits)
        .groupBy(*NAME_KEY_COLUMNS)
        .agg(best_match)
    )
    return _join_details(unresolved, suggestions, NAME_KEY_COLUMNS).select(
        *NAME_KEY_COLUMNS,
        "n_rows",
        "best.district_id",
        "best.neighborhood_id",
        "best.edit_distance",
    )


def draft_entries(
    listings: DataFrame, lookup: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Draft lookup rows for unresolved names that fuzzy-match exactly one place, with the ``n_rows`` each resolves.

    Ambiguous names are left for manual review, even if one candidate is closer than the others.
    """
    gazetteer = build_gazetteer(lookup)
    unresolved = find_unresolved_names(listings, gazetteer)
    place = struct(*PLACE_ID_COLUMNS)
    matches_by_name = find_fuzzy_matches(unresolved, gazetteer, max_edits).groupBy(
        *NAME_KEY_COLUMNS
    )
    candidates = matches_by_name.agg(
        F.min(place).alias("place"), (F.min(place) == F.max(place)).alias("is_only")
    )
    drafts = _join_details(
        unresolved, candidates.filter(col("is_only")), NAME_KEY_COLUMNS, "inner"
    ).select("*", "place.*")

    display_names = (
        filter_complete_entries(lookup)
        .groupBy(*PLACE_ID_COLUMNS)
        .agg(F.max(struct(*DISPLAY_NAME_COLUMNS)).alias("shown"))
    )
    enriched = join_dimension(drafts, display_names, PLACE_ID_COLUMNS)
    return enriched.select(
        "*", "shown.*", "commonest.district", "commonest.neighborhood"
    ).select(*LOOKUP_SCHEMA.names, "n_rows")


def _build_name_tag_edges(
    lookups: Iterable[DataFrame], raw_feeds: Iterable[DataFrame]
) -> DataFrame:
    """Pair each non-placeholder name with every ``tag`` it has; ``kind`` marks a lookup ID or an official code."""
    spellings = union_all(
        feed.select("nom_districte", "nom_barri", "codi_barri") for feed in raw_feeds
    ).distinct()
    name_codes = with_name_keys(spellings.toDF(*PLACE_NAME_COLUMNS, "code"))
    tags_by_kind = {
        "code": name_codes.select(
            *NAME_KEY_COLUMNS, nullif("code", lit(UNKNOWN_CODE)).alias("tag")
        ),
        "id": union_all(lookups).select(
            *NAME_KEY_COLUMNS, col("neighborhood_id").alias("tag")
        ),
    }
    # Materialize first to block predicate pushdown, which would compute name keys for every feed row.
    name_tags = materialize(union_with_source_label(tags_by_kind, "kind"))
    return name_tags.filter(
        all_of(~col(key).isin("", UNKNOWN_KEY) for key in NAME_KEY_COLUMNS)
    )


def build_alias_groups(
    lookups: Iterable[DataFrame], raw_feeds: Iterable[DataFrame]
) -> DataFrame:
    """Group names into connected components linked by a shared lookup ID or official neighborhood code."""
    name_tags = _build_name_tag_edges(lookups, raw_feeds).withColumn(
        "node", to_json(array(*NAME_KEY_COLUMNS))
    )
    edges = build_shared_attribute_edges(
        name_tags.filter(isnotnull("tag")), ["kind", "tag"]
    )
    components = with_component_totals(
        with_connected_components(name_tags, edges),
        first_name=F.min(struct(*NAME_KEY_COLUMNS)),
        n_names=count_distinct("node"),
        n_ids=count_distinct(when(col("kind") == "id", col("tag"))),
    )
    group_keys = (
        col("first_name")[key].alias(f"group_{key}") for key in NAME_KEY_COLUMNS
    )
    return components.select(
        *NAME_KEY_COLUMNS, *group_keys, "n_names", "n_ids"
    ).distinct()


def suggest_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest lookup entry, within two edits, for each unresolved place name in the listings."""
    tables = TableReader(spark, data_dir)
    return suggest_matches(tables["listings"], tables["lookup_listings"])


def draft_lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft rows to append to the listings lookup for misspelled names that match exactly one place."""
    tables = TableReader(spark, data_dir)
    return draft_entries(tables["listings"], tables["lookup_listings"])


def place_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all aliases of each place, including former names and typos, across both lookups."""
    tables = TableReader(spark, data_dir)
    return build_alias_groups(
        tables.pick(LOOKUP_TABLE_NAMES).values(),
        [tables["income_rows"], tables["unemployment_records"]],
    )
