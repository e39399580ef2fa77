"""Diagnose low lookup match rates in a formatted zone by reporting unmatched join keys and their raw spellings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, inline, size, struct

from barrilake.functions.columns import all_not_null
from barrilake.operators.reshape import union_with_source_label
from barrilake.plans.zones.feeds import FEEDS
from barrilake.plans.zones.formatting import FORMATTED_DATASETS, format_stored_files
from barrilake.schemas import NAME_KEY_COLUMNS, PLACE_NAME_COLUMNS
from barrilake.session import run_concurrently
from barrilake.sources.scratch import materialize
from barrilake.sources.zones import Zone


def _find_unmatched_keys(
    spellings: DataFrame, keys: Sequence[str], name_column: str
) -> DataFrame:
    """Return keys found on only one side of a dataset. Keys with nulls never match, so each side reports its own."""
    name_counts = spellings.groupBy("dataset", "side", *keys, name_column).agg(
        F.sum("count").alias("count")
    )
    by_side = name_counts.groupBy("dataset", "side", *keys).agg(
        F.sum("count").alias("n_rows"),
        count(name_column).alias("n_spellings"),
        F.min(name_column).alias("example_name"),
    )
    side_stats = struct("side", "n_rows", "n_spellings", "example_name")
    by_key = by_side.groupBy("dataset", *keys).agg(
        collect_list(side_stats).alias("sides")
    )
    return by_key.filter((size("sides") == 1) | ~all_not_null(*keys)).select(
        "dataset", *keys, inline("sides")
    )


def diagnose(formatted_zone: Zone) -> DataFrame:
    """Return the district and place keys found only in a feed or only in its lookup, with row and spelling counts."""
    names = {
        dataset: formatted_zone[dataset].select(*NAME_KEY_COLUMNS, *PLACE_NAME_COLUMNS)
        for dataset in FORMATTED_DATASETS
    }
    join_sides = {
        name: {"feed_only": names[name], "lookup_only": names[feed.lookup]}
        for name, feed in FEEDS.items()
    }
    labeled_df = union_with_source_label(
        {
            name: union_with_source_label(pair, "side")
            for name, pair in join_sides.items()
        },
        "dataset",
    )
    spellings = materialize(labeled_df.groupBy(*labeled_df.columns).count())
    unmatched_by_level = {
        "district": _find_unmatched_keys(spellings, ["district_n"], "district"),
        "place": _find_unmatched_keys(spellings, NAME_KEY_COLUMNS, "neighborhood"),
    }
    unmatched_df = union_with_source_label(unmatched_by_level, "key_level")
    return unmatched_df.select(
        "dataset",
        "key_level",
        "side",
        *NAME_KEY_COLUMNS,
        "n_rows",
        "n_spellings",
        "example_name",
    )


def publish_name_lists(formatted_zone: Zone, report_zone: Zone) -> None:
    """Write each dataset's distinct neighborhood spellings to ``<dataset>_names``, sorted ascending, nulls first."""

    def publish_names(dataset: str) -> None:
        names = formatted_zone[dataset].select("neighborhood").distinct()
        report_zone.publish(f"{dataset}_names", names.orderBy("neighborhood"))

    run_concurrently(formatted_zone.spark, publish_names, FORMATTED_DATASETS)


def diagnose_formatted_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the landed files, publish their spellings, and return the keys unmatched between feeds and lookups."""
    formatted_zone = format_stored_files(spark, data_dir, *FORMATTED_DATASETS)
    publish_name_lists(formatted_zone, Zone.named(spark, "name_lists"))
    return diagnose(formatted_zone)
