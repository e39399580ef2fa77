"""Join key match statistics for a feed and a lookup table. Both sides are aggregated per key to avoid join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from barrilake.functions.columns import all_not_null


def _count_rows_per_key(
    feed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key found on either side, with its row counts ``n_feed`` and ``n_lookup``."""
    feed_weight = col(weight) if weight else lit(1)
    union_df = feed_df.select(
        *keys, feed_weight.alias("n_feed"), lit(0).alias("n_lookup")
    ).unionByName(
        lookup_df.select(*keys, lit(0).alias("n_feed"), lit(1).alias("n_lookup"))
    )
    return union_df.groupBy(*keys).agg(
        F.sum("n_feed").alias("n_feed"), F.sum("n_lookup").alias("n_lookup")
    )


def inner_join_size(
    feed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single row with ``rows_matched``, the number of rows an inner join on ``keys`` would produce."""
    counts_df = _count_rows_per_key(feed_df, lookup_df, keys).filter(
        all_not_null(*keys)
    )
    return counts_df.agg(
        coalesce(F.sum(col("n_feed") * col("n_lookup")), lit(0)).alias("rows_matched")
    )


def unmatched_keys(
    feed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute both anti joins in one shuffle: ``side`` (``feed_only`` or ``lookup_only``), the key and its ``n_rows``.

    A key containing a null never matches, so it is reported for each side it appears on. If the feed is
    pre-aggregated, ``weight`` names its row count column.
    """
    side_counts_df = _count_rows_per_key(feed_df, lookup_df, keys, weight).selectExpr(
        *keys,
        "stack(2, 'feed_only', n_feed, n_lookup, 'lookup_only', n_lookup, n_feed) AS (side, n_rows, n_other)"
    )
    has_match = (col("n_other") > 0) & all_not_null(*keys)
    return side_counts_df.filter((col("n_rows") > 0) & ~has_match).select(
        "side", *keys, "n_rows"
    )
