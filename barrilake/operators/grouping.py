"""Per-key operations. Rows are reduced map-side, so each task shuffles only a few rows even for a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct

from barrilake.functions.columns import ColumnOrName, named
from barrilake.operators.joins import join_dimension
from barrilake.sources.scratch import materialize


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies this window group limit both before and after the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by the ``order`` columns. The row is kept intact, including its nulls."""
    return top_n_per_key(df, keys, [desc(name) for name in order], 1)


def get_latest_with_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregations: Column
) -> DataFrame:
    """Return the latest record per key, plus ``aggregations`` over all rows of that key.

    An aggregation replaces any column of the same name.
    """
    value_columns = [
        name for name in df.columns if name not in (*keys, *order, *aggregations)
    ]
    latest_record = F.max(struct(*order, *value_columns)).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(latest_record, *named(aggregations))
        .select(*keys, "_last.*", *aggregations)
    )


def find_large_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows, materialized as a ``_key`` struct for null-safe joins."""
    group_sizes_df = df.groupBy(*keys).agg(count("*").alias("_n_rows"))
    return materialize(
        group_sizes_df.filter(col("_n_rows") > max_rows).select(
            struct(*keys).alias("_key")
        )
    )


def split_by_group_size(
    df: DataFrame, large_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (small groups, large groups), so that each can be processed with a different strategy.

    ``large_keys_df`` is the output of ``find_large_groups``.
    """
    keyed_df = df.withColumn(
        "_key", struct(*large_keys_df.schema["_key"].dataType.names)
    )
    small_df, large_df = (
        join_dimension(keyed_df, large_keys_df, ["_key"], how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    return small_df, large_df
