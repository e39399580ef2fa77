"""Exact running totals, ranks and quantiles for groups of any size.

A window or ``percentile`` over a group sends the whole group to a single task. This module instead range-partitions
large groups into slices of about one task each, and combines only the slice totals to get each slice's offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from barrilake.functions.columns import named
from barrilake.operators.grouping import find_large_groups, split_by_group_size
from barrilake.operators.joins import join_dimension
from barrilake.sources.scratch import materialize

# Groups with at most this many values are sorted in memory.
MAX_UNSLICED_ROWS = 50_000


def compute_cumulative_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    weight: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group and distinct value of ``order``, with cumulative counts in ascending order.

    ``n_equal`` counts the rows with that value, ``n_below`` the rows with a smaller value and ``n_total`` all rows in
    the group. If a ``weight`` column is given, the counts are weighted by it. Ties are aggregated first, so a frequent
    value cannot skew a partition. ``extra_aggs`` are additional aggregates over the tied rows.
    """
    n_equal = F.sum(weight) if weight else count("*")
    value_counts_df = df.groupBy(*group_cols, *order).agg(
        n_equal.alias("n_equal"), *named(extra_aggs)
    )

    # Wrapping the group columns in a struct gives a join key that works with nulls and with no group columns.
    slice_key = {"_group": struct(lit(0), *group_cols), "_slice": spark_partition_id()}
    # Range boundaries are sampled, so materialize to ensure both reads below see the same partitions.
    partitioned_df = materialize(
        value_counts_df.repartitionByRange(*group_cols, *order).withColumns(slice_key)
    )

    group_window = Window.partitionBy("_group")
    slice_totals_df = partitioned_df.groupBy(*slice_key).agg(
        F.sum("n_equal").alias("n_slice")
    )
    offsets_df = slice_totals_df.select(
        *slice_key,
        (F.sum("n_slice").over(group_window.orderBy("_slice")) - col("n_slice")).alias(
            "n_before_slice"
        ),
        F.sum("n_slice").over(group_window).alias("n_total"),
    )
    cumulative_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    n_below = (
        col("n_before_slice")
        + F.sum("n_equal").over(cumulative_window)
        - col("n_equal")
    )
    return partitioned_df.join(offsets_df, list(slice_key)).select(
        *value_counts_df.columns, n_below.alias("n_below"), "n_total"
    )


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the counts from ``compute_cumulative_distribution`` to each row. Any kind of rank can be derived from them.

    The group and value columns must not contain nulls.
    """
    df = materialize(df)
    return join_dimension(
        df,
        compute_cumulative_distribution(df, group_cols, [value_col]),
        [*group_cols, value_col],
    )


def _interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def _quantiles_in_memory(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    def quantile(probability: float) -> Column:
        position = probability * (col("n_values") - 1)
        return _interpolate(
            col("_sorted")[floor(position)],
            col("_sorted")[ceil(position)],
            position % 1,
        )

    sorted_values_df = df.groupBy(*group_cols).agg(
        count("*").alias("n_values"),
        avg(value_col).alias("mean"),
        sort_array(collect_list(value_col)).alias("_sorted"),
    )
    return sorted_values_df.withColumns(
        {name: quantile(probability) for name, probability in probabilities.items()}
    ).drop("_sorted")


def _quantiles_by_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.max(when(col("n_below") <= position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = probability * (col("n_total") - 1)
        return _interpolate(
            value_at(floor(position)), value_at(ceil(position)), F.max(position % 1)
        )

    grouped = compute_cumulative_distribution(df, group_cols, [value_col]).groupBy(
        *group_cols
    )
    return grouped.agg(
        F.max("n_total").alias("n_values"),
        (F.sum(col(value_col) * col("n_equal")) / F.max("n_total")).alias("mean"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def compute_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    max_unsliced_rows: int = MAX_UNSLICED_ROWS,
) -> DataFrame:
    """Return ``n_values``, ``mean`` and exact, linearly interpolated quantiles at ``probabilities`` for each group.

    Small groups need a single shuffle; only large groups are range-partitioned. Finding the large groups takes an
    extra pass over ``df``, so materialize it if it is expensive to compute.
    """
    non_null_df = df.filter(isnotnull(value_col))
    if not group_cols:
        return _quantiles_by_slices(non_null_df, group_cols, value_col, probabilities)

    large_groups_df = find_large_groups(non_null_df, group_cols, max_unsliced_rows)
    if large_groups_df.isEmpty():
        return _quantiles_in_memory(non_null_df, group_cols, value_col, probabilities)
    small_group_rows_df, large_group_rows_df = split_by_group_size(
        non_null_df, large_groups_df
    )
    return _quantiles_in_memory(
        small_group_rows_df, group_cols, value_col, probabilities
    ).unionByName(
        _quantiles_by_slices(large_group_rows_df, group_cols, value_col, probabilities)
    )


def compute_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Return ``n_values`` and the exact median for each group. See ``compute_quantiles``."""
    return compute_quantiles(df, group_cols, value_col, {output_col: 0.5}).drop("mean")
