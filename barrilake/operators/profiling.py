"""Column-level profiling for any table. Structs are flattened into their fields, with dot-separated names."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from barrilake.functions.columns import ColumnOrName, is_true
from barrilake.operators.reshape import LeafField, leaves, union_all

_FLOAT_TYPES = ("float", "double")
_INTEGER_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")
_SAMPLE_VALUE_TYPES = {"text_value": "string", "number_value": "double"}

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def distinct_sketch(column: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values, hashed first so that empty strings are counted."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_PRECISION)


def _nan_to_null(leaf: LeafField) -> Column:
    """Return the field's value with NaN replaced by null."""
    return (
        nanvl(leaf.selector, lit(None))
        if leaf.kind in _FLOAT_TYPES
        else col(leaf.selector)
    )


def _unpivot_values(
    values: Iterable[Mapping[str, Column]], output_types: Mapping[str, str]
) -> Column:
    """Unpivot a row into one row per value, indexed by ``column_no``.

    Values differ in type, so each one specifies which columns of ``output_types`` it populates. The rest are null.
    """
    typed_nulls = {name: lit(None).cast(dtype) for name, dtype in output_types.items()}
    rows = [
        [
            lit(column_no),
            *(
                exprs[name].cast(dtype) if name in exprs else typed_nulls[name]
                for name, dtype in output_types.items()
            ),
        ]
        for column_no, exprs in enumerate(values)
    ]
    return stack(lit(len(rows)), *(expr for row in rows for expr in row)).alias(
        "column_no", *output_types
    )


def _lookup_by_column_no(labels: Iterable[str]) -> Column:
    return lit(list(labels))[col("column_no")]


def _to_lossless_value(leaf: LeafField) -> dict[str, Column]:
    """Map the field to a typed output column that avoids both rounding and number-to-string conversion."""
    if leaf.kind == "date":
        return {"whole": unix_date(leaf.selector)}
    if leaf.kind == "timestamp":
        return {"whole": unix_micros(leaf.selector)}
    if leaf.kind in _FLOAT_TYPES:
        return {"real": _nan_to_null(leaf)}
    return {"whole" if leaf.kind in _INTEGER_TYPES else "text": col(leaf.selector)}


def _value_counts(df: DataFrame, fields: Sequence[LeafField]) -> DataFrame:
    unpivoted_df = df.select(
        _unpivot_values(
            map(_to_lossless_value, fields),
            {"text": "string", "whole": "bigint", "real": "double"},
        )
    )
    is_null = isnull("text") & isnull("whole") & isnull("real")
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .select("column_no", "count", is_null.alias("is_null"))
    )


def _boolean_value_counts(
    df: DataFrame, boolean_fields: Sequence[LeafField], first_column_no: int
) -> DataFrame:
    """Compute ``_value_counts`` for boolean columns without unpivoting, as they have only three possible values."""
    count_exprs = (
        struct(
            lit(column_no),
            count_if(col(leaf.selector).eqNullSafe(value)),
            lit(value is None),
        )
        for column_no, leaf in enumerate(boolean_fields, first_column_no)
        for value in (True, False, None)
    )
    counts_df = df.agg(array(*count_exprs).alias("counts")).select(inline("counts"))
    return counts_df.toDF("column_no", "count", "is_null").filter(col("count") > 0)


def profile(df: DataFrame) -> DataFrame:
    """Return ``data_type``, ``n_rows``, ``n_null`` and the exact ``n_distinct`` for each column.

    NaN is treated as null, and nulls are excluded from ``n_distinct``. Each column is read once. Rows are unpivoted
    and grouped by value, so the work is partitioned by value.
    """
    boolean_fields = [leaf for leaf in leaves(df.schema) if leaf.kind == "boolean"]
    other_fields = [leaf for leaf in leaves(df.schema) if leaf not in boolean_fields]
    count_dfs = [_value_counts(df, other_fields)] if other_fields else []
    count_dfs += (
        [_boolean_value_counts(df, boolean_fields, len(other_fields))]
        if boolean_fields
        else []
    )
    fields = [*other_fields, *boolean_fields]

    # Add a zero-count row per column so that an empty table still gets an all-zero profile.
    zero_counts_df = df.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) AS column_no", "0L AS count"
    )
    by_column = union_all([*count_dfs, zero_counts_df]).groupBy("column_no")
    return by_column.agg(
        _lookup_by_column_no(leaf.name for leaf in fields).alias("column_name"),
        _lookup_by_column_no(leaf.kind for leaf in fields).alias("data_type"),
        F.sum("count").alias("n_rows"),
        F.sum(when(col("is_null"), col("count")).otherwise(0)).alias("n_null"),
        count_if(~col("is_null")).alias("n_distinct"),
    ).drop("column_no")


def approx_profile(df: DataFrame) -> DataFrame:
    """Return ``approx_distinct`` and exact ``n_rows`` and ``n_null`` per column. Only sketches and counts are shuffled."""
    n_rows = count("*")

    def build_stats(leaf: LeafField) -> list[Column]:
        value = _nan_to_null(leaf)
        return [
            lit(leaf.name),
            n_rows,
            count_if(isnull(value)),
            hll_sketch_estimate(distinct_sketch(value)),
        ]

    stats_df = df.agg(
        array(*(struct(*build_stats(leaf)) for leaf in leaves(df.schema))).alias(
            "summaries"
        )
    )
    return stats_df.select(inline("summaries")).toDF(
        "column_name", "n_rows", "n_null", "approx_distinct"
    )


def _unpivot_new_samples(
    df: DataFrame,
    known_samples: Mapping[LeafField, Sequence[dict]],
    order: Sequence[str],
) -> DataFrame:
    """Unpivot the columns in ``known_samples``, excluding values already sampled for that column."""

    def build_sample_exprs(leaf: LeafField) -> dict[str, Column]:
        output_col = (
            "number_value"
            if leaf.kind in _FLOAT_TYPES + _INTEGER_TYPES
            else "text_value"
        )
        value = col(leaf.selector).cast(_SAMPLE_VALUE_TYPES[output_col])
        known_values = [sample[output_col] for sample in known_samples[leaf]]
        is_known = (
            when(value.isNull(), None in known_values).otherwise(
                value.isin(known_values)
            )
            if known_values
            else lit(False)
        )
        return {output_col: value, "is_known": is_known}

    unpivoted_df = df.select(
        _unpivot_values(
            map(build_sample_exprs, known_samples),
            {**_SAMPLE_VALUE_TYPES, "is_known": "boolean"},
        ),
        *order
    )
    column_name = _lookup_by_column_no(leaf.name for leaf in known_samples).alias(
        "column_name"
    )
    return unpivoted_df.filter(~is_true("is_known")).select(
        column_name, *_SAMPLE_VALUE_TYPES, *order
    )


def _select_first_distinct(
    unpivoted_df: DataFrame, order: Sequence[str], n_values: int
) -> DataFrame:
    """Return each column's first distinct values, with ``sample_no`` and the ``order`` key of their first occurrence."""
    value_cols = ["column_name", *_SAMPLE_VALUE_TYPES]
    if order:
        # A numeric min uses hash aggregation, which leaves few rows for the sort aggregation that a struct min needs.
        *leading_order_cols, last_order_col = order
        preaggregated_df = unpivoted_df.groupBy(*value_cols, *leading_order_cols).agg(
            F.min(last_order_col).alias(last_order_col)
        )
        distinct_df = (
            preaggregated_df.groupBy(*value_cols)
            .agg(F.min(struct(*order)).alias("first"))
            .select(*value_cols, "first.*")
        )
    else:
        distinct_df = unpivoted_df.distinct()
    sample_no = row_number().over(
        Window.partitionBy("column_name").orderBy(*(order or _SAMPLE_VALUE_TYPES))
    )
    return distinct_df.withColumn("sample_no", sample_no).filter(
        col("sample_no") <= n_values
    )


def _get_leading_rows(df: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` by ``order``. Finding the cutoff from one column avoids a full scan of a wide table."""
    primary_sort_col = col(order[0])
    cutoff = (
        df.select(primary_sort_col)
        .orderBy(primary_sort_col)
        .limit(n_rows)
        .agg(F.max(primary_sort_col))
        .first()[0]
    )
    return (
        df.filter(primary_sort_col.isNull() | (primary_sort_col <= cutoff))
        .orderBy(*order)
        .limit(n_rows)
    )


def first_distinct_values(
    df: DataFrame, order: Sequence[str] = (), n_values: int = 10, lead_rows: int = 1000
) -> DataFrame:
    """Return the first ``n_values`` distinct values of each column, including null.

    Values are ranked by first occurrence in ``order``, or ascending if no order is given. With an order, columns that
    have enough distinct values in the first ``lead_rows`` rows need no further scan. For the rest, the full table is
    scanned for unseen values. The result is exact, and high-cardinality text columns are never shuffled in full.
    """
    empty_samples = {leaf: [] for leaf in leaves(df.schema) if leaf.name not in order}
    unpivoted_df = _unpivot_new_samples(
        _get_leading_rows(df, order, lead_rows) if order else df, empty_samples, order
    )
    if order:
        initial_samples = _select_first_distinct(
            unpivoted_df, order, n_values
        ).toArrow()
        known_samples = {
            leaf: initial_samples.filter(
                pc.field("column_name") == leaf.name
            ).to_pylist()
            for leaf in empty_samples
        }
        incomplete_samples = {
            leaf: samples
            for leaf, samples in known_samples.items()
            if len(samples) < n_values
        }
        full_scan_dfs = (
            [_unpivot_new_samples(df, incomplete_samples, order)]
            if incomplete_samples
            else []
        )
        unpivoted_df = union_all(
            [df.sparkSession.createDataFrame(initial_samples), *full_scan_dfs]
        )
    return _select_first_distinct(unpivoted_df, order, n_values).select(
        "column_name", "sample_no", *_SAMPLE_VALUE_TYPES
    )


def smallest_distinct_values(df: DataFrame, column: str, n_values: int) -> DataFrame:
    """Return a column's ``n_values`` smallest distinct values as ``value``, null first, numbered by ``list_no``."""
    smallest_df = (
        df.select(col(column).alias("value"))
        .distinct()
        .orderBy("value")
        .limit(n_values)
    )
    # Wrap values in a struct because collect_list drops nulls.
    collected_df = smallest_df.agg(
        sort_array(collect_list(struct("value"))).alias("entries")
    )
    indexed_df = collected_df.select(posexplode("entries").alias("position", "entry"))
    return indexed_df.select((col("position") + 1).alias("list_no"), "entry.value")
