"""Tests for the basic operators: reshaping, validation, deduplication, series, profiling and regression."""

import math

import pytest
from pyspark.sql.functions import col, count, lit

from barrilake.operators import profiling, screening
from barrilake.operators.grouping import get_latest_records, get_latest_with_aggregates
from barrilake.operators.regression import LinearModel, fit_logistic, fit_ridge
from barrilake.operators.reshape import (
    ColumnMapping,
    flatten,
    standardize_columns,
    union_all,
)
from barrilake.sources.tables import create_local_dataframe
from barrilake.sources.zones import Zone
from tests.support import get_query_plan, rows


def test_standardize_columns_renames_casts_and_reorders(spark):
    raw_df = create_local_dataframe(
        spark,
        [("-", 2**31, "a"), ("84.5", 7, "b")],
        "`Índex = 1.0` string, n bigint, note string",
    )
    typed_df = standardize_columns(
        raw_df,
        [
            ColumnMapping("n", "count", "int"),
            ColumnMapping("Índex = 1.0", "index", "double"),
        ],
        ["note"],
    )
    assert typed_df.dtypes == [
        ("count", "int"),
        ("index", "double"),
        ("note", "string"),
    ]
    assert rows(typed_df) == [(None, None, "a"), (7, 84.5, "b")]


def test_union_and_flatten_fill_missing_fields_with_null(spark):
    deep_df = spark.sql("SELECT struct(struct(1 AS c) AS b) AS a")
    shallow_df = spark.sql("SELECT struct(true AS d) AS a")
    flat_df = flatten(union_all([deep_df, shallow_df, spark.sql("SELECT 2 AS e")]))
    assert flat_df.columns == ["a_b_c", "a_d", "e"]
    assert rows(flat_df) == [(None, None, 2), (None, True, None), (1, None, None)]


def test_each_row_is_valid_or_rejected_by_first_failed_rule(spark):
    names_df = create_local_dataframe(
        spark,
        [("in", "a"), ("in", "?"), ("in", None), (None, None)],
        "town string, name string",
    )
    rules = [
        screening.equals("town", "in", "elsewhere"),
        screening.is_present("name", "missing"),
        screening.is_not_placeholder("name", "?", "unknown"),
    ]
    assert rows(screening.filter_valid_rows(names_df, rules)) == [("in", "a")]
    assert [
        row[-1] for row in rows(screening.filter_rejected_rows(names_df, rules))
    ] == ["elsewhere", "missing", "unknown"]


def test_get_latest_records_preserves_nulls_and_deduplicates_before_shuffle(spark):
    versions_df = create_local_dataframe(
        spark,
        [("a", 1, 5), ("a", 2, None), (None, 1, 7)],
        "code string, day int, price int",
    )
    assert rows(get_latest_records(versions_df, ["code"], ["day"])) == [
        (None, 1, 7),
        ("a", 2, None),
    ]
    assert rows(
        get_latest_with_aggregates(versions_df, ["code"], ["day"], n=count("*"))
    ) == [(None, 1, 7, 1), ("a", 2, None, 2)]
    assert "row_number(), 1, Partial" in get_query_plan(
        get_latest_records(versions_df, ["code"], ["day"])
    )


def test_profile_counts_nan_as_null_and_distinguishes_large_integers(spark):
    values = [(0.0, 2**60, ""), (-0.0, 2**60 + 1, None), (math.nan, None, " ")]
    df = create_local_dataframe(spark, values, "a double, b bigint, c string")
    expected = [
        ("a", "double", 3, 1, 1),
        ("b", "bigint", 3, 1, 2),
        ("c", "string", 3, 1, 2),
    ]
    assert rows(profiling.profile(df)) == expected
    assert rows(profiling.approx_profile(df)) == [
        ("a", 3, 1, 1),
        ("b", 3, 1, 2),
        ("c", 3, 1, 2),
    ]


def test_first_distinct_values_finds_values_beyond_leading_rows(spark):
    rare_expr = "CASE id WHEN 70 THEN 'z' WHEN 80 THEN NULL WHEN 90 THEN 'b' ELSE 'a' END AS rare"
    df = spark.range(100).selectExpr(
        "id", "-id AS common", rare_expr, "if(id = 99, double('NaN'), NULL) AS blank"
    )
    samples = rows(profiling.first_distinct_values(df, ["id"], n_values=3, lead_rows=5))
    assert [(name, text or str(number)) for name, _, text, number in samples] == [
        *[("blank", "None"), ("blank", "nan")],
        *[("common", "0.0"), ("common", "-1.0"), ("common", "-2.0")],
        *[("rare", "a"), ("rare", "z"), ("rare", "None")],
    ]


def test_ridge_splits_weight_across_collinear_features_and_round_trips(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "double(id) AS x", "double(id) AS twin", "4D AS constant"
    )
    model = fit_ridge(df, df.columns, 3 + 2 * col("x"), penalty=1e-4)
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [3, 1, 1, 0], abs=1e-4
    )
    model.save(Zone(spark, str(tmp_path)), "line")
    assert LinearModel.load(Zone(spark, str(tmp_path)), "line") == model


def test_models_handle_empty_and_single_class_training_data(spark):
    df = spark.range(8).selectExpr("double(id) AS x")
    untrained_model = fit_ridge(df.limit(0), ["x"], col("x"), penalty=1.0)
    single_class_model = fit_logistic(df, ["x"], lit(True))
    assert tuple(
        df.select(
            untrained_model.prediction(), single_class_model.probability()
        ).first()
    ) == (None, pytest.approx(0.9))
