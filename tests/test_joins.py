import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from barrilake.operators.joins import join_dimension, salted_join
from barrilake.operators.matching import inner_join_size, unmatched_keys
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import create_local_dataframe
from tests.support import get_query_plan, rows


def skewed_facts(spark):
    """Build a fact table with many duplicate rows, where a third share one hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 50)
    return spark.range(0, 3000, 1, 24).select(
        key.alias("key"), (col("id") % 2).alias("value")
    )


def dimension(spark):
    return create_local_dataframe(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key int, label string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    fact_df = skewed_facts(cluster)
    dimension_df = dimension(cluster)
    assert rows(
        salted_join(fact_df, dimension_df, ["key"], how, rows_per_salt=40)
    ) == rows(fact_df.join(dimension_df, "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(cluster):
    joined_df = salted_join(
        skewed_facts(cluster), dimension(cluster), ["key"], rows_per_salt=40
    )
    partitions_per_key = dict(
        joined_df.select("key", spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
        .collect()
    )
    assert (
        partitions_per_key[0] >= 6
        and partitions_per_key[None] >= 6
        and partitions_per_key[1] == 1
    )


def test_salted_join_rejects_join_types_that_duplicate_dimension_rows(cluster):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed_facts(cluster), dimension(cluster), ["key"], "full")


def test_only_small_dimensions_are_broadcast(spark, cluster):
    assert "_salt" not in get_query_plan(
        join_dimension(skewed_facts(spark), dimension(spark), ["key"])
    )
    assert "SortMergeJoin" in get_query_plan(
        join_dimension(skewed_facts(cluster), dimension(cluster), ["key"])
    )


def test_large_compressible_dimension_is_not_broadcast(spark):
    compressible_df = materialize(
        spark.range(10_000_000).selectExpr("0 AS key", "'a' AS label")
    )
    assert "SortMergeJoin" in get_query_plan(
        join_dimension(skewed_facts(spark), compressible_df, ["key"])
    )


@pytest.mark.parametrize(
    "value",
    [
        "array_repeat(struct(1, 2.0), 1000)",
        "repeat('a', 20000)",
        "map(1, struct(repeat('a', 20000)))",
    ],
)
def test_dimension_with_few_wide_rows_is_not_broadcast(spark, value):
    wide_df = materialize(
        spark.range(1000).selectExpr("id AS key", f"{value} AS figures")
    )
    assert "SortMergeJoin" in get_query_plan(
        join_dimension(skewed_facts(spark), wide_df, ["key"])
    )
    assert "SortMergeJoin" not in get_query_plan(
        join_dimension(skewed_facts(spark), wide_df.filter("key < 9"), ["key"])
    )


def test_match_reports_treat_null_keys_as_unmatched(spark):
    feed_df = create_local_dataframe(spark, zip([0, 0, 0, 2, None]), "key int")
    assert rows(inner_join_size(feed_df, dimension(spark), ["key"])) == [(6,)]
    assert rows(unmatched_keys(feed_df, dimension(spark), ["key"])) == [
        ("feed_only", None, 1),
        ("feed_only", 2, 1),
        ("lookup_only", None, 1),
        ("lookup_only", 1, 1),
        ("lookup_only", 99, 1),
    ]
