"""Test that retrying tasks that fail after emitting their rows (e.g. on executor loss) produces no duplicates."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from barrilake.operators.joins import salted_join
from tests.support import rows


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_salted_join_produces_no_duplicates_on_task_retry(cluster):
    fact_df = cluster.range(0, 600, 1, 4).selectExpr("id % 3 AS key")
    dimension_df = cluster.range(2).toDF("key")
    joined_df = salted_join(
        inject_task_failure(fact_df), dimension_df, ["key"], "inner", rows_per_salt=20
    )
    assert rows(joined_df.groupBy("key").count()) == [(0, 200), (1, 200)]
