"""Helpers that keep a multi-step operator's peak disk usage close to that of its largest step."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from barrilake.sources.scratch import create_scratch_directory, scratch_scope

# Let Spark delete an action's shuffle files as soon as it finishes, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark settings to the actions run inside the block, and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to write its result to shared scratch and clean up its intermediate tables and shuffle files."""

    @wraps(operator)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_directory(spark, 'result')}/rows"
        with scratch_scope(), session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            result_df = operator(df, *args, **kwargs)
            result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper
