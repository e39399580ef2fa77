"""Helpers for creating a Spark session and running independent actions on it concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Whole-stage codegen fuses all listing fields into one method, which is several times slower until JIT-compiled.
    "spark.sql.codegen.maxFields": "30",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library itself works with any session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], datasets: Iterable[str]
) -> dict[str, Result]:
    """Run ``action`` concurrently for a few independent datasets, so that small ones do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(inheritable_thread_target(spark)(action), dataset)
            for dataset in datasets
        }
        return {dataset: future.result() for dataset, future in futures.items()}
