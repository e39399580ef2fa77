"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barrilake.sources.filesystem import ManagedDirectory

OUTPUT_DIR_CONFIG_KEY = "spark.barrilake.output.dir"

_scoped_directories: ContextVar[list[ManagedDirectory]] = ContextVar(
    "scratch folders of the open scope"
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def create_scratch_directory(spark: SparkSession, label: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/barrilake-{label}-{uuid.uuid4().hex}"
    directory = ManagedDirectory(spark, path)
    directory.remove_when_the_application_ends()
    _scoped_directories.get([]).append(directory)
    return path


def resolve_output_directory(spark: SparkSession, name: str) -> str:
    """Return the output directory for the zone or table ``name``.

    The directory is under the path configured by ``OUTPUT_DIR_CONFIG_KEY``, or is a new scratch directory if unset.
    """
    root = spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None)
    return (
        f"{root.rstrip('/')}/{name}" if root else create_scratch_directory(spark, name)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, so long-running jobs do not accumulate them."""
    directories: list[ManagedDirectory] = []
    token = _scoped_directories.set(directories)
    try:
        yield
    finally:
        _scoped_directories.reset(token)
        for directory in directories:
            directory.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Like a reliable checkpoint, this truncates the lineage and survives executor loss. Parquet also provides size
    statistics and lets each reader prune columns.
    """
    spark = df.sparkSession
    path = f"{create_scratch_directory(spark, 'stage')}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
