"""Data lake zones: directories of named Parquet datasets, each overwritten in full on write."""

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from barrilake.sources import filesystem
from barrilake.sources.scratch import resolve_output_directory

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_RECEIPT"


class IncompleteDatasetError(RuntimeError):
    """Raised when a dataset is missing or its write was interrupted."""


@dataclass(frozen=True)
class Zone:
    """A directory of datasets, each finalized with a commit marker that records its schema and run ID.

    A job restarted with the same ``run_id`` skips the datasets that run already committed. By default, each run gets
    a new ID.
    """

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Zone":
        """Create a zone rooted at the directory that ``resolve_output_directory`` returns for ``name``."""
        return cls(spark, resolve_output_directory(spark, name))

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}.parquet"

    def publish(
        self,
        dataset: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        counters: Sequence[Observation] = (),
    ) -> DataFrame:
        """Overwrite ``dataset`` with ``df`` and return the stored data.

        Metrics from the ``counters`` observed on ``df`` are recorded in the commit marker.
        """
        path = self.path(dataset)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
        metrics = {
            name: value for counter in counters for name, value in counter.get.items()
        }
        commit_metadata = {
            "run_id": self.run_id,
            **metrics,
            "schema": df.schema.jsonValue(),
        }
        filesystem.write_text(
            self.spark, f"{path}/{COMMIT_MARKER}", json.dumps(commit_metadata)
        )
        logger.info("Published %s in run %s", path, self.run_id)
        return self.spark.read.schema(df.schema).parquet(path)

    def receipt(self, dataset: str) -> dict:
        """Return the metadata of the last committed write, or an empty dict if the marker is missing or truncated."""
        path = f"{self.path(dataset)}/{COMMIT_MARKER}"
        if not filesystem.exists(self.spark, path):
            return {}
        try:
            return json.loads(filesystem.read_text(self.spark, path))
        except json.JSONDecodeError:
            return {}

    def pending(self, datasets: Iterable[str]) -> list[str]:
        """Return the datasets that the current run has not published yet."""
        return [
            dataset
            for dataset in datasets
            if self.receipt(dataset).get("run_id") != self.run_id
        ]

    def __getitem__(self, dataset: str) -> DataFrame:
        """Read a dataset with a commit marker or Spark's ``_SUCCESS`` file, raising if it is missing or incomplete."""
        path = self.path(dataset)
        if commit_metadata := self.receipt(dataset):
            return self.spark.read.schema(
                StructType.fromJson(commit_metadata["schema"])
            ).parquet(path)
        if filesystem.exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        raise IncompleteDatasetError(
            f"{path} is missing or was not written to the end."
        )
