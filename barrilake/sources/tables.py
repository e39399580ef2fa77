"""Readers for the source tables: three archives, three landed-file logs, two lookups and their pending edits."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barrilake.operators.sizing import repartition_if_small
from barrilake.schemas import TABLE_SCHEMAS

# By default, the file stream source ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"
BYTES_PER_BATCH = 2**38


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, ordered: bool = False
) -> DataFrame:
    """Stream the Parquet files added under ``path``, splitting any backlog into size-limited micro-batches.

    File modification times do not reflect row arrival order. With ``ordered=True``, all pending files are therefore
    read as one micro-batch that the job must sort itself, and the upstream producer controls the batch size.
    """
    rate_limit_options = {} if ordered else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    reader = spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, **rate_limit_options
    )
    return reader.schema(schema).parquet(path)


@dataclass(frozen=True)
class TableReader:
    """``Tables(spark, folder)["listings"]`` scans ``<folder>/listings.parquet`` with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def pick(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}

    def for_rewrite(self, archive_name: str) -> DataFrame:
        """Read an archive table for a full rewrite, repartitioning it if it is too small to use all cores."""
        return repartition_if_small(self[archive_name], "source_file")

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream of its existing files and any files added later."""
        # A plain path must be a directory, whereas a glob pattern also matches a single-file table.
        return stream_parquet(
            self.spark, f"{self.folder}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
        )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model coefficients, without using a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_local_dataframe(spark, [], schema)
