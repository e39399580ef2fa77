"""Size-based decisions on broadcasting, materializing and partitioning DataFrames.

PySpark does not expose a plan's size estimate or config values in bytes, so this module reads them from the
underlying JVM objects. For a file scan, the estimate is the actual size of the files.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from barrilake.sources.scratch import materialize

# Task sizes vary, so each core needs several tasks to stay busy until the stage finishes.
_TASKS_PER_CORE = 3
# Rewriting this much Parquet data outweighs the overhead of launching a task.
_MIN_BYTES_PER_TASK = 2**19
# Minimum size of a row in a broadcast table, regardless of its compression on disk.
_MIN_ROW_BYTES = 32
_FIXED_VALUE_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _is_estimate_broadcastable(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def _uncompressed_size_bytes(value: Column, data_type: DataType) -> Column:
    """Return the uncompressed size of a value in bytes, including nested data."""
    zero = lit(0).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _uncompressed_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _uncompressed_size_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            zero,
            lambda acc, element: acc
            + _uncompressed_size_bytes(element, data_type.elementType),
        )
        return coalesce(array_bytes, zero)
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), zero)
    return lit(_FIXED_VALUE_BYTES)


def can_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``, both as estimated and once unpacked."""
    if not _is_estimate_broadcastable(df):
        return False
    renamed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    row_bytes = greatest(
        _uncompressed_size_bytes(struct(*renamed_df.columns), renamed_df.schema),
        lit(_MIN_ROW_BYTES),
    )
    return (renamed_df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_sql_conf(
        df
    ).autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its estimated size is too large to broadcast. Spark greatly overestimates join output."""
    return df if _is_estimate_broadcastable(df) else materialize(df)


def coalesce_small_files(scan_df: DataFrame) -> DataFrame:
    """Coalesce a file scan into full-size partitions, keeping enough of them to use every core.

    Spark packs at most 32 files into a task, however small they are, and each task writes its own output file.
    """
    n_full_partitions = math.ceil(
        estimate_size_bytes(scan_df) / _get_sql_conf(scan_df).filesMaxPartitionBytes()
    )
    return scan_df.coalesce(
        max(
            n_full_partitions,
            _TASKS_PER_CORE * scan_df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small input that Spark would otherwise rewrite on one or two cores. Large inputs are not shuffled."""
    size_bytes = estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_scan_tasks = math.ceil(
        size_bytes / max(_get_sql_conf(df).filesOpenCostInBytes(), 1)
    )
    n_target_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, n_cores)
    return (
        df.repartition(n_target_partitions, partition_key)
        if n_target_partitions > 2 * n_scan_tasks
        else df
    )
