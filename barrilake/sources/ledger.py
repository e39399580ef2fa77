"""Cross-load deduplication that ingests each row exactly once, even if it is redelivered or arrives late."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    shiftright,
)

from barrilake.operators.grouping import get_latest_records
from barrilake.operators.joins import join_dimension
from barrilake.operators.reshape import union_all
from barrilake.operators.sizing import can_broadcast, materialize_if_large
from barrilake.schemas import ROW_ID_COLUMNS

_BLOCK_KEY_COLUMNS = ["source_file", "block"]
_ENTRY_SCHEMA = "source_file string, block bigint, items bigint, n_rows bigint"
# Above this many file names, the IN filter costs the scan more than it saves.
_MAX_FILES_IN_FILTER = 1_000


@dataclass(frozen=True)
class IngestionLedger:
    """Tracks the rows delivered in each numbered load. An entry is a bitmap for a ``block`` of 64 positions in a file.

    The ledger does not commit loads itself. The caller that stores the rows commits a load by advancing to the next
    load number; until then, a retry overwrites that load's entries.
    """

    spark: SparkSession
    path: str

    def record(self, df: DataFrame, load_no: int) -> DataFrame:
        """Write the ledger entries for ``df`` under ``load_no`` and return them."""
        partition_path = f"{self.path}/load_no={load_no}"
        item_bitmap = bit_or(expr("shiftleft(1L, int(item_no & 63))"))
        entries_df = (
            _with_block_index(df)
            .groupBy(*_BLOCK_KEY_COLUMNS)
            .agg(item_bitmap.alias("items"), count("*").alias("n_rows"))
        )
        entries_df.write.parquet(partition_path, mode="overwrite")
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(partition_path)

    def admit(self, batch_df: DataFrame, load_no: int) -> DataFrame:
        """Record a batch and return its deduplicated rows, excluding any seen in a load with a lower number.

        Nearly all blocks arrive once and complete. Only files with blocks that may contain duplicates are re-read,
        and only those blocks' rows are shuffled, unless there are too many such blocks to broadcast.
        """
        batch_entries_df = self.record(batch_df, load_no)
        prior_entries_df = self._earlier_entries(batch_entries_df, load_no)
        duplicate_entries_df = batch_entries_df.filter(
            col("n_rows") > bit_count("items")
        )
        candidate_blocks_df = materialize_if_large(
            union_all([prior_entries_df, duplicate_entries_df]).select(
                *_BLOCK_KEY_COLUMNS
            )
        )
        if not can_broadcast(candidate_blocks_df):
            return _deduplicate_against_ledger(batch_df, prior_entries_df)
        file_names = [
            name
            for (name,) in candidate_blocks_df.select("source_file")
            .distinct()
            .take(_MAX_FILES_IN_FILTER + 1)
        ]
        if not file_names:
            return batch_df
        pruned_df = (
            batch_df.filter(col("source_file").isin(file_names))
            if len(file_names) <= _MAX_FILES_IN_FILTER
            else batch_df
        )
        new_rows_df = _with_block_index(batch_df).join(
            broadcast(candidate_blocks_df), _BLOCK_KEY_COLUMNS, "left_anti"
        )
        candidate_rows_df = _with_block_index(pruned_df).join(
            broadcast(candidate_blocks_df), _BLOCK_KEY_COLUMNS, "left_semi"
        )
        return union_all(
            [
                new_rows_df,
                _deduplicate_against_ledger(candidate_rows_df, prior_entries_df),
            ]
        ).select(*batch_df.columns)

    def _earlier_entries(self, batch_entries_df: DataFrame, load_no: int) -> DataFrame:
        """Return the entries that earlier loads recorded for the blocks in the current batch."""
        if load_no == 0:
            return batch_entries_df.limit(0)
        # File names start with their date, so a range filter lets the scan skip all but the recent loads.
        min_file, max_file = batch_entries_df.agg(
            F.min("source_file"), F.max("source_file")
        ).first()
        entries_df = self.spark.read.schema(f"{_ENTRY_SCHEMA}, load_no int").parquet(
            self.path
        )
        prior_entries_df = entries_df.filter(
            (col("load_no") < load_no) & col("source_file").between(min_file, max_file)
        )
        return materialize_if_large(
            join_dimension(
                prior_entries_df,
                batch_entries_df.select(*_BLOCK_KEY_COLUMNS),
                _BLOCK_KEY_COLUMNS,
                "left_semi",
            )
        )


def _with_block_index(df: DataFrame) -> DataFrame:
    return df.withColumn("block", shiftright("item_no", 6))


def _deduplicate_against_ledger(
    df: DataFrame, prior_entries_df: DataFrame
) -> DataFrame:
    """Deduplicate ``df`` and drop rows already in the ledger, using marker rows that take precedence over real ones."""
    set_bits_df = prior_entries_df.withColumn(
        "bit", explode(sequence(lit(0), lit(63)))
    ).filter(bit_get("items", "bit") == 1)
    item_no = col("block") * 64 + col("bit")
    markers_df = set_bits_df.select(
        "source_file", item_no.alias("item_no"), lit(True).alias("is_known")
    )
    return (
        get_latest_records(union_all([df, markers_df]), ROW_ID_COLUMNS, ["is_known"])
        .filter(isnull("is_known"))
        .drop("is_known")
    )
