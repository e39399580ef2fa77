"""Helpers for running streaming jobs and replaying archived data through them.

A job takes a streaming DataFrame and an output directory, and returns a configured stream writer. The caller picks the
trigger: ``run_available_now`` for a scheduled run, or ``.trigger(processingTime=...).start()`` for a long-running query.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barrilake.sources.filesystem import ensure_directory
from barrilake.sources.replay import arrival_batches
from barrilake.sources.tables import stream_parquet


def create_checkpointed_writer(stream_df: DataFrame, output: str) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint alongside its output so the two stay consistent."""
    return stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_in_arrival_order(
    df: DataFrame, input_dir: str, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Write archived rows to ``input_dir`` in batches by arrival, resuming ``job`` from its checkpoint after each."""
    ensure_directory(df.sparkSession, input_dir)
    writer = job(stream_parquet(df.sparkSession, input_dir, df.schema, ordered=True))
    for batch_df in arrival_batches(df):
        batch_df.write.parquet(input_dir, mode="append")
        run_available_now(writer)
