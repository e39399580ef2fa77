"""Price drop alerts from the raw listings stream, which must be processed in arrival order.

Each listing's last price is stored in a Parquet table instead of a stateful operator. This lets each micro-batch be
partially aggregated before the shuffle, so a hot property code causes no task skew, and avoids per-listing Python calls.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, lead, struct
from pyspark.sql.streaming import DataStreamWriter

from barrilake.functions.columns import is_positive, is_true
from barrilake.operators.grouping import get_latest_records
from barrilake.operators.reshape import union_all
from barrilake.plans.market.adverts import has_property_code
from barrilake.schemas import ARRIVAL_ORDER
from barrilake.sources.scratch import (
    materialize,
    resolve_output_directory,
    scratch_scope,
)
from barrilake.sources.stores import MergedTable
from barrilake.sources.tables import TableReader
from barrilake.streaming.running import (
    replay_in_arrival_order,
    create_checkpointed_writer,
)

OBSERVATION_COLUMNS = ["property_code", "snapshot_date", "price"]


def get_in_order_observations(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Drop out-of-order observations and add the previous accepted date and price to each remaining row.

    A row of ``batch_df`` is accepted if its snapshot date is later than that of every earlier arrival for the listing.
    ``state_df`` holds each listing's last accepted observation from previous batches and is included in the result.
    Only the first arrival per day can be accepted, so the batch is reduced to one row per listing and day before the
    window functions run.
    """
    first_arrivals_df = batch_df.groupBy("property_code", "snapshot_date").agg(
        F.min(struct(*ARRIVAL_ORDER, "price")).alias("arrival")
    )
    # State rows have a null arrival, so they sort first.
    observations_df = union_all(
        [first_arrivals_df.select("*", "arrival.price"), state_df]
    )
    arrival_window = Window.partitionBy("property_code").orderBy("arrival")
    max_prior_date = F.max("snapshot_date").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = observations_df.withColumn(
        "is_overtaken", is_true(max_prior_date >= col("snapshot_date"))
    )
    return flagged_df.filter(~col("is_overtaken")).select(
        *OBSERVATION_COLUMNS,
        lag("snapshot_date").over(arrival_window).alias("previous_date"),
        lag("price").over(arrival_window).alias("previous_price"),
        (
            isnotnull("arrival") & isnull(lead("snapshot_date").over(arrival_window))
        ).alias("is_new_last"),
    )


def _get_latest_observations(sightings: DataFrame) -> DataFrame:
    return get_latest_records(sightings, ["property_code"], ["snapshot_date"])


def alert_on_price_drops(listings: DataFrame, output: str) -> DataStreamWriter:
    """Append observations priced below the listing's last known price to ``<output>/alerts``.

    ``listings`` must be read with ``ordered=True``. Each micro-batch writes its alerts to its own partition and then
    commits the updated last prices under its batch ID, so retrying a batch is idempotent.
    """
    priced_df = listings.filter(has_property_code() & is_positive("price")).select(
        *OBSERVATION_COLUMNS, *ARRIVAL_ORDER
    )
    last_prices = MergedTable(
        listings.sparkSession,
        f"{output}/last_prices",
        ["property_code"],
        _get_latest_observations,
    )
    last_prices.create(priced_df.select(*OBSERVATION_COLUMNS).schema)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= last_prices.version:
            return
        state_df = last_prices.look_up(batch_df.select("property_code").distinct())
        accepted_df = materialize(get_in_order_observations(state_df, batch_df))
        price_drops_df = accepted_df.filter(col("price") < col("previous_price")).drop(
            "is_new_last"
        )
        price_drops_df.write.parquet(
            f"{output}/alerts/batch_id={batch_id}", mode="overwrite"
        )
        last_prices.merge(
            accepted_df.filter(col("is_new_last")).select(*OBSERVATION_COLUMNS),
            version=batch_id,
        )

    return create_checkpointed_writer(priced_df, output).foreachBatch(process_batch)


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listings in arrival order and return an alert for each drop below a listing's last known price."""
    observations_df = TableReader(spark, data_dir)["listings"].select(
        *OBSERVATION_COLUMNS, *ARRIVAL_ORDER
    )
    output = resolve_output_directory(spark, "live_price_drops")
    replay_in_arrival_order(
        observations_df,
        f"{output}/inbox",
        lambda stream_df: alert_on_price_drops(stream_df, output),
    )
    return spark.read.parquet(f"{output}/alerts").drop("batch_id")
