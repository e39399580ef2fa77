"""Track listings across snapshots.

Observations are deduplicated to one row per listing and day or month before any window function runs, so window
partition size is bounded by the date range even when the data is heavily skewed toward one property code.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    ln,
    sequence,
    when,
)

from barrilake.functions.columns import is_positive, is_true
from barrilake.functions.dates import month_number_of, month_start
from barrilake.operators.grouping import get_latest_records
from barrilake.operators.series import fill_gaps
from barrilake.plans.market.adverts import has_property_code, get_latest_per_month
from barrilake.plans.places.directory import has_place, resolve_places
from barrilake.schemas import ROW_ID_COLUMNS, SNAPSHOT_ORDER
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import TableReader
from barrilake.sources.zones import Zone


def build_price_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per listing and price version. Each day's last row determines its price."""
    priced_listings = listings.filter(
        has_property_code() & is_positive("price")
    ).select("property_code", "price", *SNAPSHOT_ORDER)
    daily_prices = get_latest_records(
        priced_listings, ["property_code", "snapshot_date"], ROW_ID_COLUMNS
    )

    date_window = Window.partitionBy("property_code").orderBy("snapshot_date")
    versions = (
        daily_prices.withColumn(
            "is_change", col("price") != lag("price").over(date_window)
        )
        .withColumn(
            "version_no", count_if("is_change").over(date_window).cast("int") + 1
        )
        .groupBy("property_code", "version_no", "price")
        .agg(
            F.min("snapshot_date").alias("valid_from"), count("*").alias("n_days_seen")
        )
    )
    version_window = Window.partitionBy("property_code").orderBy("version_no")
    return versions.select(
        "property_code",
        "version_no",
        "price",
        lag("price").over(version_window).alias("previous_price"),
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        "n_days_seen",
    )


def sessionize_listings(listings: DataFrame, max_gap_days: int = 45) -> DataFrame:
    """Group each listing's observations into on-market sessions. A gap longer than ``max_gap_days`` starts a new session."""
    listing_dates = (
        listings.filter(has_property_code())
        .select("property_code", "snapshot_date")
        .distinct()
    )
    date_window = Window.partitionBy("property_code").orderBy("snapshot_date")
    first_seen = F.min("snapshot_date")
    last_seen = F.max("snapshot_date")
    sessions = (
        listing_dates.withColumn(
            "gap_days",
            datediff("snapshot_date", lag("snapshot_date").over(date_window)),
        )
        .withColumn(
            "spell_no",
            count_if(col("gap_days") > max_gap_days).over(date_window).cast("int") + 1,
        )
        .groupBy("property_code", "spell_no")
        .agg(
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            (datediff(last_seen, first_seen) + 1).alias("days_listed"),
            count("*").alias("n_days_seen"),
        )
    )
    latest_snapshot_date = listings.agg(F.max("snapshot_date")).scalar()
    return sessions.withColumn(
        "is_open", datediff(latest_snapshot_date, "last_seen") <= max_gap_days
    )


def compute_stock_flow(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count active, entering, first-time and exiting listings per district for every month in the overall date range."""
    resolved = resolve_places(
        listings.filter(has_property_code()), lookup, source=listings
    ).filter(has_place())
    active_months = resolved.select(
        "district_id", "property_code", month_number_of("snapshot_date").alias("month")
    ).distinct()

    listing_window = Window.partitionBy("district_id", "property_code").orderBy("month")
    with_month_gaps = active_months.withColumn(
        "months_since", col("month") - lag("month").over(listing_window)
    )
    counts = materialize(
        with_month_gaps.groupBy("district_id", "month").agg(
            count("*").alias("n_stock"),
            count_if(~is_true(col("months_since") == 1)).alias("n_entered"),
            count_if(isnull("months_since")).alias("n_first_time"),
        )
    )
    month_range = counts.agg(sequence(F.min("month"), F.max("month"))).scalar()
    districts = (
        counts.select("district_id").distinct().withColumn("period", month_range)
    )
    date_spine = districts.select("district_id", explode("period").alias("month"))
    gap_filled = date_spine.join(counts, ["district_id", "month"], "left").fillna(0)

    previous_stock = lag("n_stock", default=0).over(
        Window.partitionBy("district_id").orderBy("month")
    )
    return gap_filled.select(
        "district_id",
        month_start("month").alias("month_start"),
        "n_stock",
        "n_entered",
        "n_first_time",
        (previous_stock + col("n_entered") - col("n_stock")).alias("n_left"),
    )


def compute_chained_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained monthly price index (base 100) per operation.

    Each month's link ratio is the geometric mean price ratio of listings also observed in the previous month.
    """
    listing_keys = ["operation", "property_code"]
    priced_listings = listings.filter(
        has_property_code() & isnotnull("operation") & is_positive("price")
    )
    monthly_prices = get_latest_per_month(
        priced_listings, listing_keys, ["price"]
    ).withColumn("month", month_number_of("month_start"))

    listing_window = Window.partitionBy(*listing_keys).orderBy("month")
    is_consecutive_month = lag("month").over(listing_window) == col("month") - 1
    log_change = when(
        is_consecutive_month, ln("price") - ln(lag("price").over(listing_window))
    )
    by_month = monthly_prices.withColumn("log_change", log_change).groupBy(
        "operation", "month"
    )
    monthly_links = by_month.agg(
        count("log_change").alias("n_pairs"), avg("log_change").alias("log_link")
    )

    gap_filled = fill_gaps(monthly_links, ["operation"], "month").fillna(0)
    log_index = F.sum("log_link").over(Window.partitionBy("operation").orderBy("month"))
    return gap_filled.select(
        "operation",
        month_start("month").alias("month_start"),
        "n_pairs",
        exp("log_link").alias("link_ratio"),
        (100 * exp(log_index)).alias("price_index"),
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each listing's price history with validity periods."""
    history = build_price_history(TableReader(spark, data_dir)["listings"])
    return Zone.named(spark, "exploitation").publish("listing_price_history", history)


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's on-market sessions, to measure time to sell and relisting."""
    return sessionize_listings(TableReader(spark, data_dir)["listings"])


def monthly_stock_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly stock, inflow and outflow of listings per district."""
    tables = TableReader(spark, data_dir)
    return compute_stock_flow(tables["listings"], tables["lookup_listings"])


def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly asking price index that is unaffected by changes in the property mix."""
    return compute_chained_price_index(TableReader(spark, data_dir)["listings"])
