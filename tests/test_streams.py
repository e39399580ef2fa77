"""Test that streaming output matches the SQL specifications across multiple batches and interrupted runs."""

import pytest
from pyspark.sql.functions import col

from barrilake.catalog import discover_queries
from barrilake.schemas import TABLE_SCHEMAS
from barrilake.sources.scratch import OUTPUT_DIR_CONFIG_KEY
from barrilake.sources.tables import stream_parquet
from barrilake.streaming import alerts, listings, specs
from barrilake.streaming.running import run_available_now
from tests.support import assert_tables_equal, run_sql, stopped_before_writing


@pytest.fixture
def inbox(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("inbox"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def arriving(spark, inbox):
    return stream_parquet(spark, inbox, TABLE_SCHEMAS["listings"])


def put_rows(batch, inbox: str) -> None:
    batch.write.parquet(inbox, mode="append")


def run_with_restart(
    build_stream, inbox: str, first_batch, second_batch, write_batch=put_rows
) -> None:
    """Process two batches, interrupting the second just before it commits, then restart the stream."""
    write_batch(first_batch, inbox)
    run_available_now(build_stream())
    write_batch(second_batch, inbox)
    with stopped_before_writing("_COMMITTED"):
        run_available_now(build_stream())
    run_available_now(build_stream())


def make_partial_and_full_batches(df):
    return df.filter(col("item_no") % 2 == 0), df


def assert_matches_spec(actual_df, sql: str, tables) -> None:
    expected = run_sql(sql, tables.folder)
    assert_tables_equal(actual_df.select(*expected.column_names).toArrow(), expected)


def test_weekly_aggregates_count_replayed_rows_once(
    spark, awkward, inbox, arriving, output
):
    lookup_df = awkward["lookup_listings"]
    batches = make_partial_and_full_batches(awkward["listings"])
    run_with_restart(
        lambda: listings.total_arriving_weeks(arriving, output, lookup_df),
        inbox,
        *batches,
    )
    assert_matches_spec(
        listings.get_weekly_table(spark, output).read(),
        specs.STREAM_WEEKLY_MARKET,
        awkward,
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("stream_")]
)
def test_stream_returns_expected_schema_without_input_files(
    spark, empty_dir, tmp_path, name
):
    for table_name in TABLE_SCHEMAS:
        (tmp_path / f"{table_name}.parquet").mkdir()
    expected = run_sql(getattr(specs, name.upper()), empty_dir)
    assert_tables_equal(
        discover_queries()[name](spark, str(tmp_path)).toArrow(), expected
    )


def test_batch_size_limit_does_not_split_multi_file_price_load(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("barrilake.sources.tables.BYTES_PER_BATCH", 1)
    put_rows(awkward["listings"].repartition(4), f"{tmp_path}/listings.parquet")
    assert_matches_spec(
        alerts.stream_price_drop_alerts(spark, str(tmp_path)),
        specs.STREAM_PRICE_DROP_ALERTS,
        awkward,
    )


def test_replaying_archive_does_not_duplicate_alerts(spark, awkward, output):
    session = spark.newSession()
    session.conf.set(OUTPUT_DIR_CONFIG_KEY, output)
    for _ in range(2):
        alerts_df = alerts.stream_price_drop_alerts(session, awkward.folder)
    assert_matches_spec(alerts_df, specs.STREAM_PRICE_DROP_ALERTS, awkward)
