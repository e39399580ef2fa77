"""Test that merges are order-independent, idempotent and recoverable after an interruption."""

from pyspark.sql.functions import col, year
from barrilake.plans.places.directory import resolve_places
from barrilake.plans.upkeep import specs
from barrilake.plans.upkeep.corrections import apply_edits
from barrilake.plans.upkeep.listings import CurrentListingsTable
from barrilake.sources.landing import parse_unemployment
from tests.support import assert_tables_equal, rows, run_sql, stopped_before_writing


def make_overlapping_batches(listings_df):
    """Return overlapping, out-of-order batches: recent snapshots, half of each source file, then all rows."""
    return [
        listings_df.filter(year("snapshot_date") > 2020),
        listings_df.filter(col("item_no") % 2 == 0),
        listings_df,
    ]


def test_current_listings_match_spec_after_overlapping_and_interrupted_merges(
    spark, awkward, tmp_path
):
    recent_df, partial_df, full_df = make_overlapping_batches(awkward["listings"])
    CurrentListingsTable(spark, str(tmp_path)).merge(recent_df)
    with stopped_before_writing("_COMMITTED"):
        CurrentListingsTable(spark, str(tmp_path)).merge(full_df)
    table = CurrentListingsTable(spark, str(tmp_path))
    table.merge(partial_df)
    table.merge(full_df)
    actual_df = table.read(awkward["lookup_listings"])
    assert_tables_equal(
        actual_df.toArrow(), run_sql(specs.CURRENT_LISTINGS, awkward.folder)
    )


def test_apply_edits_is_idempotent(awkward):
    edited_df = apply_edits(awkward["lookup_listings"], awkward["lookup_edits"])
    assert rows(apply_edits(edited_df, awkward["lookup_edits"])) == rows(edited_df)
