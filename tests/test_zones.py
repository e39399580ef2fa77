"""Test the zone jobs on real directories through the library API and the CLI."""

import pyarrow.parquet as pq
import pytest

from barrilake.cli import main
from barrilake.plans.places.specs import DIAGNOSE_FORMATTED_ZONE
from barrilake.plans.zones import specs
from barrilake.plans.zones.exploitation import exploit
from barrilake.sources.landing import read_lookup
from barrilake.sources.zones import IncompleteDatasetError, Zone
from tests.support import rows, run_sql


def assert_zone_complete(exploitation_zone: Zone, awkward_dir: str) -> None:
    expected_counts = run_sql(
        f"SELECT dataset, count(*) FROM ({specs.LANDING_TO_EXPLOITATION}) GROUP BY ALL",
        awkward_dir,
    )
    for dataset, row_count in zip(*expected_counts.to_pydict().values()):
        assert exploitation_zone[dataset].count() == row_count


def test_reading_partially_written_dataset_raises(spark, tmp_path):
    (tmp_path / "income.parquet").mkdir()
    with pytest.raises(IncompleteDatasetError):
        exploit(
            Zone(spark, str(tmp_path)), Zone(spark, str(tmp_path)), ["income_extended"]
        )


def test_republishing_removes_stale_partitions(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    for year in (2016, 2017):
        zone.publish(
            "income",
            spark.sql(f"SELECT 5 AS population, {year} AS year"),
            partition_by=["year"],
        )
    assert rows(zone["income"]) == [(5, 2017)]


def test_read_lookup_fails_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "lookup.csv").write_text("a,b,c,d,e,f,g,h\n1,2,3,4,5,6,7,8\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lookup(spark, str(tmp_path / "lookup.csv")).collect()


def test_cli_lists_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "rental_yield: Each neighborhood's gross rental yield"
        in capsys.readouterr().out
    )
