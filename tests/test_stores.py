from datetime import date
from pathlib import Path

import pytest
from pyspark import SparkContext
from barrilake.sources.filesystem import ManagedDirectory
from barrilake.sources.ledger import IngestionLedger
from barrilake.sources.scratch import (
    materialize,
    create_scratch_directory,
    scratch_scope,
)
from barrilake.sources.tables import create_local_dataframe
from tests.support import get_query_plan, rows

JANUARY = date(2020, 1, 9)
MARCH = date(2020, 3, 9)


def make_batch(spark, source_file: str, snapshot_date: date, item_numbers):
    records = [(source_file, item_no, snapshot_date) for item_no in item_numbers]
    return create_local_dataframe(
        spark, records, "source_file string, item_no bigint, snapshot_date date"
    )


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_ledger_deduplicates_within_and_across_batches(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    ledger = IngestionLedger(spark, str(tmp_path))

    def ingest_batch(load_no: int, *item_numbers: int) -> list[int]:
        return [
            item_no
            for _, item_no, _ in rows(
                ledger.admit(make_batch(spark, "a", JANUARY, item_numbers), load_no)
            )
        ]

    assert ingest_batch(0, 1, 1, 63, 64, 2**40) == [1, 63, 64, 2**40]
    assert ingest_batch(1, 5) == [5]
    assert ingest_batch(1, -1, 1, 2, 2, 63, 127, 2**40) == [-1, 2, 127]
    assert ingest_batch(2, -1, 2, 5, 64) == [5]


def test_ledger_rescans_only_files_with_duplicates(spark, tmp_path):
    ledger = IngestionLedger(spark, str(tmp_path))
    unique_df = make_batch(spark, "a", JANUARY, [1, 2])
    assert (
        get_query_plan(ledger.admit(materialize(unique_df), 0)).count("ReadSchema") == 1
    )
    with_duplicates_df = materialize(
        unique_df.union(make_batch(spark, "b", MARCH, [1, 1]))
    )
    assert "EqualTo(source_file,b)" in get_query_plan(
        ledger.admit(with_duplicates_df, 0)
    )


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(
    spark, shared_dir
):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = Path(create_scratch_directory(spark, "test"))
        assert scoped_dir.parent == shared_dir and scoped_dir.exists()
    assert not scoped_dir.exists()
    assert outer_df.count() == 3 and all(
        str(shared_dir) in path for path in outer_df.inputFiles()
    )


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_scratch_directory_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_directory(spark, "test")
