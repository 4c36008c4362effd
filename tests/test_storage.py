"""Tests for versioned tables, journals and the shared checkpoint directory."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.runtime.frames import create_local_df
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.runtime.workspace import materialize, get_shared_folder
from ledgerloom.sources import table as tables
from ledgerloom.sources.journal import Journal
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.table import MANIFEST_FILE, Table, read_manifest_paths
from tests.compare import collect_sorted_rows

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "day date, value int")


@pytest.fixture
def table(folder, frame):
    table = Table(folder / "table", partition_by="day")
    table.overwrite(frame((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    return table


def test_reading_nonexistent_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


def test_partition_overwrite_leaves_other_partitions_unchanged(table, frame):
    other_files = sorted(table.read([TUESDAY, None]).inputFiles())
    table.overwrite_partitions(frame((MONDAY, 9)), [MONDAY])
    assert collect_sorted_rows(table.read()) == [(None, 3), (MONDAY, 9), (TUESDAY, 2)]
    assert sorted(table.read([TUESDAY, None]).inputFiles()) == other_files
    assert [Path(path).name for path in table.superseded_folders()] == [
        "day=2025-01-06"
    ]


def test_partition_can_be_overwritten_with_empty_dataframe(table, frame):
    table.overwrite_partitions(frame(), [MONDAY, None])
    assert collect_sorted_rows(table.read()) == [(TUESDAY, 2)]
    assert table.read([MONDAY]).count() == 0
    assert table.partitions() == {MONDAY, TUESDAY, None}


def test_partition_overwrite_rejects_rows_outside_target_partitions(table, frame):
    with pytest.raises(ValueError, match="2025-01-07"):
        table.overwrite_partitions(frame((TUESDAY, 9)), [MONDAY])
    assert table.version().number == 1


def test_failed_write_keeps_previous_version_and_leaves_no_orphan_files(table):
    names_before = table.folder.names()
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            table.read().withColumn("value", F.raise_error(F.lit("broken")).cast("int"))
        )
    assert table.read().count() == 3
    assert table.folder.names() == names_before


def test_reads_are_snapshot_isolated(table, frame):
    snapshot_df = table.read()
    table.overwrite(frame((MONDAY, 9)))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_read_ignores_uncommitted_files(table, frame):
    frame((MONDAY, 9)).write.partitionBy("day").parquet(
        (table.folder / "_write=crashed").path
    )
    assert table.read().count() == 3


def test_append_is_idempotent_per_batch_id(table, frame):
    for batch_id in ("first", "second", "first"):
        table.append(frame((MONDAY, 9)), batch_id)
    assert table.read().count() == 5
    assert collect_sorted_rows(table.read_last_write()) == [(MONDAY, 9)]


def test_append_expires_partitions_before_cutoff(table, frame):
    table.append(frame((TUESDAY, 9)), expire_before=TUESDAY)
    assert collect_sorted_rows(table.read()) == [(None, 3), (TUESDAY, 2), (TUESDAY, 9)]


def test_journal_keeps_all_entries_from_concurrent_appends(spark, folder):
    journal = Journal(folder / "journal")
    assert journal.latest() is None and journal.read("n int").count() == 0
    run_concurrently(spark, [partial(journal.append, {"n": n}) for n in range(11)])
    assert journal.last_number() == 11
    assert collect_sorted_rows(journal.read("n int")) == [(n,) for n in range(11)]
    with pytest.raises(FileExistsError):
        journal.append({"n": 0}, number=11)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("pointer_written", [False, True])
def test_failed_commit_leaves_no_staging_files_and_loses_no_version(
    table, frame, monkeypatch, pointer_written
):
    original_append = Journal.append

    def failing_append(*args, **kwargs):
        if pointer_written:
            original_append(*args, **kwargs)
        raise OSError("store unreachable")

    monkeypatch.setattr(Journal, "append", failing_append)
    with pytest.raises(OSError, match="unreachable"):
        table.append(frame((MONDAY, 9)))
    assert (
        table.superseded_folders() == [] and table.read().count() == 3 + pointer_written
    )


def test_external_engine_reads_current_files_from_manifest(folder, frame):
    def read_with_duckdb():
        return sorted(
            duckdb.read_parquet(read_manifest_paths(folder / MANIFEST_FILE))
            .select("value")
            .fetchall()
        )

    table = Table(folder, "day", listed=True)
    table.overwrite(frame((MONDAY, 1), (TUESDAY, 2)))
    assert read_with_duckdb() == [(1,), (2,)]
    table.overwrite_partitions(frame((MONDAY, 9)), [MONDAY])
    assert read_with_duckdb() == [(2,), (9,)]


def test_cleanup_deletes_only_superseded_data_written_by_same_instance(table, frame):
    frame((MONDAY, 0)).write.partitionBy("day").parquet(
        (table.folder / "_write=foreign").path
    )
    second_writer = Table(table.folder, "day")
    second_writer.overwrite_partitions(frame((MONDAY, 7), (None, 8)), [MONDAY, None])
    second_writer.overwrite_partitions(frame((MONDAY, 9)), [MONDAY])
    assert len(table.superseded_folders()) == 4

    for writer, expected_remaining in (
        (second_writer, 3),
        (second_writer, 3),
        (table, 1),
    ):
        writer.free_replaced()
        assert len(table.superseded_folders()) == expected_remaining
    assert "foreign" in table.superseded_folders()[0]
    assert collect_sorted_rows(table.read(), "value") == [(2,), (8,), (9,)]


def test_compaction_preserves_rows_and_batch_ids_and_is_idempotent(table, frame):
    table.append(frame((MONDAY, 1), (MONDAY, 1), (None, 4)), "repeats")
    rows = collect_sorted_rows(table.read())
    tuesday_files = table.read([TUESDAY]).inputFiles()
    for _ in range(2):
        table.compact()
        table.append(frame((MONDAY, 1)), "repeats")
    table.free_replaced()
    assert collect_sorted_rows(table.read()) == rows and table.version().number == 3
    assert (
        len(table.stored_files()) == 3
        and table.read([TUESDAY]).inputFiles() == tuesday_files
    )


def test_large_partition_is_compacted_into_multiple_files(spark, folder):
    table = Table(folder)
    table.append(
        spark.range(0, 40_000, numPartitions=40).select(F.xxhash64("id").alias("value"))
    )
    table.compact(small_bytes=16_000)
    sizes = [
        Path(path.removeprefix("file:")).stat().st_size
        for path in table.read().inputFiles()
    ]
    assert (
        1 < len(sizes) <= 1 + sum(sizes) // 16_000
        and table.read().distinct().count() == 40_000
    )


def test_compaction_that_loses_rows_is_not_committed(table, frame, monkeypatch):
    table.append(frame((MONDAY, 5)))
    original_join = tables.join_group_values
    monkeypatch.setattr(
        tables,
        "join_group_values",
        lambda *args: original_join(*args).where("value <> 5"),
    )
    with pytest.raises(OSError, match="2025-01-06"):
        table.compact()
    assert table.read().count() == 4 and table.superseded_folders() == []


def test_version_metadata_stays_bounded_as_batches_accumulate(
    folder, frame, monkeypatch
):
    monkeypatch.setattr(tables, "_APPENDS_PER_COMPACTION", 4)
    table = Table(folder)
    for i in range(14):
        table.append(frame((MONDAY, i)), f"batch-{i}")
        assert len(table.version().folders) <= 4 and len(table.version().batches) == 1
    assert (
        all(table.has_applied(f"batch-{i}") for i in range(14))
        and table.read().count() == 14
    )


def test_keyed_table_returns_latest_row_before_and_after_compaction(folder, spark):
    table = KeyedTable(folder, ["key"], "day")
    for batch_id, rows in enumerate(
        ([(None, MONDAY, 1), ("a", MONDAY, 2), ("b", None, 3)], [(None, MONDAY, 9)])
    ):
        table.upsert(
            create_local_df(spark, rows, "key string, day date, value int"),
            str(batch_id),
        )
    for expected_stored_count in (4, 3):
        assert collect_sorted_rows(table.read(), "key", "value") == [
            (None, 9),
            ("a", 2),
            ("b", 3),
        ]
        assert table.stored.read().count() == expected_stored_count
        table.fold()


def test_keyed_table_returns_no_stale_rows_after_repeated_upserts(
    folder, frame, monkeypatch
):
    monkeypatch.setattr(tables, "_APPENDS_PER_COMPACTION", 2)
    table = KeyedTable(folder, ["day"], "day")
    for batch_id, day in enumerate([MONDAY, MONDAY, TUESDAY]):
        table.upsert(frame((day, batch_id)), str(batch_id))
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]
