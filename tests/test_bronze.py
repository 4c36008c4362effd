"""Tests for ingesting files into the Bronze layer. All file contents are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.feeds import ACCOUNTS, CODES, TRANSACTIONS, identify
from ledgerloom.plans import bronze
from ledgerloom.plans.run import Run, run_log
from ledgerloom.quality.checks import DataQualityError
from ledgerloom.sources.bronze_table import encode_column_names
from ledgerloom.sources.csv_files import CsvScan
from ledgerloom.sources.lake import Lake
from tests import made_up
from tests.compare import collect_sorted_rows

LOAD_DAY = date(2025, 1, 6)
FILE_NAME = TRANSACTIONS.file_name(LOAD_DAY)


def test_file_is_ingested_once_as_strings_with_audit_columns(spark, lake, folder):
    source = made_up.drop_folder(
        folder / "drop", {FILE_NAME: "amount,transaction_id\n007,t1\n,t1\n"}
    )
    assert (
        bronze.load_transactions(
            lake, source, LOAD_DAY, Run("first", started_at=made_up.INGESTED_AT)
        )
        == 2
    )
    with pytest.raises(FileExistsError):
        bronze.load_transactions(lake, source, LOAD_DAY, Run("second"))

    bronze_df = (
        lake.bronze[TRANSACTIONS]
        .read()
        .withColumn("_ingested_at", F.unix_seconds("_ingested_at"))
    )
    audit_values = (FILE_NAME, made_up.INGESTED_AT.timestamp(), "first", LOAD_DAY)
    assert collect_sorted_rows(bronze_df) == [
        (1, "t1", None, None, "007", None, None, None, *audit_values),
        (2, "t1", None, None, "", None, None, None, *audit_values),
    ]
    assert collect_sorted_rows(
        run_log(lake), "run_id", "status", "records_written"
    ) == [
        ("first", "LANDED", 2),
        ("first", "SUCCESS", 2),
        ("second", "ALREADY_LANDED", 0),
    ]
    assert spark.read.parquet(lake.bronze[TRANSACTIONS].folder.path).count() == 2
    assert (lake.root / "bronze").names() == ["transactions"]


@pytest.mark.parametrize(
    "text, error, reason",
    [
        (None, FileNotFoundError, "not in the drop folder"),
        ("account_id,_run_id\n1,2\n", ValueError, "audit column"),
        ("account_id\n1,2\n", ValueError, "too wide a record"),
    ],
)
def test_rejected_file_raises_and_leaves_bronze_empty(
    lake, folder, text, error, reason
):
    source = made_up.drop_folder(
        folder / "drop", {ACCOUNTS.file_name(LOAD_DAY): text} if text else {}
    )
    with pytest.raises(error, match=reason):
        bronze.load_accounts(lake, source, LOAD_DAY, Run())
    assert (lake.root / "bronze").names() == []


def test_header_only_code_list_is_marked_as_ingested(lake, folder):
    source = made_up.drop_folder(
        folder / "drop", {CODES.file_name(): made_up.make_feed_csv(CODES)}
    )
    assert bronze.load_transaction_codes(lake, source, Run()) == 0
    assert lake.bronze[CODES].read().count() == 0
    assert lake.bronze[CODES].already_landed([CODES.file_name()])


def test_write_with_row_count_mismatch_is_not_promoted(lake, folder, monkeypatch):
    original_rows = CsvScan.rows
    monkeypatch.setattr(
        CsvScan,
        "rows",
        lambda *args: original_rows(*args).where("_source_row_number > 1"),
    )
    source = made_up.drop_folder(folder / "drop", {FILE_NAME: "amount\n1\n2\n"})
    with pytest.raises(DataQualityError, match="1 stored, 2 read"):
        bronze.load_transactions(lake, source, LOAD_DAY, Run())
    assert collect_sorted_rows(run_log(lake), "model", "status") == [
        ("bronze_write", "FAILED")
    ]
    assert (lake.root / "bronze").names() == []


def test_duplicate_and_special_header_names_are_encoded_uniquely(lake, folder):
    source = made_up.drop_folder(
        folder / "drop",
        {FILE_NAME: "amount,Amount,amount,,load_date,a.b\n1,2,3,4,5,6\n"},
    )
    bronze.load_transactions(lake, source, LOAD_DAY, Run())
    table = lake.bronze[TRANSACTIONS]
    column_names = encode_column_names(table.receipt(LOAD_DAY).header)
    assert column_names == ["amount", "%41mount", "amount~", "~", "load_date~", "a%2eb"]
    assert collect_sorted_rows(
        table.read(extra_columns=table.extra_columns()), *column_names, "load_date"
    ) == [(*"123456", LOAD_DAY)]


@pytest.mark.parametrize(
    "name",
    [
        "transactions_2025-02-30.csv",
        "transactions_2025-1-6.csv",
        f"{FILE_NAME}.bak",
        f"{FILE_NAME}\n",
        FILE_NAME.upper(),
    ],
)
def test_identify_requires_exact_file_name_with_valid_date(name):
    assert identify(name) is None


def test_partially_written_partition_is_hidden_and_reingested(
    spark, folder, monkeypatch
):
    lake = Lake(spark, (folder / "lake").path, atomic_renames=False)
    table = lake.bronze[TRANSACTIONS]
    committed_file = TRANSACTIONS.file_name(date(2025, 1, 5))
    source = made_up.drop_folder(
        folder / "drop", {committed_file: "amount\n1\n", FILE_NAME: "amount\n2\n3\n"}
    )

    def fail_on_receipt_move(file, target):
        if target.path.endswith(f"{LOAD_DAY}/_receipt.json"):
            raise OSError("power cut")
        file.move_to(target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(table, "put_in_place", fail_on_receipt_move)
        bronze.ingest_files(lake, source, source.names(), Run("first"))
    assert table.folder_of(LOAD_DAY).matching(
        "*.parquet"
    ) and table.unfinished_dates() == [LOAD_DAY]
    assert collect_sorted_rows(table.read(), "amount") == [
        ("1",)
    ] and not table.already_landed([FILE_NAME])

    for run_id, outcome in (("second", "LANDED"), ("third", "ALREADY_LANDED")):
        results = bronze.ingest_files(lake, source, source.names(), Run(run_id))
        assert [result.outcome for result in results] == ["ALREADY_LANDED", outcome]
    all_partitions_df = spark.read.parquet(table.folder.path)
    assert collect_sorted_rows(all_partitions_df, "amount", "_run_id") == [
        ("1", "first"),
        ("2", "second"),
        ("3", "second"),
    ]
    assert table.unfinished_dates() == [] and lake.unfinished_landings.matching(
        "*/*.parquet"
    )
