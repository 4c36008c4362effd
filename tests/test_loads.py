"""End-to-end load tests on a small lake, using synthetic data and hand-computed expected marts."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom import cli
from ledgerloom.feeds import ACCOUNTS, CODES, TRANSACTIONS
from ledgerloom.models.gold import DAILY_COLUMNS, PERIOD_COLUMNS, WEEKLY_COLUMNS
from ledgerloom.plans import bronze, gold, loads, silver
from ledgerloom.plans.run import Run, read_failed_checks, run_log
from ledgerloom.quality.checks import DataQualityError, build_signed_amount_report
from ledgerloom.quality.receipts import audit_lake
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.sources.lake import Lake
from tests import made_up
from tests.compare import collect_sorted_rows
from tests.made_up import make_feed_csv

SUNDAY = date(2024, 1, 7)
MONDAY = date(2024, 1, 8)
FIRST_WEEK = (date(2024, 1, 1), SUNDAY)
SECOND_WEEK = (MONDAY, date(2024, 1, 14))

FILES = {
    "transaction_codes.csv": make_feed_csv(
        CODES, *map(made_up.csv_record, made_up.CODE_LIST)
    ),
    "accounts_2024-01-07.csv": make_feed_csv(
        ACCOUNTS,
        "acc1,First,ACTIVE,5000,100.00,2020-01-01,1,31",
        "acc1,First,ACTIVE,5000,150.00,2020-01-01,1,31",
    ),
    "accounts_2024-01-08.csv": make_feed_csv(
        ACCOUNTS,
        "acc1,First,ACTIVE,5000,n/a,2020-01-01,1,31",
        "acc2,Second,ACTIVE,1000,20.00,2021-06-01,1,31",
    ),
    "transactions_2024-01-07.csv": make_feed_csv(
        TRANSACTIONS,
        "tx1,acc1,2024-01-07,10.00,PUR,Shop,ONLINE",
        "tx2,acc1,2024-01-07,30.00,PUR,Shop,IN_STORE",
        "tx3,acc1,2024-01-07,25.00,PAY,,",
        "tx4,acc2,2024-01-07,5.00,FEE,,",
        "tx5,acc2,2024-01-07,9.00,ZZZ,Shop,ONLINE",
    ),
    "transactions_2024-01-08.csv": make_feed_csv(
        TRANSACTIONS,
        "tx6,acc1,2024-01-08,2.50,INT,,",
        "tx7,acc2,2024-01-08,abc,PUR,Shop,ONLINE",
        "tx8,acc2,2024-01-09,1.00,ZZZ,,",
        "tx9,acc2,bad,4.00,PAY,,",
    ),
}
EXPECTED_DAILY = [
    (None, 1, Decimal("4"), None, 0, 0, 0, SUNDAY, MONDAY),
    (
        SUNDAY,
        4,
        Decimal("-20"),
        {"FEE": 1, "PAYMENT": 1, "PURCHASE": 2},
        1,
        1,
        1,
        SUNDAY,
        MONDAY,
    ),
    (
        MONDAY,
        2,
        Decimal("-2.5"),
        {"INTEREST": 1, "PURCHASE": 1},
        1,
        0,
        0,
        SUNDAY,
        MONDAY,
    ),
]
EXPECTED_WEEKLY = [
    ("acc1", *FIRST_WEEK, 2, -20.0, 25.0, 0.0, 0.0, 150.0),
    ("acc1", *SECOND_WEEK, 0, None, 0.0, 0.0, -2.5, None),
    ("acc2", None, None, 0, None, 4.0, 0.0, 0.0, None),
    ("acc2", *FIRST_WEEK, 0, None, 0.0, -5.0, 0.0, None),
    ("acc2", *SECOND_WEEK, 1, None, 0.0, 0.0, 0.0, 20.0),
]


@pytest.fixture
def source(folder):
    return made_up.drop_folder(folder / "drop", FILES)


@pytest.fixture
def adopted(spark, folder):
    """Build a lake from existing Bronze data with a valid purchase on Sunday and an unknown code on each day."""
    unknown_code_rows = (
        {"transaction_code": "ZZZ", "loaded": str(day)} for day in (SUNDAY, MONDAY)
    )
    existing_bronze = {
        TRANSACTIONS: made_up.transactions(
            spark, {"loaded": str(SUNDAY)}, *unknown_code_rows
        ),
        ACCOUNTS: made_up.accounts(spark, {}),
        CODES: made_up.codes(
            spark,
            [
                *made_up.CODE_LIST,
                *((side, "", side, "", "") for side in ("dr", "", None)),
            ],
        ),
    }
    lake = Lake(spark, (folder / "adopted").path, existing_bronze)
    loads.adopt_bronze(lake, Run())
    return lake


def make_lenient_run(run_id="run"):
    return Run(run_id, strict=False)


def assert_expected_marts(lake):
    assert (
        collect_sorted_rows(lake.gold_daily.read(), *DAILY_COLUMNS, *PERIOD_COLUMNS)
        == EXPECTED_DAILY
    )
    assert (
        collect_sorted_rows(lake.gold_weekly.read(), *WEEKLY_COLUMNS) == EXPECTED_WEEKLY
    )
    assert lake.watermark() == MONDAY


def get_table_file_mtimes(lake, *layers):
    paths = (
        path
        for layer in layers
        for path in Path(lake.root.path, layer).rglob("*")
        if path.is_file()
    )
    return {path: path.stat().st_mtime_ns for path in paths}


def test_backfill_populates_all_layers_and_reports_missing_files(lake, source):
    results = loads.backfill(
        lake, source, date(2024, 1, 6), MONDAY, make_lenient_run("only")
    )
    assert_expected_marts(lake)
    missing = [name for name, outcome, _ in results if outcome == "MISSING"]
    assert missing == ["accounts_2024-01-06.csv", "transactions_2024-01-06.csv"]
    assert collect_sorted_rows(read_failed_checks(lake), "subject", "count") == [
        ("2024-01-07", 1),
        ("2024-01-08", 2),
    ]
    assert collect_sorted_rows(
        run_log(lake).where("layer <> 'BRONZE'"), "run_id", "model", "records_written"
    ) == [
        ("only", "gold_daily_summary", 3),
        ("only", "gold_weekly_account_summary", 5),
        ("only", "silver_accounts", 3),
        ("only", "silver_transaction_codes", 5),
        ("only", "silver_transactions", 9),
    ]


def test_incremental_loads_match_backfill_and_recover_from_failure(
    lake, source, monkeypatch
):
    assert loads.load_next_date(lake, source, make_lenient_run("sunday")) == SUNDAY
    with monkeypatch.context() as patch:
        patch.setattr(lake.gold_weekly, "overwrite_partitions", lambda *_, **__: 1 / 0)
        with pytest.raises(gold.PublishError):
            loads.load_next_date(lake, source, make_lenient_run("failing"))
    assert lake.watermark() == SUNDAY

    assert loads.load_next_date(lake, source, make_lenient_run("retry")) == MONDAY
    assert loads.load_next_date(lake, source, make_lenient_run()) is None
    assert_expected_marts(lake)
    date_run_pairs = set(
        collect_sorted_rows(lake.silver_transactions.read(), "load_date", "_run_id")
    )
    assert date_run_pairs == {(SUNDAY, "sunday"), (MONDAY, "failing")}


def test_date_range_ingestion_keeps_files_ingested_before_failure(
    lake, source, monkeypatch
):
    monkeypatch.setattr(bronze, "_BYTES_PER_LANDING", 1)
    monkeypatch.setattr(
        lake.bronze[ACCOUNTS], "already_landed", lambda names: {1 / 0 for _ in names}
    )
    with pytest.raises(ZeroDivisionError):
        loads.ingest_date_range(lake, source, SUNDAY, MONDAY, make_lenient_run())
    assert lake.bronze[TRANSACTIONS].landed_dates() == [SUNDAY]


def test_interrupted_backfill_resumes_and_is_idempotent(lake, source):
    loads.ingest_date_range(lake, source, SUNDAY, SUNDAY, make_lenient_run("stopped"))
    bronze_mtimes = get_table_file_mtimes(lake, "bronze")
    loads.backfill(lake, source, SUNDAY, MONDAY, make_lenient_run("second"))
    assert bronze_mtimes.items() <= get_table_file_mtimes(lake, "bronze").items()
    assert_expected_marts(lake)

    final_mtimes = get_table_file_mtimes(lake, "bronze", "silver", "gold")
    loads.backfill(lake, source, SUNDAY, MONDAY, make_lenient_run("third"))
    assert get_table_file_mtimes(lake, "bronze", "silver", "gold") == final_mtimes


def test_strict_backfill_fails_before_gold_on_every_attempt(lake, source):
    for _ in range(2):
        with pytest.raises(
            DataQualityError, match="2024-01-07: 1 row.*2024-01-08: 2 row"
        ):
            loads.backfill(lake, source, SUNDAY, MONDAY, Run())
    assert lake.silver_transactions.read().count() == 9
    assert not lake.gold_daily.exists() and lake.watermark() is None


def test_late_arriving_code_list_resolves_existing_facts(lake, source, folder):
    daily_files = {
        name: text for name, text in FILES.items() if name != CODES.file_name()
    }
    loads.backfill(
        lake,
        made_up.drop_folder(folder / "early", daily_files),
        SUNDAY,
        SUNDAY,
        make_lenient_run(),
    )
    assert lake.gold_daily.read().count() == 0
    loads.load_next_date(lake, source, make_lenient_run())
    assert_expected_marts(lake)


def test_missing_bronze_files_block_silver_load_and_fail_audit(lake, source):
    loads.ingest_date_range(lake, source, SUNDAY, SUNDAY, make_lenient_run("stopped"))
    for part_file in Path(lake.bronze[TRANSACTIONS].folder_of(SUNDAY).path).glob(
        "*.parquet"
    ):
        part_file.unlink()
    with pytest.raises(DataQualityError, match="0 stored, 5 read"):
        loads.catch_up_silver(lake, SUNDAY, SUNDAY, make_lenient_run())
    assert not lake.silver_transactions.exists()
    assert collect_sorted_rows(audit_lake(lake), "status") == [
        ("LOST",),
        ("OK",),
        ("OK",),
    ]
    with pytest.raises(
        DataQualityError, match="^transactions_2024-01-07.csv.*0 stored, 5 read"
    ):
        cli.main(["audit", "--lake", lake.root.path])


def test_strict_incremental_load_fails_on_malformed_file(lake, folder):
    source = made_up.drop_folder(
        folder / "drop", FILES | {"transactions_2024-01-07.csv": 'amount\n"1\n'}
    )
    with pytest.raises(
        DataQualityError, match="transactions_2024-01-07.csv.*MALFORMED"
    ):
        loads.load_next_date(lake, source, Run())
    assert lake.bronze[ACCOUNTS].landed_dates() == []


def test_tables_are_queryable_as_sql_views(spark, adopted):
    adopted.create_views()
    count_sql = "SELECT (SELECT count(*) FROM bronze_transactions), count_if(_is_resolvable) FROM silver_transactions"
    assert collect_sorted_rows(spark.sql(count_sql)) == [(3, 1)]


def test_invalid_debit_credit_indicators_fail_strict_run_after_write(adopted):
    with pytest.raises(DataQualityError, match="2 row.s. with an invalid side"):
        silver.rebuild_dimensions(adopted, Run())
    assert (
        adopted.silver_codes.version().number
        == adopted.silver_accounts.version().number
        == 2
    )


def test_rerun_overwrites_one_partition_without_adding_rows(adopted):
    sunday_files = adopted.silver_transactions.read([SUNDAY]).inputFiles()
    with pytest.raises(DataQualityError, match="^2024-01-08: 1 row"):
        silver.rebuild_facts(adopted, [MONDAY], Run())
    assert adopted.silver_transactions.read().count() == 3
    assert adopted.silver_transactions.read([SUNDAY]).inputFiles() == sunday_files
    with pytest.raises(DataQualityError, match="2024-01-07: 1 row.*2024-01-08: 1 row"):
        build_signed_amount_report(adopted.silver_transactions.read(), strict=True)


def test_failed_weekly_build_keeps_previous_weekly_and_new_daily_mart(adopted):
    gold.rebuild_marts(adopted, Run("good"))
    history_df = adopted.silver_accounts.read()
    failing_df = history_df.withColumn(
        "current_balance", F.raise_error(F.lit("bad disk")).cast("double")
    )
    with pytest.raises(gold.PublishError):
        gold.publish_marts(
            adopted, adopted.silver_transactions.read(), failing_df, Run("bad")
        )

    assert collect_sorted_rows(adopted.gold_daily.read(), "_run_id") == [("bad",)]
    assert collect_sorted_rows(adopted.gold_weekly.read(), "_run_id") == [("good",)]
    assert adopted.gold_weekly.superseded_folders() == []
    (failure,) = run_log(adopted).where("status = 'FAILED'").collect()
    assert failure.model == gold.WEEKLY_MODEL and "bad disk" in failure.error_message
    assert failure.started_at <= failure.completed_at


def test_watermark_reset_requires_confirmation_and_cannot_move_forward(adopted):
    with pytest.raises(ValueError, match="confirmed"):
        loads.reset_watermark(adopted, SUNDAY, Run())
    with pytest.raises(ValueError, match="forward"):
        loads.reset_watermark(adopted, date(2030, 1, 1), Run(), confirm=True)
    assert adopted.watermark() == MONDAY


def test_cli_backfills_and_replays_with_corrected_code_list(
    lake, source, folder, capsys
):
    def run_cli(command, *options):
        cli.main([command, "--lake", lake.root.path, "--report-only", *options])
        return capsys.readouterr().out

    output = run_cli(
        "backfill",
        "--source",
        source.folder.path,
        "--start",
        str(SUNDAY),
        "--end",
        str(MONDAY),
    )
    assert "transactions_2024-01-07.csv: LANDED, 5 rows" in output
    assert "processed nothing" in run_cli("next-date", "--source", source.folder.path)
    assert "watermark at 2024-01-07" in run_cli(
        "reset-watermark", "--to", str(SUNDAY), "--confirm"
    )

    bronze_mtimes = get_table_file_mtimes(lake, "bronze")
    corrected_files = {
        CODES.file_name(): FILES[CODES.file_name()] + "ZZZ,New,DR,PURCHASE,true\n"
    }
    made_up.drop_folder(folder / "fix", corrected_files)
    assert "watermark at 2024-01-08" in run_cli(
        "replay", "--codes-from", (folder / "fix").path
    )
    new_code_df = lake.silver_transactions.read().where("transaction_code = 'ZZZ'")
    assert collect_sorted_rows(new_code_df, "load_date", "_signed_amount") == [
        (SUNDAY, None),
        (MONDAY, -1.0),
    ]
    assert get_table_file_mtimes(lake, "bronze") == bronze_mtimes
    assert ("ZZZ",) in collect_sorted_rows(lake.codes_in_force(), "transaction_code")


def test_incremental_load_does_not_read_old_facts_or_rewrite_unaffected_months(
    lake, folder
):
    old_row = "old,acc1,2023-11-15,1,PUR,Shop,\n"
    late_csv = make_feed_csv(TRANSACTIONS, "late,acc1,2024-01-03,20,PUR,Shop,")
    files = FILES | {
        TRANSACTIONS.file_name(SUNDAY): FILES[TRANSACTIONS.file_name(SUNDAY)] + old_row
    }
    source = made_up.drop_folder(
        folder / "drop", files | {TRANSACTIONS.file_name(MONDAY): late_csv}
    )
    loads.load_next_date(lake, source, make_lenient_run())
    november_files = lake.gold_weekly.read([date(2023, 11, 1)]).inputFiles()
    for _, path, _ in lake.silver_transactions.stored_files():
        Path(path).write_text("overwritten so that any read of it fails")

    assert loads.load_next_date(lake, source, make_lenient_run()) == MONDAY
    assert collect_sorted_rows(lake.gold_daily.read(), "total_transactions") == [
        (1,),
        (1,),
        (4,),
    ]
    assert (
        "acc1",
        *FIRST_WEEK,
        3,
        -20.0,
        25.0,
        0.0,
        0.0,
        150.0,
    ) in collect_sorted_rows(lake.gold_weekly.read(), *WEEKLY_COLUMNS)
    assert lake.gold_weekly.read([date(2023, 11, 1)]).inputFiles() == november_files

    with pytest.raises(gold.PublishError):
        gold.rebuild_marts(lake, make_lenient_run())
    (failure,) = run_log(lake).where("status = 'FAILED'").collect()
    assert "Caused by" in failure.error_message


@pytest.mark.parametrize("group_bytes", [1, 1 << 40])
def test_strict_backfill_ingests_same_files_regardless_of_batch_size(
    lake, folder, monkeypatch, group_bytes
):
    monkeypatch.setattr(bronze, "_BYTES_PER_LANDING", group_bytes)
    files = {
        TRANSACTIONS.file_name(SUNDAY): 'amount\n"1\n',
        TRANSACTIONS.file_name(MONDAY): "amount\n1\n",
    }
    with pytest.raises(DataQualityError, match="MALFORMED"):
        loads.backfill(
            lake, made_up.drop_folder(folder / "drop", files), SUNDAY, MONDAY, Run()
        )
    assert lake.bronze[TRANSACTIONS].landed_dates() == [MONDAY]


def test_corrected_debit_credit_indicator_updates_lookup_and_unblocks_strict_loads(
    spark, lake, folder
):
    def make_codes_df(side):
        return create_local_df(
            spark,
            [("PUR", "", side, "PURCHASE", "true")],
            " string, ".join(CODES.columns) + " string",
        )

    files = {
        TRANSACTIONS.file_name(day): make_feed_csv(TRANSACTIONS, f"t,a,{day},1,PUR,,")
        for day in (SUNDAY, MONDAY)
    }
    files[CODES.file_name()] = make_feed_csv(CODES, "PUR,,dr,PURCHASE,true")
    source = made_up.drop_folder(folder / "drop", files)
    with pytest.raises(DataQualityError, match="invalid side"):
        loads.load_next_date(lake, source, Run())
    assert loads.replay(lake, Run("fix"), make_codes_df("DR")) == [SUNDAY]
    assert collect_sorted_rows(
        lake.silver_codes.read(), "debit_credit_indicator", "_run_id"
    ) == [("DR", "fix")]
    assert loads.load_next_date(lake, source, Run()) == MONDAY

    assert loads.replay(lake, Run(), make_codes_df("CR")) == []
    loads.reset_watermark(lake, SUNDAY, Run(), confirm=True)
    assert (
        loads.load_next_date(lake, made_up.drop_folder(folder / "emptied", {}), Run())
        == MONDAY
    )
    assert collect_sorted_rows(
        lake.gold_daily.read(), "transaction_date", "total_signed_amount"
    ) == [(SUNDAY, -1), (MONDAY, 1)]


def test_late_file_catch_up_is_idempotent_and_preserves_watermark(lake, source, folder):
    on_time_files = {
        name: text for name, text in FILES.items() if str(SUNDAY) not in name
    }
    loads.load_next_date(
        lake,
        made_up.drop_folder(folder / "punctual", on_time_files),
        make_lenient_run(),
    )
    monday_files = lake.silver_transactions.read([MONDAY]).inputFiles()
    source = made_up.drop_folder(
        source.folder, {"transactions_2024-01-09.csv": "amount\n1\n"}
    )
    for _ in range(2):
        with pytest.raises(DataQualityError, match="^2024-01-07: 1 row[^;]*$"):
            loads.catch_up_late_files(lake, source, Run())

    results = loads.catch_up_late_files(lake, source, make_lenient_run())
    assert [outcome for _, outcome, _ in results] == ["ALREADY_LANDED"] * 4
    assert_expected_marts(lake)
    assert lake.silver_transactions.read([MONDAY]).inputFiles() == monday_files
    final_mtimes = get_table_file_mtimes(lake, "bronze", "silver", "gold")
    cli.main(["catch-up", "--lake", lake.root.path, "--source", source.folder.path])
    assert get_table_file_mtimes(lake, "bronze", "silver", "gold") == final_mtimes


def test_late_account_file_is_appended_without_rewriting_history(lake, source, folder):
    on_time_files = {
        name: text for name, text in FILES.items() if name != ACCOUNTS.file_name(SUNDAY)
    }
    loads.backfill(
        lake,
        made_up.drop_folder(folder / "punctual", on_time_files),
        SUNDAY,
        MONDAY,
        make_lenient_run(),
    )
    existing_files = set(lake.silver_accounts.read().inputFiles())
    loads.catch_up_late_files(lake, source, make_lenient_run())
    assert existing_files < set(
        lake.silver_accounts.read().inputFiles()
    ) and not silver.is_account_history_stale(lake)
    assert_expected_marts(lake)
    refreshed_rows = collect_sorted_rows(lake.silver_accounts.read())
    silver.store_accounts(lake, make_lenient_run())
    assert collect_sorted_rows(lake.silver_accounts.read()) == refreshed_rows


def test_second_account_file_for_same_date_is_deduplicated_against_existing_rows(
    spark, folder, source
):
    existing_df = made_up.accounts(spark, {"account_id": "acc1", "dated": str(SUNDAY)})
    existing_df = existing_df.withColumn(
        "_source_file", F.lit(f"accounts_{SUNDAY}_extra.csv")
    )
    lake = Lake(spark, (folder / "lake").path, {ACCOUNTS: existing_df})
    silver.store_accounts(lake, make_lenient_run())
    bronze.load_accounts(lake, source, SUNDAY, make_lenient_run())
    assert silver.refresh_accounts(lake, make_lenient_run()) == 1
    assert collect_sorted_rows(
        lake.silver_accounts.read(), "account_id", "current_balance"
    ) == [("acc1", 150.0)]


def test_rolled_back_run_is_excluded_from_later_rebuilds(lake, source):
    for run_id in ("good", "bad"):
        loads.load_next_date(lake, source, make_lenient_run(run_id))
    bronze_mtimes = get_table_file_mtimes(lake, "bronze")
    sunday_files = lake.silver_transactions.read([SUNDAY]).inputFiles()
    assert loads.roll_back_runs(lake, ["bad", "GOOD"], make_lenient_run()) == [MONDAY]
    assert collect_sorted_rows(lake.gold_weekly.read(), *WEEKLY_COLUMNS) == [
        EXPECTED_WEEKLY[0],
        EXPECTED_WEEKLY[3],
    ]
    assert lake.silver_transactions.read([SUNDAY]).inputFiles() == sunday_files

    final_mtimes = get_table_file_mtimes(lake, "silver", "gold", "control")
    cli.main(["withdraw", "--lake", lake.root.path, "bad"])
    assert get_table_file_mtimes(lake, "silver", "gold", "control") == final_mtimes
    assert (silver.store_facts(lake, Run()), silver.store_accounts(lake, Run())) == (
        5,
        1,
    )
    assert get_table_file_mtimes(lake, "bronze") == bronze_mtimes


def test_cli_compacts_and_lists_superseded_folders(adopted, capsys):
    fact_table = adopted.silver_transactions
    fact_table.append(fact_table.read([MONDAY]))
    for command in ("compact", "superseded"):
        cli.main([command, "--lake", adopted.root.path])
    assert (
        len(fact_table.read([MONDAY]).inputFiles()) == 1
        and fact_table.read().count() == 4
    )
    superseded_paths = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(f"load_date={MONDAY}")
    ]
    assert len(superseded_paths) == 2 and all(
        Path(path).exists() for path in superseded_paths
    )
