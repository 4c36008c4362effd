"""Run the loads of a lake from the command line or a scheduler."""

import argparse
from collections.abc import Sequence
from datetime import date

from ledgerloom.plans import loads
from ledgerloom.plans.bronze import IngestResult, read_code_list
from ledgerloom.plans.run import Run
from ledgerloom.quality.receipts import audit_lake
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.session import build_session
from ledgerloom.sources.deliveries import DropFolder
from ledgerloom.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    lake = Lake(spark, args.lake)
    run = Run(strict=not args.report_only)
    source = DropFolder(Folder(spark, args.source)) if args.source else None

    match args.command:
        case "backfill":
            _print_ingestion_results(
                loads.backfill(lake, source, args.start, args.end, run)
            )
        case "next-date":
            print(f"processed {loads.load_next_date(lake, source, run) or 'nothing'}")
        case "catch-up":
            _print_ingestion_results(loads.catch_up_late_files(lake, source, run))
        case "reset-watermark":
            loads.reset_watermark(lake, args.to, run, args.confirm)
        case "replay":
            print(
                f"replayed {len(loads.replay(lake, run, read_code_list(source) if source else None))} load date(s)"
            )
        case "withdraw":
            print(
                f"withdrew facts of {len(loads.roll_back_runs(lake, args.run_ids, run))} load date(s)"
            )
        case "audit":
            audit_lake(lake, run.strict).groupBy("feed", "status").count().show()
        case "compact":
            lake.silver_transactions.compact()
        case "superseded":
            print(
                *(
                    path
                    for table in lake.tables()
                    for path in table.superseded_folders()
                ),
                sep="\n",
            )
            return
    print(f"run {run.run_id}: watermark at {lake.watermark()}")


def _print_ingestion_results(results: Sequence[IngestResult]) -> None:
    for file_name, outcome, row_count in results:
        print(f"{file_name}: {outcome}, {row_count} rows")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.set_defaults(source=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("--lake", required=True, help="root folder of the lake")
        subparser.add_argument(
            "--report-only", action="store_true", help="record failed checks and go on"
        )
        return subparser

    backfill = add_command(
        "backfill", "take a range of load dates through Bronze, Silver and Gold"
    )
    backfill.add_argument(
        "--source", required=True, help="drop folder with the CSV files"
    )
    backfill.add_argument(
        "--start", required=True, type=date.fromisoformat, help="first load date"
    )
    backfill.add_argument(
        "--end", required=True, type=date.fromisoformat, help="last load date"
    )

    next_date = add_command(
        "next-date", "process the earliest load date after the watermark"
    )
    next_date.add_argument(
        "--source", required=True, help="drop folder with the CSV files"
    )

    catch_up = add_command(
        "catch-up",
        "load the daily files that arrived after the watermark had passed their date",
    )
    catch_up.add_argument(
        "--source", required=True, help="drop folder with the CSV files"
    )

    reset = add_command("reset-watermark", "set the watermark back before a replay")
    reset.add_argument(
        "--to",
        required=True,
        type=date.fromisoformat,
        help="last load date to keep as it is",
    )
    reset.add_argument(
        "--confirm",
        required=True,
        action="store_true",
        help="say that the reset is intended",
    )

    replay = add_command(
        "replay",
        "rebuild Silver and Gold from Bronze for the dates after the watermark",
    )
    replay.add_argument(
        "--codes-from",
        dest="source",
        help="drop folder with a corrected transaction_codes.csv",
    )

    withdraw = add_command(
        "withdraw", "take what some runs landed out of Silver and Gold"
    )
    withdraw.add_argument(
        "run_ids",
        nargs="+",
        metavar="RUN_ID",
        help="the _run_id of the bad Bronze rows",
    )

    add_command("audit", "recount every landed file against its receipt")
    add_command("compact", "merge the small files of the Silver facts")
    add_command("superseded", "list the data folders that no table uses any more")
    return parser
