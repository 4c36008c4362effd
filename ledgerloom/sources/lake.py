"""The table layout of a data lake under a single root directory."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.feeds import CODES, FEEDS, LOAD_DATE, Feed
from ledgerloom.runtime.folders import Folder
from ledgerloom.sources.bronze_table import BronzeTable
from ledgerloom.sources.journal import Journal
from ledgerloom.sources.table import Table


class Lake:
    """Bronze, Silver and Gold tables and their control metadata. Only one run may write to a lake at a time.

    ``legacy_bronze`` maps each feed to Bronze rows ingested before the lake existed. ``atomic_renames`` specifies
    whether directory renames are atomic when the URI scheme does not determine it; see :class:`BronzeTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        legacy_bronze: Mapping[Feed, DataFrame] | None = None,
        atomic_renames: bool | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.bronze = {
            feed: BronzeTable(
                feed,
                self.root / "bronze" / feed.name,
                (legacy_bronze or {}).get(feed),
                atomic_renames,
            )
            for feed in FEEDS
        }
        self.silver_transactions = Table(
            self.root / "silver/transactions", LOAD_DATE, listed=True, sort_writes=False
        )
        self.silver_accounts = Table(self.root / "silver/accounts", listed=True)
        self.silver_codes = Table(self.root / "silver/transaction_codes", listed=True)
        self.corrected_codes = Table(self.root / "silver/corrected_codes")
        self.gold_daily_totals = Table(self.root / "gold/daily_totals")
        self.gold_daily = Table(self.root / "gold/daily_summary", listed=True)
        self.gold_weekly = Table(
            self.root / "gold/weekly_account_summary", "month", listed=True
        )
        self.published = {
            "silver_transactions": self.silver_transactions,
            "silver_accounts": self.silver_accounts,
            "silver_transaction_codes": self.silver_codes,
            "gold_daily_summary": self.gold_daily,
            "gold_weekly_account_summary": self.gold_weekly,
        }
        self.unfinished_landings = self.root / "control/unfinished_landings"
        self.run_log = Journal(self.root / "control/run_log")
        self.check_log = Journal(self.root / "control/failed_checks")
        self._watermarks = Journal(self.root / "control/watermark")
        self._withdrawals = Journal(self.root / "control/withdrawals")

    def create_views(self) -> None:
        """Register the tables as temp views for ``spark.sql``. Each is a snapshot; call again to refresh them."""
        tables = {
            name: table for name, table in self.published.items() if table.exists()
        }
        tables |= {f"bronze_{feed.name}": table for feed, table in self.bronze.items()}
        for name, table in tables.items():
            table.read().createOrReplaceTempView(name)

    def tables(self) -> list[Table]:
        """Return all Silver and Gold tables, including internal ones."""
        return [*self.published.values(), self.corrected_codes, self.gold_daily_totals]

    def free_replaced(self) -> None:
        """Delete superseded Silver and Gold data that was written by this instance."""
        for table in self.tables():
            table.free_replaced()

    def withdrawn_runs(self) -> list[str]:
        """Return the IDs of withdrawn ingestion runs, whose transaction and account rows are excluded."""
        return (self._withdrawals.latest() or {}).get("withdrawn", [])

    def withdraw(self, run_ids: Iterable[str], current_run_id: str) -> None:
        """Mark ingestion runs as withdrawn without modifying any table."""
        already_withdrawn = self.withdrawn_runs()
        if (withdrawn := sorted({*already_withdrawn, *run_ids})) != already_withdrawn:
            self._withdrawals.append(
                {
                    "withdrawn": withdrawn,
                    "run_id": current_run_id,
                    "set_at": datetime.now(UTC),
                }
            )

    def codes_in_force(self) -> DataFrame:
        """Return the code list for new facts: the latest correction, falling back to the write-once Bronze list."""
        return (
            self.corrected_codes.read()
            if self.corrected_codes.exists()
            else self.bronze[CODES].read()
        )

    def watermark(self) -> date | None:
        """Return the load date through which Silver and Gold are complete, or None for a new lake."""
        record = self._watermarks.latest()
        return record and date.fromisoformat(record["watermark"])

    def set_watermark(
        self, load_date: date, run_id: str, redo_until: date | None = None
    ) -> None:
        """Update the watermark, keeping its history. Later dates through ``redo_until`` are marked for reprocessing."""
        if load_date != self.watermark() or redo_until:
            record = {
                "watermark": load_date,
                "redo_until": redo_until or self._redo_until(),
                "run_id": run_id,
            }
            self._watermarks.append(record | {"set_at": datetime.now(UTC)})

    def dates_to_redo(self) -> set[date]:
        """Return the stored load dates that a reset marked for reprocessing and that are still after the watermark."""
        watermark = self.watermark()
        redo_until = self._redo_until()
        return (
            {
                day
                for day in self.silver_transactions.partitions()
                if watermark < day <= redo_until
            }
            if redo_until
            else set()
        )

    def _redo_until(self) -> date | None:
        iso_date = (self._watermarks.latest() or {}).get("redo_until")
        return iso_date and date.fromisoformat(iso_date)
