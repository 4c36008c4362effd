"""Access to a folder of exported tables, the input to each package's predefined queries."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.feeds import ACCOUNTS, CODES, LOAD_DATE, TRANSACTIONS
from ledgerloom.functions.casts import file_date
from ledgerloom.models.silver import build_account_history, build_transaction_facts
from ledgerloom.operators.layout import estimate_num_partitions
from ledgerloom.runtime.frames import collect_distinct_dates
from ledgerloom.runtime.workspace import create_workspace
from ledgerloom.sources.inbox import Inbox
from ledgerloom.sources.lake import Lake


class Dataset:
    """Bronze tables, ingestion receipts, inbox and fraud reviews, each read from ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read("bronze_transactions", TRANSACTIONS.bronze_schema())

    @cached_property
    def accounts(self) -> DataFrame:
        """Bronze account rows. The load date is parsed from the source file name, its only source."""
        df = self._read("bronze_accounts", ACCOUNTS.bronze_schema())
        return df.withColumn(LOAD_DATE, file_date("_source_file"))

    @cached_property
    def codes(self) -> DataFrame:
        return self._read("bronze_transaction_codes", CODES.bronze_schema())

    @cached_property
    def reviews(self) -> DataFrame:
        schema = "review_id bigint, transaction_id string, reviewed_at timestamp, is_fraud boolean"
        return self._read("fraud_reviews", schema)

    @cached_property
    def receipts(self) -> DataFrame:
        return self._read(
            "bronze_receipts", "feed string, source_file string, rows_written bigint"
        )

    @cached_property
    def inbox(self) -> Inbox:
        return Inbox(
            self._read(
                "inbox_files",
                "file_name string, header_line string, delivered_at timestamp",
            ),
            self._read(
                "inbox_records",
                "record_id bigint, file_name string, record_text string",
            ),
        )

    @cached_property
    def revised_codes(self) -> DataFrame:
        """The pending code list from the inbox, falling back to the Bronze codes if it is missing or invalid."""
        pending_codes = self.inbox.code_list()
        return self.codes if pending_codes is None else pending_codes

    @cached_property
    def facts(self) -> DataFrame:
        """The Silver facts, derived on the fly."""
        return build_transaction_facts(self.transactions, self.codes)

    @cached_property
    def history(self) -> DataFrame:
        """The Silver account history, derived on the fly."""
        return build_account_history(self.accounts)

    @cached_property
    def tasks(self) -> int:
        """Partition count for processing all facts and snapshots, based on the much cheaper Bronze row counts."""
        return estimate_num_partitions(self.transactions, self.accounts)

    @cached_property
    def load_dates(self) -> list[date]:
        """The distinct transaction load dates in ascending order."""
        return sorted(collect_distinct_dates(self.transactions, LOAD_DATE))

    @property
    def last_load_date(self) -> date | None:
        """The latest load date, or None if there are no transactions."""
        return max(self.load_dates, default=None)

    @cached_property
    def last_snapshot_date(self) -> date | None:
        """The latest file date among account rows with a non-null ``account_id``, or None if there is none."""
        return (
            self.accounts.where(F.col("account_id").isNotNull())
            .select(F.max(LOAD_DATE))
            .first()[0]
        )

    def before_last_load(self, days: int) -> date | None:
        """Return the date ``days`` days before the last load date."""
        return self.last_load_date and self.last_load_date - timedelta(days)

    def open_lake(self) -> Lake:
        """Create a lake in the shared folder, with its Bronze layer seeded from this dataset's tables."""
        bronze_tables = {
            TRANSACTIONS: self.transactions,
            ACCOUNTS: self.accounts,
            CODES: self.codes,
        }
        return Lake(
            self.spark, create_workspace(self.spark, "lake").path, bronze_tables
        )

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
