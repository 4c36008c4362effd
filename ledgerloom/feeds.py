"""Schemas and file naming conventions for a card issuer's three CSV feeds."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROW_NUMBER = "_source_row_number"
LOAD_DATE = "load_date"
AUDIT_COLUMNS = ("_source_file", "_ingested_at", "_run_id")

# Composite key that uniquely identifies a Bronze transaction and defines a total ordering.
ARRIVAL_ORDER = (LOAD_DATE, ROW_NUMBER)


@dataclass(frozen=True)
class Feed:
    """A source feed. Daily feeds deliver ``<name>_YYYY-MM-DD.csv``; others deliver a single ``<name>.csv``."""

    name: str
    columns: tuple[str, ...]
    daily: bool

    def file_name(self, load_date: date | None = None) -> str:
        """Return the expected file name for ``load_date``."""
        return (
            f"{self.name}_{load_date.isoformat()}.csv"
            if self.daily
            else f"{self.name}.csv"
        )

    def bronze_schema(self, extra_columns: tuple[str, ...] = ()) -> StructType:
        """Return the Bronze schema: row number, string source columns, audit columns and, if daily, load date."""
        fields = [
            StructField(ROW_NUMBER, LongType()),
            *(
                StructField(name, StringType())
                for name in (*self.columns, *extra_columns)
            ),
            StructField("_source_file", StringType()),
            StructField("_ingested_at", TimestampType()),
            StructField("_run_id", StringType()),
        ]
        return StructType(
            [*fields, StructField(LOAD_DATE, DateType())] if self.daily else fields
        )


TRANSACTIONS = Feed(
    "transactions",
    (
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        "transaction_code",
        "merchant_name",
        "channel",
    ),
    daily=True,
)
ACCOUNTS = Feed(
    "accounts",
    (
        "account_id",
        "customer_name",
        "account_status",
        "credit_limit",
        "current_balance",
        "open_date",
        "billing_cycle_start",
        "billing_cycle_end",
    ),
    daily=True,
)
CODES = Feed(
    "transaction_codes",
    (
        "transaction_code",
        "description",
        "debit_credit_indicator",
        "transaction_type",
        "affects_balance",
    ),
    daily=False,
)
DAILY_FEEDS = (TRANSACTIONS, ACCOUNTS)
FEEDS = (*DAILY_FEEDS, CODES)


@dataclass(frozen=True)
class FeedFile:
    """One file of a feed; ``load_date`` is None for the undated code list."""

    feed: Feed
    load_date: date | None = None

    @property
    def name(self) -> str:
        return self.feed.file_name(self.load_date)


def identify(file_name: str) -> FeedFile | None:
    """Parse a file name into its feed and load date. Return None if no feed matches exactly or the date is invalid."""
    if file_name == CODES.file_name():
        return FeedFile(CODES)
    for feed in DAILY_FEEDS:
        if match := re.fullmatch(
            rf"{feed.name}_(\d{{4}}-\d\d-\d\d)\.csv", file_name, re.ASCII
        ):
            try:
                return FeedFile(feed, date.fromisoformat(match[1]))
            except ValueError:
                return None
    return None
