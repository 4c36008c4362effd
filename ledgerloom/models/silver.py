"""Silver layer: the typed code lookup, the account history and the transaction facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import ACCOUNTS, AUDIT_COLUMNS, CODES, LOAD_DATE, ROW_NUMBER
from ledgerloom.functions.casts import (
    file_date,
    to_boolean,
    to_date,
    to_integer,
    to_number,
)
from ledgerloom.functions.money import to_money
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.ordered import last_row_per_group

# Valid values of the debit/credit indicator.
DEBIT, CREDIT = "DR", "CR"

# Deduplication order: for each account and file date, keep the last row by these columns.
ACCOUNT_ROW_ORDER = (ROW_NUMBER, "_source_file")

# Public columns that downstream consumers rely on. The tables also store internal columns for this package's jobs.
HISTORY_COLUMNS = (*ACCOUNTS.columns, "_record_valid_from", *AUDIT_COLUMNS)
FACT_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_code",
    "transaction_type",
    "merchant_name",
    "channel",
    "_signed_amount",
    "_is_resolvable",
    *AUDIT_COLUMNS,
    LOAD_DATE,
)


def is_invalid_side(indicator_col: str = "debit_credit_indicator") -> Column:
    """Check whether the debit/credit indicator is set but not exactly DR or CR. Null is missing, not invalid."""
    return F.col(indicator_col).isNotNull() & ~F.col(indicator_col).isin(DEBIT, CREDIT)


def build_code_lookup(bronze_codes: DataFrame) -> DataFrame:
    """Build the code lookup from all Bronze code rows, casting ``affects_balance`` to boolean."""
    typed_df = bronze_codes.withColumn("affects_balance", to_boolean("affects_balance"))
    return typed_df.select(*CODES.columns, *AUDIT_COLUMNS)


def build_account_history(
    bronze_accounts: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate accounts to the last row per account and file date, and cast the columns.

    Each row is valid from its file date. The output has ``HISTORY_COLUMNS`` plus the credit limit and balance as
    exact decimals. ``num_partitions`` sets the shuffle partition count; by default Spark chooses it.
    """
    dated_df = bronze_accounts.withColumn(
        "_record_valid_from", file_date("_source_file")
    )
    deduplicated_df = last_row_per_group(
        dated_df,
        ["account_id", "_record_valid_from"],
        ACCOUNT_ROW_ORDER,
        num_partitions,
    )
    typed_df = deduplicated_df.withColumns(
        {
            "_limit_text": F.col("credit_limit"),
            "_balance_text": F.col("current_balance"),
            "credit_limit": to_number("credit_limit"),
            "current_balance": to_number("current_balance"),
            "open_date": to_date("open_date"),
            "billing_cycle_start": to_integer("billing_cycle_start"),
            "billing_cycle_end": to_integer("billing_cycle_end"),
        }
    )
    return typed_df.select(
        *HISTORY_COLUMNS,
        to_money(F.col("_limit_text"), F.col("credit_limit")).alias("_limit_money"),
        to_money(F.col("_balance_text"), F.col("current_balance")).alias(
            "_balance_money"
        ),
    )


def cast_transactions(bronze_transactions: DataFrame) -> DataFrame:
    """Cast the date and amount of Bronze transactions, keeping the raw amount string in ``_amount_text``."""
    return bronze_transactions.withColumns(
        {
            "_amount_text": F.col("amount"),
            "amount": to_number("amount"),
            "transaction_date": to_date("transaction_date"),
        }
    )


def build_transaction_facts(
    bronze_transactions: DataFrame, codes: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Cast batch or streaming transactions, left join them to the Bronze code lookup and derive signed amounts.

    A transaction appears once per matching lookup row, or once with a null type if its code is unmatched. Credits
    are positive and debits negative. A fact is resolvable if its code has a debit/credit indicator, even an invalid one.

    The output has ``FACT_COLUMNS`` plus the row number, the indicator, the billable flag, the signed amount as an
    exact decimal, and any extra lookup columns listed in ``carry``.
    """
    code_lookup = codes.select(
        "transaction_code",
        "transaction_type",
        F.col("debit_credit_indicator").alias("_side"),
        F.coalesce(to_boolean("affects_balance"), F.lit(False)).alias("_is_billable"),
        *carry,
    )
    side = F.col("_side")

    def apply_sign(amount_col: str) -> Column:
        return F.when(side == DEBIT, -F.col(amount_col)).when(
            side == CREDIT, F.col(amount_col)
        )

    return (
        cast_transactions(bronze_transactions)
        .withColumn("_money", to_money(F.col("_amount_text"), F.col("amount")))
        .join(broadcast_if_small(code_lookup), "transaction_code", "left")
        .withColumns(
            {
                "_signed_amount": apply_sign("amount"),
                "_signed_money": apply_sign("_money"),
                "_is_resolvable": side.isNotNull(),
            }
        )
        .select(
            *FACT_COLUMNS, ROW_NUMBER, "_side", "_is_billable", "_signed_money", *carry
        )
    )
