"""Shared filters over the Silver facts, used by the reports.

The null-date check shares a predicate with a column from the code lookup. When facts are derived on the fly, a
standalone predicate would be pushed down below the casts and every date would be parsed twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.casts import has_text
from ledgerloom.functions.money import check_money_overflow

# Transaction types and channels used in business logic; all are matched exactly.
PURCHASE = "PURCHASE"
PAYMENT = "PAYMENT"
FEE = "FEE"
INTEREST = "INTEREST"
REFUND = "REFUND"
ONLINE, IN_STORE = "ONLINE", "IN_STORE"


def is_transaction_type(transaction_type: str) -> Column:
    return F.col("transaction_type") == transaction_type


def decimal_signed_amount() -> Column:
    """Return the signed amount as an exact decimal, checked for overflow."""
    return check_money_overflow("_signed_money", "_signed_amount")


def resolvable(facts: DataFrame) -> DataFrame:
    """Return facts whose code has a debit/credit indicator.

    The marts aggregate these facts; the rest are only reported as unresolvable.
    """
    return facts.where("_is_resolvable")


def filter_dated_resolvable(facts: DataFrame) -> DataFrame:
    """Return resolvable facts with a valid transaction date."""
    return resolvable(facts).dropna(subset=["transaction_date", "_side"])


def get_postings(facts: DataFrame) -> DataFrame:
    """Return facts with an account, date and signed amount, adding decimal ``net`` and its negation ``spend``."""
    valid_df = facts.dropna(subset=["account_id", "transaction_date", "_signed_amount"])
    return valid_df.withColumn("net", decimal_signed_amount()).withColumn(
        "spend", -F.col("net")
    )


def get_billable_postings(facts: DataFrame) -> DataFrame:
    """Return postings whose transaction code affects the balance."""
    return get_postings(facts.where("_is_billable"))


def get_purchases(facts: DataFrame) -> DataFrame:
    """Return postings of type PURCHASE."""
    return get_postings(facts.where(is_transaction_type(PURCHASE)))


def get_merchant_purchases(facts: DataFrame) -> DataFrame:
    """Return purchases with a non-blank merchant name."""
    return get_purchases(facts.where(has_text("merchant_name")))
