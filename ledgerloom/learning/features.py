"""Features derived from typed transactions and shared by several models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.postings import IN_STORE, ONLINE
from ledgerloom.operators.joins import broadcast_if_small

CHANNELS = (ONLINE, IN_STORE, "PHONE", "ATM")


def encode_channel() -> Column:
    """Encode the channel as its one-based index in ``CHANNELS``, or 0 if unknown or null."""
    return F.zeroifnull(F.array_position(F.lit(list(CHANNELS)), F.col("channel"))).cast(
        "int"
    )


def quantize_log_amount(steps_per_unit: int) -> Column:
    """Quantize ``log1p(abs(amount))`` to integer steps. Unlike doubles, their sums do not depend on row order."""
    return F.floor(F.log1p(F.abs("amount")) * steps_per_unit)


def is_amount_multiple_of(unit: int) -> Column:
    """Check whether the amount is a multiple of ``unit``, as is typical of fees and cash withdrawals."""
    return F.col("amount") % unit == 0


def with_known_type(transactions: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``known_type``, the minimum transaction type listed for the row's code. The join never duplicates rows."""
    type_lookup = codes.groupBy("transaction_code").agg(
        F.min("transaction_type").alias("known_type")
    )
    return transactions.join(
        broadcast_if_small(type_lookup), "transaction_code", "left"
    )
