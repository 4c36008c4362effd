"""Audits of the transaction code list against the transactions that use it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import CODES, LOAD_DATE
from ledgerloom.functions.money import money_sum_if
from ledgerloom.functions.periods import week_start
from ledgerloom.models.postings import (
    PURCHASE,
    is_transaction_type,
    decimal_signed_amount,
    resolvable,
)
from ledgerloom.models.silver import is_invalid_side, build_transaction_facts


def audit_codes(bronze_transactions: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each listed or used code with its highest-priority finding and the number of transactions using it."""
    listed_codes = codes.select(
        "transaction_code", "debit_credit_indicator", F.lit(True).alias("listed")
    )
    used_codes = bronze_transactions.select(
        "transaction_code", LOAD_DATE, F.lit(False).alias("listed")
    )
    is_listed = F.col("listed")
    finding = (
        F.when(
            F.col("transaction_code").isNull() | (F.col("list_rows") == 0), "UNKNOWN"
        )
        .when(F.col("invalid_side_rows") > 0, "INVALID_SIDE")
        .when(F.col("lacks_side"), "NO_SIDE")
        .when(F.col("list_rows") > 1, "REPEATED")
        .when(F.col("transaction_rows") == 0, "UNUSED")
        .otherwise("OK")
    )
    return (
        used_codes.unionByName(listed_codes, allowMissingColumns=True)
        .groupBy("transaction_code")
        .agg(
            F.count_if(is_listed).alias("list_rows"),
            F.count_if(is_invalid_side()).alias("invalid_side_rows"),
            F.count_if(~is_listed).alias("transaction_rows"),
            F.min(LOAD_DATE).alias("first_load_date"),
            F.max(LOAD_DATE).alias("last_load_date"),
            F.bool_or(is_listed & F.col("debit_credit_indicator").isNull()).alias(
                "lacks_side"
            ),
        )
        .withColumn("finding", finding)
        .drop("lacks_side")
    )


def compute_code_change_impact(
    bronze_transactions: DataFrame, old_codes: DataFrame, new_codes: DataFrame
) -> DataFrame:
    """Return the account-weeks whose transaction count, purchase count or net amount would change under ``new_codes``.

    Both code lists are applied in a single join, so the transactions are read and cast only once.
    """
    old_tagged = old_codes.select(*CODES.columns, F.lit(False).alias("is_new"))
    new_tagged = new_codes.select(*CODES.columns, F.lit(True).alias("is_new"))
    facts = resolvable(
        build_transaction_facts(
            bronze_transactions, old_tagged.unionByName(new_tagged), carry=["is_new"]
        )
    )
    version_filters = {"old": ~F.col("is_new"), "new": F.col("is_new")}

    def metrics_struct(version: str) -> Column:
        return F.struct(
            *(
                F.col(f"{version}_{name}").alias(name)
                for name in ("transactions", "purchases", "net")
            )
        )

    return (
        facts.withColumn("net", decimal_signed_amount())
        .groupBy("account_id", week_start("transaction_date").alias("week_start_date"))
        .agg(
            *(
                F.count_if(condition).alias(f"{version}_transactions")
                for version, condition in version_filters.items()
            ),
            *(
                F.count_if(condition & is_transaction_type(PURCHASE)).alias(
                    f"{version}_purchases"
                )
                for version, condition in version_filters.items()
            ),
            *(
                money_sum_if(condition, "net").alias(f"{version}_net")
                for version, condition in version_filters.items()
            ),
        )
        .where(metrics_struct("old") != metrics_struct("new"))
    )
