"""Quarantine invalid Bronze transactions and sample transactions for manual audit."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import ARRIVAL_ORDER, LOAD_DATE
from ledgerloom.functions.arrays import concat_matching_names
from ledgerloom.functions.casts import has_text, to_date, to_number
from ledgerloom.models.silver import is_invalid_side
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.layout import is_clustered_by
from ledgerloom.operators.ordered import top_n_per_group
from ledgerloom.quality.checks import CheckResult, raise_on_failures
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.table import Table


def with_quarantine_reasons(
    bronze_transactions: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return each raw Bronze row once, with a ``reasons`` column listing the rules it fails (empty string if valid)."""
    rules = {
        "NO_ACCOUNT": ~has_text("account_id"),
        "BAD_DATE": to_date("transaction_date").isNull(),
        "BAD_AMOUNT": to_number("amount").isNull(),
        "UNRESOLVABLE": ~F.col("resolvable"),
        "BAD_SIDE": F.col("bad_side"),
    }
    flagged_df = _with_code_side_flags(bronze_transactions, codes)
    return flagged_df.select(
        *bronze_transactions.columns, concat_matching_names(rules).alias("reasons")
    )


def quarantine_invalid_rows(
    bronze_transactions: DataFrame,
    codes: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
) -> None:
    """Overwrite the valid and quarantine tables, then reconcile row counts to detect lost or duplicated rows."""
    flagged_df = with_quarantine_reasons(bronze_transactions, codes)
    valid_df = flagged_df.where(F.col("reasons") == "").drop("reasons")
    invalid_df = flagged_df.where(F.col("reasons") != "")

    def overwrite_and_count(table: Table, df: DataFrame) -> int:
        table.overwrite(df)
        return table.read().count()

    valid_count, quarantined_count, bronze_count = run_concurrently(
        flagged_df.sparkSession,
        [
            partial(
                overwrite_and_count,
                valid_table,
                (
                    valid_df
                    if is_clustered_by(bronze_transactions, LOAD_DATE)
                    else valid_table.clustered(valid_df)
                ),
            ),
            partial(
                overwrite_and_count,
                quarantine_table,
                quarantine_table.clustered(invalid_df),
            ),
            bronze_transactions.count,
        ],
    )
    raise_on_failures(
        [
            CheckResult(
                "row(s) unaccounted for",
                "quarantine",
                abs(bronze_count - valid_count - quarantined_count),
            )
        ]
    )


def stratified_sample(
    bronze_transactions: DataFrame,
    codes: DataFrame,
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` resolvable rows and as many unresolvable rows per load date.

    Rows are selected by the lowest hash of their arrival position, so the sample is deterministic.
    ``weight`` is the number of source rows that each sampled row represents.
    """
    stratum_key = [LOAD_DATE, "resolvable"]
    population_df = _with_code_side_flags(bronze_transactions, codes).select(
        *ARRIVAL_ORDER, "resolvable", "transaction_id", "account_id", "amount"
    )
    sample_df = top_n_per_group(
        population_df,
        stratum_key,
        [F.xxhash64(F.lit(seed), *ARRIVAL_ORDER), *ARRIVAL_ORDER],
        sample_size,
        "_draw",
    )
    stratum_counts = population_df.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return sample_df.join(stratum_counts, stratum_key).select(
        *population_df.columns, "stratum_rows", weight.alias("weight")
    )


def _with_code_side_flags(
    bronze_transactions: DataFrame, codes: DataFrame
) -> DataFrame:
    """Flag whether each code has any debit/credit side, and any invalid one, in the code list. The join never fans out."""
    code_flags = codes.groupBy("transaction_code").agg(
        F.bool_or(F.col("debit_credit_indicator").isNotNull()).alias("resolvable"),
        F.bool_or(is_invalid_side()).alias("bad_side"),
    )
    flagged_df = bronze_transactions.join(
        broadcast_if_small(code_flags), "transaction_code", "left"
    )
    return flagged_df.fillna(False, ["resolvable", "bad_side"])
