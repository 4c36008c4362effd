"""Row counts and totals per load date, used to verify a rerun or a resumed load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.feeds import ACCOUNTS, DAILY_FEEDS, LOAD_DATE, TRANSACTIONS
from ledgerloom.functions.money import money_sum
from ledgerloom.models.postings import decimal_signed_amount
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.sources.lake import Lake


def build_fact_inventory(facts: DataFrame) -> DataFrame:
    """Return the fact count, the unresolvable and null signed amount counts, and the net total for each load date."""
    return facts.groupBy(LOAD_DATE).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(~F.col("_is_resolvable")).alias("unresolvable_rows"),
        F.count_if(F.col("_signed_amount").isNull()).alias("null_signed_rows"),
        money_sum(decimal_signed_amount()).alias("total_signed_amount"),
    )


def build_lake_inventory(lake: Lake) -> DataFrame:
    """Return the run IDs, Bronze row counts and fact totals for each date with an ingested daily file, even if empty."""
    tables = [lake.bronze[feed] for feed in DAILY_FEEDS]
    ingestions = [
        (day, table.receipt(day).run_id)
        for table in tables
        for day in table.landed_dates()
    ]
    ingestions_df = create_local_df(
        lake.spark, ingestions, "load_date date, run_id string"
    )
    inventory = ingestions_df.groupBy(LOAD_DATE).agg(
        F.collect_set("run_id").alias("landed_by")
    )
    for name, feed in (("transaction_rows", TRANSACTIONS), ("account_rows", ACCOUNTS)):
        counts = (
            lake.bronze[feed]
            .read_landed()
            .groupBy(LOAD_DATE)
            .agg(F.count("*").alias(name))
        )
        inventory = inventory.join(counts, LOAD_DATE, "left")
    inventory = inventory.join(
        build_fact_inventory(lake.silver_transactions.read()), LOAD_DATE, "left"
    )
    return inventory.fillna(
        0, [name for name in inventory.columns if name.endswith("_rows")]
    )
