"""Weekly merchant rankings and fuzzy clustering of merchant names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.casts import has_text
from ledgerloom.functions.money import money_sum
from ledgerloom.functions.periods import week_start
from ledgerloom.models.postings import get_merchant_purchases
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.joins import broadcast_if_small, join_group_values
from ledgerloom.operators.near_matches import build_one_edit_edges
from ledgerloom.operators.ordered import top_n_per_group
from ledgerloom.runtime.workspace import materialize


def rank_top_merchants_by_week(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` merchants by spend, with their spend share and previous week's rank.

    Avoids a full sort of each week's merchants. The previous rank is the number of merchants that ranked at or
    above the merchant in that week, which tasks can count in parallel.
    """
    week = F.col("week_start_date")
    spend = F.col("total_spend")
    name = F.col("merchant_name")
    merchant_totals = materialize(
        get_merchant_purchases(facts)
        .groupBy(
            week_start("transaction_date").alias("week_start_date"), "merchant_name"
        )
        .agg(
            money_sum("spend").alias("total_spend"),
            F.count("*").alias("purchase_count"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    join_keys = ["week_start_date", "merchant_name"]
    week_totals = merchant_totals.groupBy("week_start_date").agg(
        F.sum(spend).alias("week_spend")
    )
    top_merchants = top_n_per_group(
        merchant_totals, ["week_start_date"], [spend.desc(), name], top_n, "spend_rank"
    )

    previous_week_keys = top_merchants.select(
        F.date_sub(week, 7).alias("week_start_date"), name
    )
    previous_spend = merchant_totals.join(
        broadcast_if_small(previous_week_keys), join_keys
    ).select(week, name.alias("leader"), spend.alias("leader_spend"))
    ranks_at_or_above = (spend > F.col("leader_spend")) | (
        (spend == F.col("leader_spend")) & (name <= F.col("leader"))
    )
    previous_ranks = (
        merchant_totals.join(broadcast_if_small(previous_spend), "week_start_date")
        .where(ranks_at_or_above)
        .groupBy(
            F.date_add(week, 7).alias("week_start_date"),
            F.col("leader").alias("merchant_name"),
        )
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    share = F.try_divide(
        spend.cast("double"), F.col("week_spend").cast("double")
    ).alias("spend_share")
    return (
        top_merchants.join(week_totals, "week_start_date")
        .join(previous_ranks, join_keys, "left")
        .select(
            week,
            "spend_rank",
            name,
            spend,
            "purchase_count",
            "accounts",
            share,
            "previous_rank",
        )
    )


def normalize_merchant_name(name: Column) -> Column:
    """Lowercase ASCII letters, collapse and trim spaces, and strip a trailing store number such as `` #12``."""
    cleaned = F.trim(
        F.regexp_replace(
            F.translate(name, ascii_uppercase, ascii_lowercase), " {2,}", " "
        )
    )
    return F.regexp_replace(cleaned, r" #\d+\z", "")


def cluster_merchant_names(transactions: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each merchant name to a canonical name, the most frequent one in its connected component of fuzzy matches.

    Names match if their normalized forms are equal, or are one edit apart and both at least ``min_length`` long.
    """
    names = materialize(
        transactions.where(has_text("merchant_name"))
        .groupBy("merchant_name")
        .agg(F.count("*").alias("name_rows"))
        .withColumns(
            {
                "text": normalize_merchant_name(F.col("merchant_name")),
                "name_id": F.monotonically_increasing_id(),
            }
        )
    )
    normalized = names.groupBy("text").agg(F.min("name_id").alias("id"))
    components = connected_components(
        build_one_edit_edges(normalized.where(F.length("text") >= min_length))
    )
    cluster_ids = normalized.join(components, "id", "left").select(
        "text", F.coalesce("component", "id").alias("cluster")
    )
    members = join_group_values(names, cluster_ids, ["text"])
    clusters = members.groupBy("cluster").agg(
        F.min_by("merchant_name", F.struct(-F.col("name_rows"), "merchant_name")).alias(
            "canonical_name"
        ),
        F.count("*").alias("cluster_names"),
        F.sum("name_rows").alias("cluster_rows"),
    )
    return join_group_values(members, clusters, ["cluster"]).select(
        "merchant_name", "name_rows", "canonical_name", "cluster_names", "cluster_rows"
    )
