"""Fraud risk propagation over the bipartite graph of accounts and the merchants they buy from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.postings import get_merchant_purchases
from ledgerloom.models.verdicts import get_latest_verdicts
from ledgerloom.operators.graphs import personalized_page_rank
from ledgerloom.operators.joins import join_group_values
from ledgerloom.runtime.workspace import materialize

ACCOUNT, MERCHANT = "ACCOUNT", "MERCHANT"


def propagate_risk(
    facts: DataFrame, reviews: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score accounts and merchants with personalized PageRank.

    One unit of risk is split evenly among the seed nodes: accounts with a confirmed fraudulent purchase.
    """
    edges = materialize(
        join_group_values(
            get_merchant_purchases(facts),
            get_latest_verdicts(reviews).where("verdict"),
            ["transaction_id"],
            "left",
        )
        .groupBy("account_id", "merchant_name")
        .agg((F.count("verdict") > 0).alias("fraud"))
    )
    endpoints = F.stack(
        F.lit(2),
        F.lit(ACCOUNT),
        "account_id",
        "fraud",
        F.lit(MERCHANT),
        "merchant_name",
        F.lit(False),
    )
    nodes = materialize(
        edges.select(endpoints.alias("node_type", "node", "fraud"))
        .groupBy("node_type", "node")
        .agg(F.count("*").alias("degree"), F.bool_or("fraud").alias("is_source"))
        .withColumn("id", F.monotonically_increasing_id())
    )

    def build_node_lookup(node_type: str, join_key: str, alias: str) -> DataFrame:
        matching_nodes = nodes.where(F.col("node_type") == node_type)
        return matching_nodes.select(
            F.col("node").alias(join_key), F.struct("id", "degree").alias(alias)
        )

    both_directions = F.stack(
        F.lit(2),
        "buyer.id",
        "buyer.degree",
        "seller.id",
        "seller.id",
        "seller.degree",
        "buyer.id",
    )
    directed_edges = (
        edges.join(build_node_lookup(ACCOUNT, "account_id", "buyer"), "account_id")
        .join(build_node_lookup(MERCHANT, "merchant_name", "seller"), "merchant_name")
        .select(both_directions.alias("id", "degree", "target"))
    )
    seed_weight = F.col("is_source").cast("double") / max(
        nodes.where("is_source").count(), 1
    )
    scores = personalized_page_rank(
        nodes.withColumn("base", seed_weight), directed_edges, iterations, damping
    )
    return nodes.join(scores, "id").select(
        "node_type", "node", "degree", "is_source", F.col("score").alias("risk")
    )
