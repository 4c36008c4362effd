"""Recommend merchants that an account has not purchased from yet.

Label propagation groups accounts that use the same merchants, typically in one town, into communities. A merchant's
score is the fraction of the account's community that buys there, smoothed toward the fraction across all accounts.
Every step is linear in the number of distinct account-merchant pairs: accounts are never cross-joined with each other
or with the full catalogue, but the result is still the exact top N by that score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_group_values
from ledgerloom.operators.ordered import (
    ROWS_PER_BLOCK,
    with_running_total,
    top_n_per_group,
)
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.workspace import materialize
from ledgerloom.sources.table import Table

_INTERACTION_KEY = ("account_id", "merchant_name")
# Label propagation has converged when an iteration reassigns at most this fraction of accounts.
_CONVERGENCE_THRESHOLD = 0.02
# Weight of the global prior, expressed as a number of community members.
_PRIOR_ACCOUNTS = 20
_RANKS_PER_BLOCK = 1 << 12


@dataclass(frozen=True)
class Recommender:
    """A fitted model, stored as three tables in ``folder``. Load a saved model with ``Recommender(folder)``.

    ``bought`` holds the account-merchant interactions, ``members`` each account's community, and ``charts`` the
    merchant rankings for each community, with the global ranking stored under a null community.
    """

    folder: Folder

    @classmethod
    def fit(cls, purchases: DataFrame, folder: Folder) -> Recommender:
        """Train on purchases that have a merchant name and save the model to ``folder``."""
        interactions_table, members_table, rankings_table = (
            Table(folder / name) for name in ("bought", "members", "charts")
        )
        interactions_table.overwrite(
            purchases.groupBy(*_INTERACTION_KEY).agg(F.count("*").alias("visits"))
        )
        num_accounts = max(
            interactions_table.read().select("account_id").distinct().count(), 1
        )
        buyer_counts = (
            interactions_table.read()
            .groupBy("merchant_name")
            .agg(F.count("*").alias("buyers"))
        )
        with folder.scratch() as scratch:
            interactions = materialize(
                join_group_values(
                    interactions_table.read(), buyer_counts, ["merchant_name"]
                ),
                scratch,
            )
            labels, change_counts = _detect_communities(
                interactions, num_accounts, scratch
            )
            members_table.overwrite(labels, made_from={"moves": change_counts})
            rankings_table.overwrite(
                _rank_merchants(
                    materialize(
                        _compute_merchant_scores(
                            interactions, members_table.read(), num_accounts
                        ),
                        scratch,
                    )
                )
            )
        return cls(folder)

    def moves(self) -> list[int]:
        """Return the number of accounts that changed community in each label propagation iteration."""
        return Table(self.folder / "members").version().made_from["moves"]

    def offers(self, top_n: int = 10) -> DataFrame:
        """Return the ``top_n`` best new merchants for each account, or all of them if fewer exist.

        For an account that has purchased from n merchants, only the first n + ``top_n`` entries of two rankings are
        needed: its community's ranking and, for merchants that no one in the community uses, the global ranking.
        """
        interactions, members, rankings = (
            Table(self.folder / name).read() for name in ("bought", "members", "charts")
        )
        community_sizes = members.groupBy("community").agg(F.count("*").alias("size"))
        accounts = join_group_values(members, community_sizes, ["community"])
        accounts = accounts.withColumn(
            "community", F.explode(F.array("community", F.lit(None)))
        )
        candidate_ranks = explode_ranks(accounts, F.col("known") + top_n)
        score = F.col("strength") / (F.col("size") + _PRIOR_ACCOUNTS)
        candidates = join_group_values(
            candidate_ranks, rankings, ["community", "place"]
        ).select(*_INTERACTION_KEY, score.alias("score"))
        unseen = (
            candidates.unionByName(interactions, allowMissingColumns=True)
            .groupBy(*_INTERACTION_KEY)
            .agg(F.max("score").alias("score"), F.count("visits").alias("seen"))
            .where(F.col("seen") == 0)
        )
        top_offers = top_n_per_group(
            unseen,
            ["account_id"],
            [F.desc("score"), F.xxhash64("merchant_name")],
            top_n,
            "offer_rank",
        )
        return top_offers.select("account_id", "offer_rank", "merchant_name", "score")


def explode_ranks(accounts: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row for every ``place`` from 1 to ``max_rank``, repartitioning rank blocks before exploding them."""
    block_start = F.col("first_place")
    blocks = accounts.withColumn(
        "first_place",
        F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK))),
    )
    ranks = F.explode(
        F.sequence(block_start, F.least(block_start + _RANKS_PER_BLOCK - 1, max_rank))
    )
    # Each block is one small row that explodes into thousands, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.repartition(num_partitions, "account_id", block_start)
        .withColumn("place", ranks)
        .drop("first_place")
    )


def with_outcomes(offers: DataFrame, later_purchases: DataFrame) -> DataFrame:
    """Add ``bought_later``, indicating whether the account later purchased from the merchant."""
    purchased_pairs = (
        later_purchases.select(*_INTERACTION_KEY)
        .distinct()
        .withColumn("bought_later", F.lit(True))
    )
    return (
        offers.join(purchased_pairs, list(_INTERACTION_KEY), "left")
        .fillna(False)
        .select(*offers.columns, "bought_later")
    )


def hits(offers: DataFrame) -> DataFrame:
    """Count the offers at each rank and how many of them were followed by a purchase."""
    return offers.groupBy("offer_rank").agg(
        F.count("*").alias("offers"), F.count_if("bought_later").alias("hits")
    )


def _detect_communities(
    interactions: DataFrame, num_accounts: int, scratch: Folder
) -> tuple[DataFrame, list[int]]:
    """Propagate labels until they converge or oscillate (an iteration reduces label changes by 10% or less)."""
    labels = materialize(_initialize_labels(interactions, num_accounts), scratch)
    change_counts = []
    while (
        not change_counts
        or _CONVERGENCE_THRESHOLD * num_accounts < change_counts[-1]
        and (len(change_counts) < 2 or change_counts[-1] < 0.9 * change_counts[-2])
    ):
        previous_labels = labels
        labels = materialize(
            _propagate_labels(interactions, labels, num_accounts), scratch
        )
        change_counts.append(
            labels.join(previous_labels, ["account_id", "community"], "anti").count()
        )
    return labels, change_counts


def _initialize_labels(interactions: DataFrame, num_accounts: int) -> DataFrame:
    """Seed each account's label from a merchant it uses often, down-weighting very small merchants and large chains."""
    merchant_hash = F.xxhash64("merchant_name")
    seed_weight = (
        F.col("visits") * F.log("buyers") * F.log(num_accounts / F.col("buyers"))
    )
    return interactions.groupBy("account_id").agg(
        F.max_by(merchant_hash, F.struct(seed_weight, merchant_hash)).alias("community")
    )


def _propagate_labels(
    interactions: DataFrame, labels: DataFrame, num_accounts: int
) -> DataFrame:
    """Label each merchant with its most overrepresented community, then each account by its merchants' weighted vote."""
    community_sizes = labels.groupBy("community").agg(F.count("*").alias("size"))
    buyers_by_community = (
        interactions.join(labels, "account_id")
        .groupBy("merchant_name", "buyers", "community")
        .count()
    )
    # Leave one buyer out so that an account's own purchase does not reinforce its current label.
    affinity = (F.col("count") - 1) / F.col("buyers") - F.col("size") / num_accounts
    merchant_labels = (
        join_group_values(buyers_by_community, community_sizes, ["community"])
        .groupBy("merchant_name")
        .agg(
            F.max(
                F.struct(F.floor(affinity * 1_000_000).alias("pull"), "community")
            ).alias("home")
        )
        .select("merchant_name", "home.*")
    )
    return (
        join_group_values(interactions, merchant_labels, ["merchant_name"])
        .groupBy("account_id", "community")
        .agg(F.sum("pull").alias("pull"), F.count("*").alias("known"))
        .groupBy("account_id")
        .agg(
            F.max_by("community", F.struct("pull", "community")).alias("community"),
            F.sum("known").alias("known"),
        )
    )


def _compute_merchant_scores(
    interactions: DataFrame, members: DataFrame, num_accounts: int
) -> DataFrame:
    """Score merchants per community as buyer count plus the global prior. The null community gets only the prior."""
    prior = F.col("buyers") * _PRIOR_ACCOUNTS / num_accounts
    return (
        interactions.join(members, "account_id")
        .withColumn("community", F.explode(F.array("community", F.lit(None))))
        .groupBy("community", "merchant_name", "buyers")
        .agg((F.count("community") + prior).alias("strength"))
        .drop("buyers")
    )


def _rank_merchants(merchant_scores: DataFrame) -> DataFrame:
    """Rank each community's merchants by descending ``strength``, without sorting a whole community in one task."""
    keyed = merchant_scores.withColumns(
        {
            "weakness": -F.col("strength"),
            "tie": F.xxhash64("merchant_name"),
            "one": F.lit(1),
        }
    )
    # Break ties with a 64-bit hash, splitting the hash range into a number of blocks based on the row count.
    hashes_per_block = (1 << 62) // (merchant_scores.count() // ROWS_PER_BLOCK + 1)
    ranked = with_running_total(
        keyed, ["community"], ["weakness", "tie"], "one", "place", hashes_per_block
    )
    return ranked.select(*merchant_scores.columns, "place")
