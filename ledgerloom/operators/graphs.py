"""Graph algorithms implemented with joins and aggregations, without ever collecting a node's adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import ROWS_PER_SALT_BUCKET, join_group_values
from ledgerloom.runtime.workspace import materialize, get_shared_folder

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node ``id`` with the minimum id in its ``component``, given edges (``a``, ``b``) of numeric ids.

    The minimum node of each component and isolated nodes are omitted. This is the alternating large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows,
    and long paths halve with each iteration. It converges when every component is a star.
    """
    with get_shared_folder(edges.sparkSession).scratch() as scratch:
        oriented_edges = edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
        oriented_edges = materialize(
            oriented_edges.where(F.col("high") != F.col("low")), scratch
        )
        while not _is_star_forest(oriented_edges):
            oriented_edges = materialize(
                _small_star(_large_star(oriented_edges)), scratch
            )
        return materialize(
            oriented_edges.select(
                F.col("high").alias("id"), F.col("low").alias("component")
            )
        )


def _min_lower_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_lower_neighbours(edges).withColumnRenamed("high", "low")
    return join_group_values(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_group_values(edges, _min_lower_neighbours(edges), ["high"])
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "is_high"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.where(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def personalized_page_rank(
    nodes: DataFrame,
    arcs: DataFrame,
    steps: int,
    damping: float,
    arcs_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the personalized PageRank ``score`` of each ``id`` over ``steps`` iterations.

    ``nodes`` has ``id``, ``base`` (the personalization weight and initial score) and ``degree`` (the out-degree);
    ``arcs`` has ``id``, ``degree`` and ``target``. In each iteration a node retains ``1 - damping`` of its base and
    distributes ``damping`` of its score over its outgoing arcs.

    Arcs are partitioned and persisted once, with high-degree nodes salted across buckets, so each iteration
    shuffles only scores and partially aggregated contributions, never the graph.
    """
    num_buckets = F.ceil(F.col("degree") / arcs_per_slice).cast("int")
    salted_arcs = (
        arcs.select(
            "id", F.pmod(F.hash("target"), num_buckets).alias("slice"), "target"
        )
        .repartition("id", "slice")
        .sortWithinPartitions("id", "slice")
        .persist()
    )
    teleport_scores = nodes.select(
        "id", (F.col("base") * (1 - damping)).alias("score"), "degree"
    )
    scores = nodes.select("id", F.col("base").alias("score"), "degree")
    try:
        for step in range(1, steps + 1):
            outgoing_contributions = scores.select(
                "id",
                F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("slice"),
                (F.col("score") * damping / F.col("degree")).alias("score"),
            )
            incoming_contributions = salted_arcs.join(
                outgoing_contributions, ["id", "slice"]
            ).select(F.col("target").alias("id"), "score")
            scores = (
                teleport_scores.unionByName(
                    incoming_contributions, allowMissingColumns=True
                )
                .groupBy("id")
                .agg(F.sum("score").alias("score"), F.max("degree").alias("degree"))
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = materialize(scores)
    finally:
        salted_arcs.unpersist()
    return scores.select("id", "score")
