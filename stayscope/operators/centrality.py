"""How central each node is in a network whose links run through shared groups.

Two nodes are linked as strongly as the number of groups they share (listings, by the
guests who reviewed both).  A walker follows links by their strength and, with
probability ``1 - follow``, starts anew at any node; a node's score is the share of
time the walker spends there.  Links are never listed, since a group of many members
would give a quadratic number: what a node receives through a group is the group's sum
less the node's own part, so each round adds up by group and then by node.

Because links have no direction, all eigenvalues of a step lie between ``-follow`` and
``follow``.  Chebyshev's weights for that interval need about a quarter of the plain
rounds.  Nodes without links all score alike; their score is known beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.sources.storage import shared_folder


def shared_group_centrality(members: DataFrame, node: str, group: str, follow: float = 0.85,
                            tolerance: float = 1e-5) -> DataFrame:
    """``node, score`` for every node in ``members``; scores are positive and add up to 1.

    Rounds end when no score changes by more than ``tolerance`` of itself.
    """
    shared_folder(members.sparkSession)
    pairs = members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    sizes = pairs.groupBy("g").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    linked = pairs.join(sizes, "g").checkpoint()
    weights = linked.groupBy("n").agg(F.sum("others").alias("weight"), F.count(F.lit(1)).alias("groups")).checkpoint()
    nodes = pairs.select("n").distinct()
    total, joined = nodes.count(), weights.count()
    if not total:
        return nodes.select(F.col("n").alias(node), F.lit(0.0).alias("score"))
    alone = (1 - follow) / (total - follow * (total - joined))

    scores = weights.select("n", "weight", "groups", F.lit(alone).alias("before"), F.lit(alone).alias("score"))
    pace, changed = 1.0, joined > 0
    while changed:
        sent = linked.join(scores.select("n", (F.col("score") / F.col("weight")).alias("part")), "n")
        received = (linked.join(sent.groupBy("g").agg(F.sum("part").alias("sum")), "g")
                    .groupBy("n").agg(F.sum("sum").alias("sum")))
        plain = alone + follow * (F.col("sum") - F.col("groups") * F.col("score") / F.col("weight"))
        step = F.col("before") + pace * (plain - F.col("before"))
        scores = (scores.join(received, "n")
                  .select("n", "weight", "groups", F.col("score").alias("before"), step.alias("score")).checkpoint())
        pace = 1 / (1 - follow ** 2 * pace / (2 if pace == 1 else 4))
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.abs("score"))).first()[0]
        changed = change > tolerance
    return nodes.join(scores, "n", "left").select(F.col("n").alias(node), F.coalesce("score", F.lit(alone)).alias("score"))
