"""Connected components of a graph whose nodes have few links each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.tables import written


def linked_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a``, ``b``): ``root`` is the component's smallest node.

    Each round a node takes the smallest root among its neighbours and then
    its root's root, so chains shrink quickly; the rounds end when nothing
    changes.  Every round is written below ``folder``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct()
    both = written(both, folder, "links")
    roots = written(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), folder, "roots-0")
    round_no, changed = 0, True
    while changed:
        round_no += 1
        near = (both.join(roots.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        step = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        step = written(step, folder, f"steps-{round_no}")
        above = step.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = step.join(above, "root").select("node", F.least("root", "above").alias("root"), "old")
        jumped = written(jumped, folder, f"roots-{round_no}")
        changed = not jumped.where("root != old").isEmpty()
        roots = jumped.select("node", "root")
    return roots
