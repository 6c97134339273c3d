"""Connected components of a link table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Labels each node of ``links`` (a, b) with the smallest node that it can reach: (node, label).

    In each round a node takes the smallest label among its neighbours, then
    the label of that label, which about halves the distance left.  Rounds end
    when no label changes.  Labels are checkpointed every round, so a lost
    executor repeats no earlier one.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).filter("a IS NOT NULL AND b IS NOT NULL").distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        seen = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("seen"))
        lower = labels.join(seen, "node").select("node", F.col("label").alias("old"), F.least("label", "seen").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        moved = checkpointed(lower.join(jump, "via").select("node", "old", F.least("via", "next").alias("label")))
        labels = moved.select("node", "label")
        if moved.filter("label < old").isEmpty():
            return labels
