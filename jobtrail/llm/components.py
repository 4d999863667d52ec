"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of links (a, b); a component is named by its smallest node.

    In every round a node takes the smallest label among its neighbours and hands
    it on to the node that its old label names; then labels of labels are followed.
    The number of rounds grows with the logarithm of a component's width. Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    links = links.select("a", "b").where("a <> b")
    links = materialize(links.union(links.select("b", "a")).distinct(), "links")
    labels = materialize(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct(), "components")
    while True:
        one, other = (labels.select(F.col("node").alias(end), F.col("component").alias(f"label_{end}")) for end in "ab")
        across = links.join(one, "a").join(other, "b")
        offers = (
            across.select(F.col("b").alias("node"), "label_a")
            .union(across.select(F.col("label_b"), "label_a"))
            .groupBy("node").agg(F.min("label_a").alias("offer"))
        )
        lowered = labels.join(offers, "node", "left").select(
            "node", F.least("component", F.coalesce("offer", "component")).alias("lower"), F.col("component").alias("old"))
        lowered = materialize(lowered, "components")
        followed = lowered.join(lowered.select(F.col("node").alias("lower"), F.col("lower").alias("next")), "lower")
        labels = materialize(followed.select("node", F.col("next").alias("component"), (F.col("next") != F.col("old")).alias("moved")), "components")
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
