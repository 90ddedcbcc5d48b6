"""Connected components of a table of links, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node of ``links`` (``a``, ``b``).

    Each step takes the smallest label among a node and its neighbours, then the label's own label, so
    that the steps grow with the logarithm of a component's width. Every step is written to the work
    folder, which keeps the plan short and lets lost tasks start from there.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("up"), F.col("label").alias("top"))
        step = stored(lower.join(up, lower["label"] == up["up"]).select("node", "old", F.least("label", "top").alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels
