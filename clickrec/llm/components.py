"""Connected components of a link table, by label spreading and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with one node of its component.

    ``links`` has long columns ``a`` and ``b``. Each round a node takes the
    smallest label among its neighbours, then the label of that label, which
    halves the remaining distance; rounds stop when no label changes. Callers
    pass chains rather than stars, so that no node has many links and no task
    gathers a component. Returns (node, label), label the smallest node
    reached. An empty link table gives an empty result.
    """
    edges = stored(links.where("a != b").select("a", "b")
                   .union(links.where("a != b").select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.col("a"), F.min("b")).alias("label")), "labels")
    while True:
        nearest = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        spread = stored(labels.join(nearest, "node").select(
            "node", F.least("label", "near").alias("label"),
            (F.col("near") < F.col("label")).alias("moved")), "labels")
        if spread.where("moved").isEmpty():
            return spread.select("node", "label")
        targets = spread.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(spread.drop("moved").join(targets, "label")
                        .select("node", F.col("next").alias("label")), "labels")
