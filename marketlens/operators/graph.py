"""Connected components of a bipartite graph, and clusters of orders linked by reviews.

Orders and reviews form a bipartite graph with one edge per review row. A
cluster is a connected component with at least two orders, labelled by its
smallest order id. Only reviews on two or more orders can link orders, so the
search runs on those edges alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node over (hub, node) links.

    Returns (node, label). Each round, a hub passes the smallest label among
    its nodes on to them. All nodes with the same old label then take the
    smallest that any of them was passed, and each node jumps to its label's
    own label. Whole groups merge at once, so even a long chain settles in a
    few rounds. Every step is a minimum, which is merged before the shuffle, so
    a hub or a component may hold any share of the nodes. Each round's labels
    are checkpointed to the shared folder to keep the lineage short.
    """
    shared_dir(links.sparkSession)
    labels = links.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        passed = (links.join(labels, "node").groupBy("hub").agg(F.min("label").alias("new"))
                  .join(links, "hub").groupBy("node").agg(F.min("new").alias("new")))
        offers = labels.join(passed, "node")
        merged = offers.join(offers.groupBy("label").agg(F.min("new").alias("best")), "label")
        parents = merged.select(F.col("node").alias("best"), F.col("best").alias("up"))
        updated = (merged.join(parents, "best").select(
            "node", F.least("best", "up").alias("label"), (F.col("label") != F.least("best", "up")).alias("moved"))
            .checkpoint())
        labels = updated.select("node", "label")
        if updated.filter("moved").isEmpty():
            return labels


def review_link_clusters(reviews: DataFrame) -> DataFrame:
    """One row per cluster of two or more orders: smallest order id, orders, reviews."""
    edges = reviews.select(F.col("review_id").alias("hub"), F.col("order_id").alias("node")).distinct()
    shared = edges.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2").select("hub")
    labels = component_labels(edges.join(shared, "hub", "left_semi"))
    members = edges.join(labels, "node")
    return (members.groupBy(F.col("label").alias("cluster_id")).agg(
        F.countDistinct("node").alias("orders"),
        F.countDistinct("hub").alias("reviews"))
        .filter(F.col("orders") >= 2)
        .orderBy("cluster_id"))
