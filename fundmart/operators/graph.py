"""Connected components, and those of the fund-ticker identity graph.

In that graph nodes are cnpj values and ticker values; an edge joins a cnpj and a ticker
that appear together on a record.  Components are found on the cnpj side:
each ticker links all its cnpjs to the smallest of them (a star, never all
pairs), and min-label propagation with pointer jumping runs over those
cnpj-cnpj edges until no label changes.  Every round is a pair of joins and a
grouped minimum, and the label table is checkpointed to the session's
checkpoint folder each round so lineage stays short however long the chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.session import checkpoint_dir


def min_label_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of its component.

    ``edges`` holds undirected (src, dst) pairs and ``nodes`` every node.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        # Each node takes the smallest label among itself and its neighbours.
        offered = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of one's label.
        parent = spread.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        hop = spread.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        new = hop.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def identity_clusters(links: DataFrame) -> DataFrame:
    """Cluster every cnpj and ticker of ``links`` (cnpj, ticker) into connected components.

    Returns (node, node_kind, cluster_id, cluster_funds, cluster_tickers);
    cluster_id is the smallest cnpj (as text) of the component.
    """
    pairs = links.select("cnpj", "ticker").where(F.col("cnpj").isNotNull() & F.col("ticker").isNotNull()).distinct()
    hub = pairs.groupBy("ticker").agg(F.min("cnpj").alias("hub"))
    star = pairs.join(hub, "ticker").select(F.col("cnpj").alias("src"), F.col("hub").alias("dst")).where(F.col("src") != F.col("dst"))
    cnpjs = pairs.select(F.col("cnpj").alias("node")).distinct()
    labels = min_label_components(star, cnpjs)

    fund_nodes = labels.select(F.col("node"), F.lit("cnpj").alias("node_kind"), F.col("label").alias("cluster_id"))
    ticker_nodes = (
        pairs.join(labels.withColumnRenamed("node", "cnpj"), "cnpj")
        .groupBy("ticker")
        .agg(F.min("label").alias("cluster_id"))
        .select(F.col("ticker").alias("node"), F.lit("ticker").alias("node_kind"), "cluster_id")
    )
    nodes = fund_nodes.unionByName(ticker_nodes)
    sizes = nodes.groupBy("cluster_id").agg(
        F.count(F.when(F.col("node_kind") == "cnpj", 1)).alias("cluster_funds"),
        F.count(F.when(F.col("node_kind") == "ticker", 1)).alias("cluster_tickers"),
    )
    return nodes.join(sizes, "cluster_id").select("node", "node_kind", "cluster_id", "cluster_funds", "cluster_tickers")
