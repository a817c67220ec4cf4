"""Grouping article-code spellings that share barcodes, as connected components.

Two codes denote one article when they occur with the same barcode, directly
or through a chain of other codes.  Components are found by min-label
propagation over the bipartite code-barcode graph, one Spark job per round:

1. every barcode takes the least label among its codes;
2. every code takes the least label among its barcodes and its own;
3. pointer jumping: every code takes the label of its label, which halves
   the remaining chain length.

Only distinct (code, barcode) pairs enter the graph, so repeated plan lines do
not weigh on it; minima are mergeable, so a barcode or code with very many
links is reduced by partial aggregation.  Each round's labels are checkpointed
to the shared folder, which keeps the lineage one round deep and lets a lost
executor recompute only the current round.  The loop ends when no label
changes, however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planrollup.session import checkpoint_root


def code_barcode_links(*tables: DataFrame) -> DataFrame:
    """Distinct (sku, barcode) pairs with both set, from every given table."""
    pairs = None
    for t in tables:
        p = t.where(F.col("sku").isNotNull() & F.col("barcode").isNotNull()).select("sku", "barcode")
        pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.distinct()


def code_nodes(*tables: DataFrame) -> DataFrame:
    nodes = None
    for t in tables:
        n = t.where(F.col("sku").isNotNull()).select("sku")
        nodes = n if nodes is None else nodes.unionByName(n)
    return nodes.distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(sku, group_sku)``: the least code of each code's component, in binary order."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = links.checkpoint(eager=True)
    labels = nodes.select("sku", F.col("sku").alias("label")).checkpoint(eager=True)
    while True:
        by_barcode = links.join(labels, "sku").groupBy("barcode").agg(F.min("label").alias("_bl"))
        offered = links.join(by_barcode, "barcode").groupBy("sku").agg(F.min("_bl").alias("_offer"))
        stepped = labels.join(offered, "sku", "left").select(
            "sku", F.least("label", F.coalesce("_offer", "label")).alias("label")
        )
        targets = stepped.select(F.col("sku").alias("_target"), F.col("label").alias("_jump"))
        jumped = stepped.join(targets, stepped["label"] == targets["_target"], "left").select(
            "sku", F.least("label", F.coalesce("_jump", "label")).alias("label")
        )
        new_labels = jumped.checkpoint(eager=True)
        old = labels.select("sku", F.col("label").alias("_old"))
        changed = new_labels.join(old, "sku").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            return labels.select("sku", F.col("label").alias("group_sku"))


def sku_alias_groups(plan: DataFrame, edits: DataFrame) -> DataFrame:
    """Each code with the least code of its barcode-linked group and the group's size."""
    groups = connected_components(code_nodes(plan, edits), code_barcode_links(plan, edits))
    sizes = groups.groupBy(F.col("group_sku").alias("_g")).agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, groups["group_sku"] == sizes["_g"]).select("sku", "group_sku", "group_size")
