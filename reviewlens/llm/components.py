"""Connected components of a link table, with every step a join or an aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.context import ensure_checkpoint_dir


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node that each node reaches, itself included.

    ``nodes`` has the unique column ``node``; ``links`` has ``a`` and ``b``, in
    either direction, repeats allowed. Each round a node takes the least label
    among its neighbours and then its label's label, so a chain of n links needs
    about log n rounds. A hot node costs one partial aggregate per task. Labels
    only fall, so an unchanged sum means that none changed.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a <> b").distinct().checkpoint()
    linked = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    before = linked.agg(total).first()[0]
    while before is not None:
        heard = both.join(linked, both.b == linked.node).select(F.col("a").alias("node"), "label")
        least = linked.union(heard).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        up = least.select(F.col("node").alias("label"), F.col("label").alias("further"))
        linked = least.join(up, "label").select("node", F.col("further").alias("label")).checkpoint()
        now = linked.agg(total).first()[0]
        if now == before:
            break
        before = now
    return nodes.select("node").join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
