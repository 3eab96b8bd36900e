"""Edition groups: item ids linked, directly or through others, by a shared title.

This is connected components on the bipartite item-title graph, computed by
alternating minimum-label propagation: each title takes the smallest label of
its items, then each item the smallest label of its titles, then each item
the label of its label (a shortcut that halves chain lengths, so long chains
of editions need few rounds). Every step is a ``groupBy`` or an equi-join over
distinct (item, title) links, so a popular title costs one partial aggregate
per task, never a list of its items. The loop stops when no label changes;
labels are checkpointed every round to keep the plan small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.context import ensure_checkpoint_dir

MAX_ROUNDS = 10_000
# Plain propagation rounds before switching to checkpointed shortcut rounds.
PLAIN_ROUNDS = 3


def edition_groups(reviews: DataFrame) -> DataFrame:
    """``item_id, group_id, group_size`` for every distinct item id.

    ``group_id`` is the smallest item id of the group; NULL titles link nothing.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    links = reviews.where(F.col("title").isNotNull()).select("item_id", "title").distinct().checkpoint()
    labels = reviews.select("item_id").distinct().withColumn("label", F.col("item_id")).checkpoint()
    cached = None
    for round_no in range(MAX_ROUNDS):
        title_min = links.join(labels, "item_id").groupBy("title").agg(F.min("label").alias("title_label"))
        item_min = links.join(title_min, "title").groupBy("item_id").agg(F.min("title_label").alias("linked"))
        stepped = labels.join(item_min, "item_id", "left").select(
            "item_id",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("linked"), F.col("label"))).alias("label"),
        )
        if round_no < PLAIN_ROUNDS:
            # Shallow groups (the usual case) settle in these cheap rounds.
            updated = stepped.select("item_id", "label", (F.col("label") < F.col("_old")).alias("_changed")).persist()
        else:
            # Deep chains: checkpoint, then shortcut to the label of one's label (labels are
            # item ids of the same group), which halves path lengths every round. The
            # checkpoint makes the self-join meet a stored table, not a growing plan.
            stepped = stepped.checkpoint()
            parents = stepped.select(F.col("item_id").alias("label"), F.col("label").alias("_parent"))
            jumped = F.least(F.col("label"), F.coalesce(F.col("_parent"), F.col("label")))
            updated = (
                stepped.join(parents, "label", "left")
                .select("item_id", jumped.alias("label"), (jumped < F.col("_old")).alias("_changed"))
                .persist()
            )
        changed = updated.where(F.col("_changed")).count()
        if cached is not None:
            cached.unpersist()
        cached = updated
        labels = updated.select("item_id", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError("edition groups did not converge")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("item_id", F.col("label").alias("group_id"), "group_size")
