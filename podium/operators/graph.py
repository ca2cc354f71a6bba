"""Connected components over membership in groups, without pair edges.

Members of one group are all linked, so a group is treated as a hub:
labels flow member -> group -> member as minimum aggregates, and a
pointer-jumping step (label of the label) shortens long chains. No step
emits the pairs of a group, a large group is combined map-side, and
lineage is cut after every round with a reliable checkpoint in the
session's checkpoint folder, so a lost executor replays one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import shared_dir


def connected_components(nodes: DataFrame, membership: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every node: the smallest node id linked to it through shared groups.

    ``nodes`` has column ``node``; ``membership`` has ``node`` and ``group``
    (any column type). Nodes in no group are their own component. Output:
    ``node``, ``component``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    member = membership.select("node", "group").distinct().checkpoint()
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_rounds):
        hub = member.join(labels, "node").groupBy("group").agg(F.min("label").alias("hub_label"))
        via_hub = member.join(hub, "group").select("node", F.col("hub_label").alias("label"))
        spread = labels.unionByName(via_hub).groupBy("node").agg(F.min("label").alias("label"))
        target = spread.select(F.col("node").alias("_t"), F.col("label").alias("_tl"))
        jumped = spread.join(target, spread["label"] == target["_t"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label")
        )
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return labels.select("node", F.col("label").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Each node with its component and the component's node count."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")
