"""Connected components of a graph given as pairs of ids, by hooking and shortcutting joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root): for every node of the links (a, b) the smallest node that it reaches.

    Each round a node takes the smallest label among its own and its neighbours', and then that label's own label, so a
    chain of n links needs about log n rounds.  The labels of a round are stored, which bounds the lineage.  Empty links
    give an empty result.  The joins are sort-merge joins, because labels grow with the input: in compressed files they look
    small enough to be broadcast long before the driver could hold them.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "labels")
    while True:
        near = both.join(labels.hint("merge"), both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hooked = labels.join(near.hint("merge"), "node").select("node", "root", F.least("root", "near").alias("low"))
        # What a node learnt is passed on to the label that it had, so whole trees hook at once.
        told = hooked.groupBy(F.col("root").alias("low")).agg(F.min("low").alias("lower"))
        new = hooked.join(told.hint("merge"), "low", "left").select("node", F.coalesce("lower", "low").alias("root"), F.col("root").alias("old"))
        new = stored(new, "labels")
        labels = new.select("node", "root")
        if new.where("root != old").isEmpty():
            return labels
