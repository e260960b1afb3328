"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysentry.session import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the (a, b) rows; a component is named by its smallest id.

    Labels start as each id's smallest neighbour and are replaced by their label's label, so long
    chains shorten by half each round. Each round is a stored table; it ends when none changes.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "id"), "labels")
    while True:
        # A link carries the smaller label to both ends and to the label of the other end.
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near.withColumnRenamed("a", "id"), "id").select("id", "component", F.least("component", "near").alias("near"))
        roots = hooked.groupBy("component").agg(F.min("near").alias("root"))
        merged = hooked.join(roots, "component").select("id", "component", F.least("near", "root").alias("next"))
        parents = labels.select(F.col("id").alias("next"), F.col("component").alias("above"))
        labels = stored(merged.join(parents, "next").select("id", F.least("next", "above").alias("component"), (F.least("next", "above") < F.col("component")).alias("changed")), "labels")
        if labels.filter("changed").isEmpty():
            return labels.select("id", "component")
