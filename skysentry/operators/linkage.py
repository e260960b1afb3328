"""Connected components of client IPs linked by shared cookies.

Two IPs are linked when a non-empty session ID or user ID appears on lines of
both.  The graph is bipartite (IP - cookie token); components are found by
min-label propagation: each token takes the smallest label of its IPs, each IP
the smallest label of its tokens, until nothing changes.  Each round is two
map-side-combined aggregations and a few joins, plus a pointer jump (every
label moves to its label's label) so chains shorten quickly.  Lineage is cut
after every round by writing the labels to the shared checkpoint folder, so a
lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysentry.session import scratch_path


def link_edges(lines: DataFrame) -> DataFrame:
    """Distinct (ip, token) pairs; tokens are typed so a session never equals a user ID."""
    tokens = F.array(
        F.when(F.col("session_id") != "", F.concat(F.lit("s:"), F.col("session_id"))),
        F.when(F.col("user_id") != "", F.concat(F.lit("u:"), F.col("user_id"))))
    return (lines.select("ip", F.explode(tokens).alias("token"))
            .filter(F.col("token").isNotNull()).distinct())


def ip_components(spark: SparkSession, ips: DataFrame, edges: DataFrame) -> DataFrame:
    """(ip, cluster, cluster_size): cluster is the smallest IP of the component.

    Rounds continue until no label changes, so the result is exact however
    long the chains are.  Each round also jumps every label to its label's
    label (still an IP of the same component), which shortens chains quickly.
    """
    root = scratch_path(spark, "ip-components")
    labels = ips.select("ip").distinct().withColumn("label", F.col("ip"))
    labels.write.parquet(f"{root}/labels-0")
    labels = spark.read.parquet(f"{root}/labels-0")
    edges.write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    round_no = 0
    while True:
        round_no += 1
        token_label = (edges.join(labels, "ip")
                       .groupBy("token").agg(F.min("label").alias("tlabel")))
        from_tokens = (edges.join(token_label, "token")
                       .groupBy("ip").agg(F.min("tlabel").alias("nlabel")))
        hooked = labels.join(from_tokens, "ip", "left").select(
            "ip", "label", F.least("label", F.coalesce("nlabel", "label")).alias("hooked"))
        parents = labels.select(F.col("ip").alias("hooked"), F.col("label").alias("grand"))
        jumped = hooked.join(parents, "hooked", "left").select(
            "ip", F.least("hooked", F.coalesce("grand", "hooked")).alias("new"), "label")
        updated = jumped.select("ip", F.col("new").alias("label"),
                                (F.col("new") < F.col("label")).alias("changed"))
        path = f"{root}/labels-{round_no}"
        updated.write.parquet(path)
        labels = spark.read.parquet(path)
        if labels.filter("changed").limit(1).count() == 0:
            break
        labels = labels.drop("changed")
    labels = labels.select("ip", F.col("label").alias("cluster"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("ip", "cluster", "cluster_size")
