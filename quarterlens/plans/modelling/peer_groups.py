"""Cluster filers into peer groups by their expense distribution across account groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import accounts
from quarterlens.operators.ledger import expense_lines
from quarterlens.reporting import materialize_with_metrics
from quarterlens.schemas import DOUBLE, INT, TEXT, schema
from quarterlens.session import create_small_df

CLUSTER_ASSIGNMENTS_SCHEMA = schema(reg_ans=TEXT, cluster_id=INT, distance=DOUBLE)

# Shorter codes are parent accounts, which would double-count their children's balances.
_DETAIL_CODE_LENGTH = 9


def cluster_cost_profiles(lines: DataFrame, clusters: int = 5) -> DataFrame:
    """Return each filer's k-means ``cluster_id`` and ``distance`` from the cluster centroid.

    A cost profile is the share of the filer's positive detail balances in each account group.
    """
    detail_lines = expense_lines(lines).filter(
        F.length("account") >= _DETAIL_CODE_LENGTH
    )
    positive_total = F.sum(F.greatest("amount", F.lit(0))).cast("double")
    group_totals, metrics = materialize_with_metrics(
        detail_lines.groupBy("reg_ans", accounts.group("account").alias("group"))
        .agg(positive_total.alias("spent"))
        .filter(F.col("spent") > 0),
        groups=F.collect_set("group"),
    )
    if not metrics["groups"]:
        return create_small_df(lines.sparkSession, [], CLUSTER_ASSIGNMENTS_SCHEMA)

    amounts = (
        F.when(F.col("group") == group, F.col("spent"))
        for group in sorted(metrics["groups"])
    )
    shares = F.array(
        *(F.sum(amount.otherwise(0.0)) / F.sum("spent") for amount in amounts)
    )
    profiles = group_totals.groupBy("reg_ans").agg(shares.alias("shares"))
    profiles = profiles.withColumn("features", array_to_vector(F.col("shares")))
    k_means = KMeans(
        k=clusters, predictionCol="cluster_id", seed=1, maxIter=50, tol=1e-3
    )
    assignments = k_means.fit(profiles).transform(profiles)

    # One row per cluster, so small enough to broadcast.
    centroids = assignments.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    diffs = F.zip_with("shares", "mean", lambda share, mean: share - mean)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    with_centroid = assignments.join(F.broadcast(centroids), "cluster_id")
    return with_centroid.select("reg_ans", "cluster_id", distance.alias("distance"))
