"""Cluster routes by their distribution of incident reasons."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.workspace import checkpointed


def build_route_profiles(
    events: DataFrame, num_top_reasons: int, min_events: int
) -> DataFrame:
    """Return each route's event count and `profile` of reason shares, counting only the most frequent reasons.

    Routes with fewer than `min_events` such events are dropped.
    """
    counts = checkpointed(
        events.groupBy("route_no", "reason").agg(F.expr("count(*) AS weight"))
    )
    totals = (
        counts.groupBy("reason")
        .agg(F.sum("weight").alias("total"))
        .orderBy(F.desc("total"), "reason")
    )
    top_reasons = F.lit([row.reason for row in totals.take(num_top_reasons)]).cast(
        "array<string>"
    )
    top_counts = counts.withColumn(
        "place", F.array_position(top_reasons, F.col("reason"))
    ).where("place > 0")
    shares = ", ".join(
        f"sum(IF(place = {rank}, weight, 0)) / sum(weight)"
        for rank in range(1, num_top_reasons + 1)
    )
    profiles = top_counts.groupBy("route_no").agg(
        F.expr("sum(weight) AS events"), F.expr(f"array({shares}) AS profile")
    )
    return profiles.where(f"events >= {min_events}")


def cluster_routes(
    events: DataFrame,
    num_clusters: int = 4,
    num_top_reasons: int = 10,
    min_events: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return each route's k-means `cluster_no` and its Euclidean `distance` from the cluster centroid."""
    profiles = checkpointed(build_route_profiles(events, num_top_reasons, min_events))
    # MLlib cannot fit fewer than two distinct points.
    if not profiles.selectExpr("min(profile) < max(profile)").first()[0]:
        return profiles.selectExpr(
            "route_no", "events", "1 AS cluster_no", "0D AS distance"
        )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_clusters, seed=seed, initSteps=3, tol=1e-3).fit(vectors)
    assigned = model.transform(vectors).selectExpr(
        "route_no", "events", "profile", "prediction + 1 AS cluster_no"
    )
    means = ", ".join(f"avg(profile[{index}])" for index in range(num_top_reasons))
    centroids = assigned.groupBy("cluster_no").agg(F.expr(f"array({means}) AS centre"))
    distance = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, gap) -> sum + gap))"
    return assigned.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "route_no", "events", "cluster_no", f"{distance} AS distance"
    )
