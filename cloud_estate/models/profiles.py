"""Cluster networks by traffic profile so that similar networks can share a rule set."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.conventions import SERVICE_PORTS
from cloud_estate.functions.ports import OTHER_SERVICE, service_name
from cloud_estate.operators.flows import deduplicate_flows
from cloud_estate.operators.keyed import lookup
from cloud_estate.sources.scratch import materialize

SHARE_COLUMNS = {
    service: f"{service}_share" for service in (*SERVICE_PORTS, OTHER_SERVICE)
}


def build_network_profiles(flows: DataFrame, min_flows: int = 20) -> DataFrame:
    """Compute each service's share of flows for networks with at least `min_flows` flows."""
    service = service_name(F.col("dst_port"))
    shares = [
        (F.count_if(service == name) / F.count("*")).alias(SHARE_COLUMNS[name])
        for name in SHARE_COLUMNS
    ]
    return (
        deduplicate_flows(
            flows.where("network_id IS NOT NULL"), "network_id", "dst_port"
        )
        .groupBy("network_id")
        .agg(F.count("*").alias("flow_count"), *shares)
        .where(F.col("flow_count") >= min_flows)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, attempts: int = 3
) -> DataFrame:
    """Add each profile's k-means `cluster` and its `distance` to the cluster centroid."""
    share_columns = list(SHARE_COLUMNS.values())
    clustered = _with_clusters(
        materialize(profiles, "profiles"), num_clusters, attempts
    )
    centroids = clustered.groupBy("cluster").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in share_columns]
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in share_columns
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return lookup(clustered, F.broadcast(centroids), ["cluster"]).select(
        *profiles.columns, "cluster", F.sqrt(squared_distance).alias("distance")
    )


def _with_clusters(profiles: DataFrame, num_clusters: int, attempts: int) -> DataFrame:
    """Assign clusters using the best of several k-means runs, to avoid poor local optima.

    K-means needs more distinct profiles than clusters. If there are too few, each distinct profile
    gets its own cluster.
    """
    points = profiles.withColumn("point", F.array(*SHARE_COLUMNS.values()))
    weighted_points = points.groupBy("point").count()
    sample = sorted(row["point"] for row in weighted_points.take(num_clusters + 1))
    if len(sample) <= num_clusters:
        position = F.array_position(
            F.lit(sample).cast("array<array<double>>"), F.col("point")
        )
        return points.withColumn("cluster", position.cast("int") - 1)

    features = array_to_vector(F.col("point"))
    train_data = materialize(weighted_points, "distinct-profiles").withColumn(
        "features", features
    )
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        initSteps=num_clusters,
        maxIter=100,
    )
    models = [kmeans.setSeed(seed).fit(train_data) for seed in range(attempts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points.withColumn("features", features))
