"""Size thresholds, read from the Spark session configuration.

Each threshold selects between two equivalent execution strategies, so changing it affects
performance and memory usage but never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate row count at which a key is treated as hot and its history is processed in parallel.
HOT_KEY_ROWS = Threshold("spark.cloud_estate.hotKeyRows", 100_000)

# Target rows per task when inventory rows are generated or grouped by deployment.
TASK_ROWS = Threshold("spark.cloud_estate.taskRows", 250_000)

# A dependency graph with more edges than this is traversed with joins instead of within one row.
SMALL_GRAPH_EDGES = Threshold("spark.cloud_estate.smallGraphEdges", 500)

# A rule set with more port intervals than this is indexed by destination port.
RULES_PER_SLICE = Threshold("spark.cloud_estate.rulesPerSlice", 128)

# A network with more subnets than this uses a prefix lookup to match addresses to subnets.
LARGE_NETWORK_SUBNETS = Threshold("spark.cloud_estate.crowdedNetworkSubnets", 256)

# A catalog with more rows than this uses a regular join instead of a broadcast join.
BROADCAST_ROWS = Threshold("spark.cloud_estate.broadcastRows", 10_000)
