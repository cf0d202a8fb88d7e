"""Maintain the subnet registry: each network's planned subnets merged with its manual subnets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.operators.keyed import flag_matches
from cloud_estate.operators.subnets import allocate_subnets, validate_manual_subnets
from cloud_estate.sources.store import Store, Table
from cloud_estate.sources.tables import read_table

SUBNET_REGISTRY = Table(
    "register",
    """network_id BIGINT, subnet_name STRING, origin STRING, cidr STRING, first_ip BIGINT,
    last_ip BIGINT, rule_set STRING""",
    key=["network_id", "subnet_name"],
    updatable=True,
)
REJECTED = Table(
    "quarantine",
    """network_id BIGINT, position INT, subnet_name STRING, cidr STRING, rule_set STRING,
    reason STRING""",
)


def register_subnets(spark: SparkSession, input_dir: str, state_dir: str) -> DataFrame:
    """Upsert new or changed planned and manual subnets, and return the updated registry.

    A manual subnet overrides a planned subnet with the same name.
    """
    networks = read_table(spark, input_dir, "networks")
    planned = allocate_subnets(networks).where("error IS NULL")
    accepted, rejected = validate_manual_subnets(networks)
    manual = flag_matches(
        accepted, planned, SUBNET_REGISTRY.key, "was_planned"
    ).withColumn("origin", F.expr("if(was_planned, 'replaced', 'added')"))
    planned_only = planned.join(accepted, SUBNET_REGISTRY.key, "left_anti").withColumn(
        "origin", F.lit("planned")
    )
    subnets = planned_only.select(SUBNET_REGISTRY.columns).union(
        manual.select(SUBNET_REGISTRY.columns)
    )

    store = Store(spark, state_dir)
    with store.commit() as commit:
        commit.merge(SUBNET_REGISTRY, subnets.subtract(store.read(SUBNET_REGISTRY)))
        commit.replace(REJECTED, rejected)
    return store.read(SUBNET_REGISTRY)
