"""Preflight checks for subnet problems that can occur even with valid deployment inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.conventions import SUBNET_BITS, SUBNET_LAYOUT
from cloud_estate.functions.addresses import format_cidr, cidr_subnet
from cloud_estate.operators.deployments import address_prefixes
from cloud_estate.operators.keyed import lookup
from cloud_estate.operators.subnets import allocate_subnets, explode_subnets


def misreported_prefixes(prepared_deployments: DataFrame) -> DataFrame:
    """Return subnets whose CIDR block in the deployment outputs differs from the deployed block.

    Outputs assign blocks in the order of the requested names, but deployed subnets have fixed
    slots. `finding` is `wrong_block`, or `not_deployed` for a name not in `SUBNET_LAYOUT`.
    """
    subnet_names = F.col("subnet_names")
    block = F.col("block")
    reported_prefixes = F.arrays_zip(
        subnet_names.alias("subnet_name"),
        address_prefixes(block, subnet_names).alias("reported_prefix"),
    )
    position = F.array_position(F.lit(list(SUBNET_LAYOUT)), F.col("subnet_name"))
    deployed_prefix = F.when(
        position > 0, format_cidr(cidr_subnet(block, SUBNET_BITS, position - 1))
    )
    return (
        prepared_deployments.where("status = 'ok'")
        .select("deployment_id", "block", F.inline(F.array_distinct(reported_prefixes)))
        .withColumn("deployed_prefix", deployed_prefix)
        .where("reported_prefix IS DISTINCT FROM deployed_prefix")
        .withColumn(
            "finding",
            F.expr("if(deployed_prefix IS NULL, 'not_deployed', 'wrong_block')"),
        )
        .drop("block")
    )


def obstructed_subnets(
    prepared_deployments: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return planned subnets whose CIDR block overlaps existing subnets with a different name.

    Conflicting subnets must be removed before the plan can be applied. They are aggregated per
    network first, so deployments that share a network are never joined to its individual subnets.
    """
    planned_subnets = allocate_subnets(networks).where("error IS NULL")
    existing_subnets = explode_subnets(networks).selectExpr(
        "network_id", "subnet_name AS obstacle", "managed", "block"
    )
    is_conflict = F.expr(
        "obstacle != subnet_name AND block.first_ip <= last_ip AND first_ip <= block.last_ip"
    )
    conflicts = (
        lookup(existing_subnets, planned_subnets, ["network_id"], "inner", is_conflict)
        .groupBy("network_id", "subnet_name", "cidr")
        .agg(
            F.count("*").alias("obstacle_count"),
            F.count_if(~F.col("managed")).alias("hand_made_count"),
            F.min("obstacle").alias("first_obstacle"),
        )
    )
    deployable = prepared_deployments.where("status = 'ok'").select(
        "deployment_id", "network_id"
    )
    return lookup(deployable, conflicts, ["network_id"], "inner")
