"""Join addresses to their containing subnets, for networks of any size.

In a small network, an address is range-checked against every subnet. In a large network, each
distinct address is resolved once, with an equi-join on the prefix lengths that network uses, and
the result is joined back on the address.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.addresses import network_address, parse_address
from cloud_estate.operators.keyed import keep_first_per_key, lookup
from cloud_estate.settings import LARGE_NETWORK_SUBNETS
from cloud_estate.sources.scratch import materialize

_ANY_ADDRESS = -1


def subnet_precedence() -> list[Column | str]:
    """Return the subnet sort order: longest prefix first, with ties broken by name, then position."""
    return [-F.col("prefix_length"), "subnet_name", "position"]


def crowded_networks(subnets: DataFrame) -> DataFrame | None:
    """Return the networks large enough to use prefix lookup, or None if there are none."""
    large_networks = (
        subnets.groupBy("network_id")
        .agg(
            F.count("*").alias("_count"),
            F.collect_set("prefix_length").alias("_lengths"),
        )
        .where(F.col("_count") > LARGE_NETWORK_SUBNETS.get(subnets.sparkSession))
    )
    return (
        None
        if large_networks.isEmpty()
        else materialize(large_networks, "crowded-networks")
    )


def join_subnets(
    df: DataFrame,
    subnets: DataFrame,
    large_networks: DataFrame | None,
    network_col: str,
    address_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Left join each row to subnets containing its address, always including the best match.

    `network_col` and `address_col` name the columns of `df` to look up. Subnets are ranked
    separately within each `partition_by` group, so every group has its own best match.
    `large_networks` is the result of `crowded_networks` for these subnets.
    """
    probes = df.withColumn("_address", parse_address(F.col(address_col)))
    index = subnets.withColumnRenamed("network_id", network_col)
    join_keys = [network_col]
    if large_networks is not None:
        large_networks = large_networks.withColumnRenamed("network_id", network_col)
        address_key = F.when(F.isnull("_count"), _ANY_ADDRESS).otherwise(
            F.col("_address")
        )
        probes = lookup(probes, large_networks, [network_col]).withColumn(
            "_sought", address_key
        )
        small_network_subnets = lookup(
            index, large_networks, [network_col], "left_anti"
        )
        best_matches = _find_best_matching_subnets(
            probes, index, network_col, partition_by
        )
        index = best_matches.unionByName(
            small_network_subnets.withColumn("_sought", F.lit(_ANY_ADDRESS))
        )
        index = materialize(index, "subnet-index")
        join_keys = [network_col, "_sought"]
    joined = lookup(
        probes, index, join_keys, where=F.expr("_address BETWEEN first_ip AND last_ip")
    )
    return joined.select(
        *df.columns, *subnets.drop("network_id", "first_ip", "last_ip").columns
    )


def _find_best_matching_subnets(
    probes: DataFrame, subnets: DataFrame, network_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return the longest prefix match for each distinct address in a large network."""
    block_key = [network_col, "first_ip", "prefix_length"]
    candidate_blocks = (
        probes.where("_count IS NOT NULL")
        .select(network_col, "_sought", "_lengths")
        .distinct()
        .select(network_col, "_sought", F.explode("_lengths").alias("prefix_length"))
        .withColumn(
            "first_ip", network_address(F.col("_sought"), F.col("prefix_length"))
        )
    )
    deduped_subnets = keep_first_per_key(
        subnets, [*block_key, *partition_by], *subnet_precedence()
    )
    matches = lookup(candidate_blocks, deduped_subnets, block_key, "inner")
    return keep_first_per_key(
        matches, [network_col, "_sought", *partition_by], *subnet_precedence()
    )
