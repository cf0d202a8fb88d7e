"""Address planning: allocate subnets, detect overlaps and find free address ranges.

Two CIDR blocks are either nested or disjoint. Overlaps are therefore found with an equi-join
between a block and its at most 33 enclosing blocks, avoiding an all-pairs comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.conventions import SUBNET_BITS, SUBNET_LAYOUT
from cloud_estate.functions.addresses import (
    block_size,
    network_address,
    can_split,
    format_cidr,
    parse_block,
    cidr_subnet,
)
from cloud_estate.functions.evaluation import optimization_barrier
from cloud_estate.operators.keyed import keep_first_per_key, lookup, prevent_broadcast


def primary_block() -> Column:
    """Parse the first address_space entry as a CIDR block; null if missing or invalid."""
    return parse_block(F.get("address_space", 0))


def explode_subnets(networks: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return one row per entry of a network's subnet list, with its position and parsed `block`."""
    entries = networks.select("network_id", "subnets", *extra_columns).select(
        "*", F.posexplode("subnets").alias("position", "entry")
    )
    return (
        entries.select(
            "*",
            "entry.*",
            optimization_barrier(parse_block(F.col("entry.cidr"))).alias("block"),
        )
        .drop("subnets", "entry")
        .withColumn("usable", F.expr("subnet_name IS NOT NULL AND block IS NOT NULL"))
    )


def get_usable_subnets(networks: DataFrame) -> DataFrame:
    """Return subnets with a name and a valid CIDR block, in the schema used for flow lookups."""
    return (
        explode_subnets(networks)
        .where("usable")
        .select("network_id", "position", "subnet_name", "rule_set", "block.*")
    )


def build_standard_subnets(networks: DataFrame) -> DataFrame:
    """Build each network's standard-layout subnets, in the same schema as `get_usable_subnets`."""
    return (
        _split_into_subnets(networks, SUBNET_LAYOUT, SUBNET_BITS)
        .where("error IS NULL")
        .selectExpr(
            "network_id", "slot AS position", "subnet_name", "rule_set", "block.*"
        )
    )


def allocate_subnets(
    networks: DataFrame,
    layout: Sequence[str] = SUBNET_LAYOUT,
    new_bits: int = SUBNET_BITS,
) -> DataFrame:
    """Split each network's primary block into 2 ** new_bits subnets, assigned in layout order.

    A network that cannot be split yields one row with an error: no_block, bad_block or too_small.
    """
    return _split_into_subnets(networks, layout, new_bits).select(
        "network_id", "slot", "subnet_name", "rule_set", *_block_columns(), "error"
    )


def validate_manual_subnets(networks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split unmanaged subnets into (accepted, rejected), keeping the last valid entry per name."""
    manual = explode_subnets(networks).where("NOT managed")
    accepted = keep_first_per_key(
        manual.where("usable"), ["network_id", "subnet_name"], F.desc("position")
    )
    reason = F.when(F.col("subnet_name").isNull(), "no_name").otherwise("bad_block")
    rejected = manual.where("NOT usable").withColumn("reason", reason)
    return (
        accepted.select("network_id", "subnet_name", *_block_columns(), "rule_set"),
        rejected.select(
            "network_id", "position", "subnet_name", "cidr", "rule_set", "reason"
        ),
    )


def subnet_conflicts(networks: DataFrame) -> DataFrame:
    """Return one row per overlapping pair, subnet outside its address space, and unusable entry."""
    in_space = F.exists(
        "space",
        lambda outer: (outer["first_ip"] <= F.col("block.first_ip"))
        & (F.col("block.last_ip") <= outer["last_ip"]),
    )
    kind = F.when(~F.col("usable"), "unusable").when(
        ~F.coalesce(in_space, F.lit(False)), "outside"
    )
    invalid_subnets = (
        explode_subnets(networks, _address_space_blocks().alias("space"))
        .select("network_id", kind.alias("kind"), "position", "subnet_name")
        .where("kind IS NOT NULL")
    )
    return _find_overlapping_subnets(networks).unionByName(
        invalid_subnets, allowMissingColumns=True
    )


def find_free_address_ranges(networks: DataFrame) -> DataFrame:
    """Return the maximal contiguous ranges of each network's address space not used by a subnet."""
    address_space = networks.select(
        "network_id", F.inline(_address_space_blocks()), F.lit(1).alias("space")
    )
    allocated = get_usable_subnets(networks).withColumn("space", F.lit(0))
    boundaries = address_space.unionByName(
        allocated, allowMissingColumns=True
    ).selectExpr(
        "network_id",
        "space",
        "stack(2, first_ip, 1, last_ip + 1, -1) AS (address, step)",
    )
    # All boundaries of a network come from one input row, which limits the window partition size.
    address_window = Window.partitionBy("network_id").orderBy("address")
    in_space = F.sum(F.expr("step * space")).over(address_window) > 0
    in_subnet = F.sum(F.expr("step * (1 - space)")).over(address_window) > 0
    transitions = (
        boundaries.withColumn("free", in_space & ~in_subnet)
        .withColumn("was_free", F.lag("free", default=False).over(address_window))
        .where("free != was_free")
    )
    return (
        transitions.withColumn("next_turn", F.lead("address").over(address_window))
        .where("free")
        .selectExpr(
            "network_id",
            "address AS first_ip",
            "next_turn - 1 AS last_ip",
            "next_turn - address AS address_count",
        )
    )


def network_overlaps(networks: DataFrame) -> DataFrame:
    """Return, per network, the count and lowest ID of others with an overlapping primary block.

    Private ranges are reused too widely to enumerate the pairs. Networks are instead counted per
    distinct block, and the counts are aggregated across nested blocks.
    """
    block_key = ["prefix_length", "first_ip"]
    network_blocks = (
        networks.select("network_id", primary_block().alias("block"))
        .where("block IS NOT NULL")
        .select("network_id", format_cidr(F.col("block")).alias("cidr"), "block.*")
    )
    block_stats = network_blocks.groupBy(*block_key).agg(
        F.count("*").alias("members"), F.min("network_id").alias("lowest")
    )
    second_lowest_ids = (
        lookup(
            network_blocks,
            block_stats,
            block_key,
            "inner",
            F.expr("network_id != lowest"),
        )
        .groupBy(*block_key)
        .agg(F.min("network_id").alias("second_lowest"))
    )
    summary = block_stats.join(second_lowest_ids, block_key, "left").join(
        _sum_nested_block_members(block_stats), block_key, "left"
    )
    return lookup(network_blocks, summary, block_key).selectExpr(
        "network_id",
        "cidr",
        "members - 1 + coalesce(nested_members, 0) AS overlap_count",
        "members - 1 AS equal_count",
        "least(nested_lowest, if(network_id = lowest, second_lowest, lowest)) AS first_other_id",
    )


def _split_into_subnets(
    networks: DataFrame, layout: Sequence[str], new_bits: int
) -> DataFrame:
    if len(layout) > 2**new_bits:
        raise ValueError(f"{len(layout)} subnets do not fit into {2**new_bits} pieces")
    parent_block = F.col("whole")
    error = (
        F.when(F.get("address_space", 0).isNull(), "no_block")
        .when(parent_block.isNull(), "bad_block")
        .when(~can_split(parent_block, new_bits), "too_small")
    )
    subnet_names = F.when(F.col("error").isNull(), F.lit(list(layout)))
    block = F.when(
        F.col("error").isNull(), cidr_subnet(parent_block, new_bits, F.col("slot"))
    )
    return (
        networks.withColumn("whole", primary_block())
        .select("network_id", "whole", error.alias("error"))
        .select("*", F.posexplode_outer(subnet_names).alias("slot", "subnet_name"))
        .withColumns({"rule_set": F.col("subnet_name"), "block": block})
    )


def _block_columns() -> list[Column | str]:
    return [
        format_cidr(F.col("block")).alias("cidr"),
        "block.first_ip",
        "block.last_ip",
    ]


def _address_space_blocks() -> Column:
    return F.array_compact(F.transform("address_space", lambda cidr: parse_block(cidr)))


def _find_overlapping_subnets(networks: DataFrame) -> DataFrame:
    prefix_lengths = F.array_distinct(
        F.transform(
            "subnets.cidr",
            lambda cidr: F.substring_index(cidr, "/", -1).try_cast("int"),
        )
    )
    inner_blocks = (
        explode_subnets(networks, prefix_lengths.alias("lengths"))
        .where("usable")
        .select("*", "block.*", F.explode("lengths").alias("outer_length"))
        .where("outer_length BETWEEN 0 AND prefix_length")
        .withColumn(
            "outer_start", network_address(F.col("first_ip"), F.col("outer_length"))
        )
    )
    outer_blocks = get_usable_subnets(networks).selectExpr(
        "network_id",
        "prefix_length AS outer_length",
        "first_ip AS outer_start",
        "struct(position, subnet_name) AS enclosing",
    )
    # Identical blocks match in both directions, so keep only one of the two matches.
    dedup_condition = F.expr(
        "outer_length < prefix_length OR enclosing.position < position"
    )
    join_keys = ["network_id", "outer_length", "outer_start"]
    pairs = lookup(
        prevent_broadcast(inner_blocks),
        outer_blocks,
        join_keys,
        "inner",
        dedup_condition,
    )
    return pairs.withColumns(
        {
            "pair": F.expr(
                "sort_array(array(struct(position, subnet_name), enclosing))"
            ),
            "shared_addresses": block_size(F.col("prefix_length")),
        }
    ).selectExpr(
        "network_id",
        "'overlap' AS kind",
        "pair[0].position AS position",
        "pair[1].position AS other_position",
        "pair[0].subnet_name AS subnet_name",
        "pair[1].subnet_name AS other_name",
        "shared_addresses",
    )


def _sum_nested_block_members(blocks: DataFrame) -> DataFrame:
    """Return, per block, the network count and lowest ID over its strict supernets and subnets."""
    row_struct = F.struct(*blocks.columns)
    inner_blocks = (
        blocks.select(row_struct.alias("small"))
        .withColumn(
            "prefix_length", F.explode(F.sequence(F.lit(0), "small.prefix_length"))
        )
        .where("prefix_length < small.prefix_length")
        .withColumn(
            "first_ip", network_address(F.col("small.first_ip"), F.col("prefix_length"))
        )
    )
    outer_blocks = blocks.select("prefix_length", "first_ip", row_struct.alias("large"))
    return (
        lookup(
            prevent_broadcast(inner_blocks),
            outer_blocks,
            ["first_ip", "prefix_length"],
            "inner",
        )
        .selectExpr("stack(2, small, large, large, small) AS (own, other)")
        .groupBy("own.prefix_length", "own.first_ip")
        .agg(
            F.sum("other.members").alias("nested_members"),
            F.min("other.lowest").alias("nested_lowest"),
        )
    )
