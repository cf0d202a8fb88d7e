"""Derive service tags for flow endpoints from the address ranges published as of the flow's time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.conventions import INTERNET_TAG, NETWORK_TAG
from cloud_estate.functions.addresses import network_address, parse_address, parse_block
from cloud_estate.functions.times import utc_date
from cloud_estate.operators.keyed import lookup
from cloud_estate.sources.scratch import materialize

_ENDPOINTS = ("local", "remote")


def unusable_ranges(ranges: DataFrame) -> DataFrame:
    """Return invalid published ranges with a reason: no_tag or bad_block."""
    reason = F.when(F.col("tag").isNull(), "no_tag").when(
        parse_block(F.col("cidr")).isNull(), "bad_block"
    )
    return ranges.withColumn("reason", reason).where("reason IS NOT NULL")


def with_derived_tags(
    flows: DataFrame, ranges: DataFrame, networks: DataFrame
) -> DataFrame:
    """Set src_tag and dst_tag to arrays of each address's tags as of the flow's timestamp.

    An address gets the tags of all ranges containing it in the latest list published by then, plus
    VirtualNetwork if it is in the flow's network or peer. Other valid addresses default to Internet.
    """
    address_columns = {
        f"{endpoint}_address": parse_address(F.col(f"{endpoint}_ip"))
        for endpoint in _ENDPOINTS
    }
    enriched = _with_effective_tag_list(flows, ranges).withColumns(address_columns)
    addresses = enriched.select(
        "published_at", F.explode(F.array(*address_columns)).alias("address")
    )
    published_tags = materialize(
        _lookup_published_tags(addresses.dropna().distinct(), ranges), "address-tags"
    )
    address_spaces = networks.select(
        "network_id", F.transform("address_space", lambda cidr: parse_block(cidr))
    )

    for key in ("network_id", "peer_network_id"):
        enriched = lookup(enriched, address_spaces.toDF(key, f"{key}_blocks"), [key])
    for endpoint in _ENDPOINTS:
        key = ["published_at", f"{endpoint}_address"]
        enriched = lookup(
            enriched, published_tags.toDF(*key, f"{endpoint}_published"), key
        )

    def tags_by_direction(inbound_endpoint: str, outbound_endpoint: str) -> Column:
        direction = F.col("direction")
        tags = F.when(direction == "Inbound", _endpoint_tags(inbound_endpoint)).when(
            direction == "Outbound", _endpoint_tags(outbound_endpoint)
        )
        return F.coalesce(tags, F.array())

    return enriched.select(
        *flows.drop("src_tag", "dst_tag").columns,
        tags_by_direction("remote", "local").alias("src_tag"),
        tags_by_direction("local", "remote").alias("dst_tag"),
    )


def _with_effective_tag_list(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the effective `published_at`, joining a daily calendar to avoid sorting the flows."""
    dated_flows = flows.withColumn("day", utc_date(F.col("ts")))
    publications = ranges.select(
        utc_date(F.col("published_at")).alias("day"), "published_at"
    )
    days = publications.unionByName(
        dated_flows.select("day"), allowMissingColumns=True
    ).groupBy("day")
    preceding_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    versions = F.array_append(
        "lists", F.max(F.array_max("lists")).over(preceding_window)
    )
    calendar = days.agg(F.collect_set("published_at").alias("lists")).withColumn(
        "lists", versions
    )
    effective_version = F.array_max(
        F.filter("lists", lambda published_at: published_at <= F.col("ts"))
    )
    return lookup(dated_flows, materialize(calendar, "calendar"), ["day"]).withColumn(
        "published_at", effective_version
    )


def _lookup_published_tags(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """Collect each address's tags with an equi-join on every prefix length its tag list uses."""
    parsed = ranges.select(
        "published_at", "tag", parse_block(F.col("cidr")).alias("block")
    )
    blocks = materialize(
        parsed.dropna().select("published_at", "tag", "block.*"), "tag-blocks"
    )
    lengths = blocks.groupBy("published_at").agg(
        F.collect_set("prefix_length").alias("lengths")
    )
    candidate_blocks = (
        lookup(addresses, lengths, ["published_at"], "inner")
        .withColumn("prefix_length", F.explode("lengths"))
        .withColumn(
            "first_ip", network_address(F.col("address"), F.col("prefix_length"))
        )
    )
    matches = lookup(
        candidate_blocks, blocks, ["published_at", "prefix_length", "first_ip"], "inner"
    )
    return matches.groupBy("published_at", "address").agg(
        F.collect_set("tag").alias("tags")
    )


def _endpoint_tags(endpoint: str) -> Column:
    address = F.col(f"{endpoint}_address")

    def contains_address(block: Column) -> Column:
        return address.between(block["first_ip"], block["last_ip"])

    is_internal = F.exists("network_id_blocks", contains_address) | F.exists(
        "peer_network_id_blocks", contains_address
    )
    published_tags = F.coalesce(f"{endpoint}_published", F.array())
    return F.sort_array(
        F.when(is_internal, F.array_union(published_tags, F.lit([NETWORK_TAG])))
        .when(F.size(published_tags) > 0, published_tags)
        .when(address.isNotNull(), F.lit([INTERNET_TAG]))
    )
