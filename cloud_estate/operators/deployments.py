"""Validate deployment inputs and derive each deployment's network and desired resources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.conventions import (
    GLOBALLY_NAMED_TYPES,
    INPUT_DEFAULTS,
    INPUT_ALLOWED_VALUES,
    NETWORK_GROUP_SUFFIX,
    NETWORK_NAME_SUFFIX,
    REQUIRED_INPUTS,
    SUBNET_BITS,
    TAGGED_TYPE,
)
from cloud_estate.functions.addresses import (
    can_split,
    format_cidr,
    parse_block,
    cidr_subnet,
)
from cloud_estate.functions.maps import empty_map, merge_maps, drop_null_values
from cloud_estate.functions.text import (
    escape_template,
    ascii_lower,
    compile_template,
    fill_template,
)
from cloud_estate.operators.keyed import broadcast_if_small, lookup, repartition_by_key

Domains = Mapping[str, Sequence[str]]


def apply_defaults(
    deployments: DataFrame, defaults: Mapping[str, str] = INPUT_DEFAULTS
) -> DataFrame:
    """Fill null or missing optional inputs with defaults and count them in `defaulted_count`."""
    default_cols = {name: F.lit(value) for name, value in defaults.items()} | {
        "tags": empty_map()
    }
    inputs = {
        name: F.col(name) if name in deployments.columns else F.lit(None)
        for name in default_cols
    }
    filled = {
        name: F.coalesce(inputs[name], default)
        for name, default in default_cols.items()
    }
    defaulted_count = sum(value.isNull().cast("int") for value in inputs.values())
    return deployments.withColumns({**filled, "defaulted_count": defaulted_count})


def validate_deployments(
    deployments: DataFrame, domains: Domains = INPUT_ALLOWED_VALUES
) -> DataFrame:
    """Return one row per violation: a missing required input or a value outside its domain."""
    return apply_defaults(deployments).select(
        "deployment_id", F.inline(_violations(domains))
    )


def filter_valid_deployments(deployments: DataFrame) -> DataFrame:
    """Return the deployments that pass validation, with defaults applied."""
    return apply_defaults(deployments).where(_is_valid())


def resolve_networks(deployments: DataFrame, networks: DataFrame) -> DataFrame:
    """Look up each deployment's network by its conventional name and resource group.

    Applies defaults first. Adds wanted_name, match_count, and the network_id and network_space of
    the match with the lowest ID.
    """
    name_prefix = F.concat("license_plate", F.lit("-"), "environment")
    with_join_keys = apply_defaults(deployments).withColumns(
        {
            "wanted_name": F.concat(name_prefix, F.lit(NETWORK_NAME_SUFFIX)),
            "wanted_group": F.concat(name_prefix, F.lit(NETWORK_GROUP_SUFFIX)),
        }
    )
    matches = networks.groupBy(
        F.col("name").alias("wanted_name"),
        F.col("resource_group").alias("wanted_group"),
    ).agg(
        F.count("*").alias("match_count"),
        F.min("network_id").alias("network_id"),
        F.min_by("address_space", "network_id").alias("network_space"),
    )
    return lookup(with_join_keys, matches, ["wanted_name", "wanted_group"]).fillna(
        0, ["match_count"]
    )


def address_prefixes(block: Column, subnet_names: Column) -> Column:
    """Allocate a CIDR from the block per subnet name, in list order. Duplicate names share one."""
    return F.transform(
        _subnet_slots(subnet_names),
        lambda slot: format_cidr(cidr_subnet(block, SUBNET_BITS, slot)),
    )


def prepare_deployments(deployments: DataFrame, networks: DataFrame) -> DataFrame:
    """Enrich deployments with defaults, their network, its first address `block` and a status.

    The status is ok, or the first failed check: invalid_input, no_network, bad_block or
    bad_subnet_names.
    """
    has_invalid_name = F.exists(
        _subnet_slots(F.col("subnet_names")),
        lambda slot: slot.isNull() | (slot >= 2**SUBNET_BITS),
    )
    status = (
        F.when(~_is_valid(), "invalid_input")
        .when(F.col("network_id").isNull(), "no_network")
        .when(~can_split(F.col("block"), SUBNET_BITS), "bad_block")
        .when(has_invalid_name, "bad_subnet_names")
        .otherwise("ok")
    )
    return (
        resolve_networks(deployments, networks)
        .withColumn("block", parse_block(F.get("network_space", 0)))
        .withColumn("status", status)
        .withColumn(
            "network_id", F.expr("if(status = 'invalid_input', NULL, network_id)")
        )
    )


def get_deployment_outputs(prepared: DataFrame) -> DataFrame:
    """Return each prepared deployment's status, network and address prefixes."""
    prefixes = F.array_join(
        address_prefixes(F.col("block"), F.col("subnet_names")), ","
    )
    return prepared.select(
        "deployment_id",
        "status",
        "network_id",
        F.when(F.col("network_id").isNotNull(), F.col("wanted_name")).alias(
            "network_name"
        ),
        F.when(F.col("status") == "ok", prefixes).alias("address_prefixes"),
    )


def expand_resources(
    valid_deployments: DataFrame,
    catalog: DataFrame,
    stage: str = "platform",
    row_count: int | None = None,
) -> DataFrame:
    """Build the desired inventory: one row per valid deployment and resource in a catalog stage.

    Keeps the deployment columns, replacing `tags` with the resource's tags, and adds resource_key,
    resource_type, name, resource_group, properties, depends_on and subnet_slot. The result is
    partitioned by deployment_id using `repartition_by_key`, sized for `row_count` if given and for
    the output row count otherwise.
    """
    properties = merge_maps(
        F.transform_values("settings", lambda _, value: escape_template(value)),
        F.transform_values(
            "property_templates", lambda _, template: compile_template(template)
        ),
    )
    entries = catalog.where(F.col("stage") == stage).select(
        "stage",
        "resource_key",
        "resource_type",
        "depends_on",
        "subnet_slot",
        compile_template(F.col("name_template")).alias("name"),
        compile_template(F.col("group_template")).alias("resource_group"),
        drop_null_values(properties).alias("properties"),
    )
    resource_cols = {
        "name": fill_template(F.col("name")),
        "resource_group": fill_template(F.col("resource_group")),
        "properties": F.transform_values(
            "properties", lambda _, value: fill_template(value)
        ),
        "tags": F.when(F.col("resource_type") == TAGGED_TYPE, F.col("tags")),
    }
    # Repartition first for parallelism: the input is small, but the catalog join fans it out.
    repartitioned = repartition_by_key(
        valid_deployments,
        "deployment_id",
        row_count or valid_deployments.count() * entries.count(),
    )
    return (
        _with_catalog_entries(repartitioned, entries, "stage", [stage])
        .withColumns(resource_cols)
        .drop("stage")
    )


def find_name_collisions(valid_deployments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return resources whose names must be globally unique but collide across valid deployments."""
    entries = catalog.select(
        "resource_key",
        "resource_type",
        compile_template(F.col("name_template")).alias("template"),
    )
    requested_names = _with_catalog_entries(
        valid_deployments, entries, "resource_type", GLOBALLY_NAMED_TYPES
    ).select(
        "deployment_id",
        "resource_key",
        "resource_type",
        ascii_lower(fill_template(F.col("template"))).alias("name"),
    )
    collisions = (
        requested_names.groupBy("resource_type", "name")
        .agg(
            F.count_distinct("deployment_id").alias("claimant_count"),
            F.min("deployment_id").alias("first_deployment_id"),
        )
        .where("claimant_count > 1")
    )
    return lookup(requested_names, collisions, ["resource_type", "name"], "inner")


def build_expected_names(
    deployments: DataFrame, catalog: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the expected `name` per deployment and given resource_key; null without a template."""
    templates = catalog.select(
        "resource_key", compile_template(F.col("name_template")).alias("name")
    )
    exploded = apply_defaults(deployments).withColumn(
        "resource_key", F.explode(F.lit(list(keys)))
    )
    joined = lookup(exploded, broadcast_if_small(templates), ["resource_key"])
    return joined.withColumn("name", fill_template(F.col("name")))


def _with_catalog_entries(
    deployments: DataFrame, entries: DataFrame, join_key: str, key_values: Sequence[str]
) -> DataFrame:
    """Join each deployment to the catalog entries whose `join_key` is in `key_values`."""
    exploded = deployments.withColumn(join_key, F.explode(F.lit(list(key_values))))
    return lookup(exploded, broadcast_if_small(entries), [join_key], "inner")


def _subnet_slots(subnet_names: Column) -> Column:
    return F.transform(
        subnet_names, lambda name: F.array_position(subnet_names, name) - 1
    )


def _input_checks(domains: Domains) -> list[tuple[str, Column, Column, str]]:
    """Return a (field, violation condition, reported value, reason) tuple for each check."""
    null_string = F.lit(None).cast("string")
    return [
        (name, F.col(name).isNull(), null_string, "required")
        for name in REQUIRED_INPUTS
    ] + [
        (name, ~F.col(name).isin(*allowed), F.col(name), "not_allowed")
        for name, allowed in domains.items()
    ]


def _violations(domains: Domains) -> Column:
    def build_violation(field: str, value: Column, reason: str) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            value.alias("value"),
            F.lit(reason).alias("reason"),
        )

    violations = [
        F.when(is_violated, build_violation(field, value, reason))
        for field, is_violated, value, reason in _input_checks(domains)
    ]
    return F.array_compact(F.array(*violations))


def _is_valid() -> Column:
    is_valid = F.lit(True)
    for _, is_violated, _, _ in _input_checks(INPUT_ALLOWED_VALUES):
        is_valid &= ~is_violated
    return is_valid
