"""Audit resources against the naming convention and expected settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.conventions import TAGGED_TYPE, TEMPLATE_FIELDS
from cloud_estate.functions.maps import differing_keys, drop_null_values
from cloud_estate.functions.text import compile_template, fill_template
from cloud_estate.operators.deployments import apply_defaults
from cloud_estate.operators.keyed import broadcast_if_small, lookup

CHECK_COLUMNS = ("resource_type", "property", "expected")


def get_setting_checks(catalog: DataFrame) -> DataFrame:
    """Explode catalog settings into distinct (resource_type, property, expected) rows."""
    entries = catalog.select(
        "resource_type", F.explode("settings").alias("property", "expected")
    )
    return entries.where("expected IS NOT NULL").distinct()


def audit_settings(resources: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per resource and check for its type, with the `actual` value and a status.

    The status is pass, fail or missing.
    """
    return (
        lookup(resources, broadcast_if_small(checks), ["resource_type"], "inner")
        .withColumn("actual", F.try_element_at("properties", "property"))
        .withColumn(
            "status",
            F.when(F.col("actual").isNull(), "missing")
            .when(F.col("actual") == F.col("expected"), "pass")
            .otherwise("fail"),
        )
    )


def audit_names(
    resources: DataFrame, deployments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add each resource's expected_name and a status: ok, mismatch or no_template.

    The result also includes the deployment's `inputs` as a struct, with defaults applied.
    """
    inputs = apply_defaults(deployments).select(
        "deployment_id", F.struct(*TEMPLATE_FIELDS.values(), "tags").alias("inputs")
    )
    templates = catalog.select(
        "resource_key", compile_template(F.col("name_template")).alias("template")
    )
    expected = F.when(
        F.col("inputs").isNotNull(), fill_template(F.col("template"), "inputs.")
    )
    status = (
        F.when(F.col("expected_name").isNull(), "no_template")
        .when(F.col("name") == F.col("expected_name"), "ok")
        .otherwise("mismatch")
    )
    with_inputs = lookup(resources, inputs, ["deployment_id"])
    return (
        lookup(with_inputs, broadcast_if_small(templates), ["resource_key"])
        .withColumn("expected_name", expected)
        .withColumn("status", status)
        .drop("template")
    )


def build_compliance_scorecard(
    resources: DataFrame, deployments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count misnamed, misconfigured and undertagged resources, rolled up by environment and type."""
    checks = (
        get_setting_checks(catalog)
        .groupBy("resource_type")
        .agg(F.collect_list(F.struct("property", "expected")).alias("checks"))
    )

    def is_violated(check: Column) -> Column:
        return ~F.try_element_at("properties", check["property"]).eqNullSafe(
            check["expected"]
        )

    required_tags = F.col("inputs.tags")
    mismatched_tags = differing_keys(
        F.map_keys(drop_null_values(required_tags)), required_tags, F.col("tags")
    )
    violations = {
        "misnamed": F.col("status") == "mismatch",
        "misconfigured": F.col("checks").isNotNull() & F.exists("checks", is_violated),
        "undertagged": (F.col("resource_type") == TAGGED_TYPE)
        & (F.size(mismatched_tags) > 0),
    }
    counts = {
        "resource_count": F.count("*"),
        **{f"{violation}_count": F.count_if(violation) for violation in violations},
        "clean_count": F.count_if(~F.greatest(*violations)),
    }
    name_audit = audit_names(resources, deployments, catalog)
    details = (
        lookup(name_audit, broadcast_if_small(checks), ["resource_type"])
        .withColumns(violations)
        .groupBy("environment", "resource_type")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    level = (
        F.when(F.grouping("environment") == 1, "total")
        .when(F.grouping("resource_type") == 1, "environment")
        .otherwise("detail")
    )
    return (
        details.rollup("environment", "resource_type")
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in counts])
        .select("level", "environment", "resource_type", *counts)
        .withColumn("clean_share", F.col("clean_count") / F.col("resource_count"))
        .drop("clean_count")
    )
