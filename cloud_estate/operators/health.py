"""Per-deployment health report built from the plan, audits, rules, traffic and locks."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.operators.keyed import lookup


def deployment_health(
    prepared: DataFrame,
    plan: DataFrame,
    audited: DataFrame,
    protected: DataFrame,
    exposure: DataFrame,
    classified: DataFrame,
) -> DataFrame:
    """Aggregate the other analyses into one row per deployment. Inapplicable metrics are null."""
    deployment_metrics = _aggregate_metrics(
        "deployment_id",
        pending_changes=(plan, F.count_if(F.col("action") != "none")),
        failed_checks=(audited, F.count_if(F.col("status") != "pass")),
        subnets_locked=(
            protected.where("resource_type = 'subnet'"),
            F.bool_and("protected"),
        ),
    )
    network_metrics = _aggregate_metrics(
        "network_id",
        exposed_subnets=(exposure.where("admin_port"), F.count_distinct("position")),
        denied_flows=(classified.where("verdict = 'Deny'"), F.count("*")),
    )
    report = prepared.join(deployment_metrics, "deployment_id", "left")
    return lookup(report, network_metrics, ["network_id"]).selectExpr(
        "deployment_id",
        "status",
        "network_id",
        "if(status = 'ok', coalesce(pending_changes, 0), NULL) AS pending_changes",
        "coalesce(failed_checks, 0) AS failed_checks",
        "if(network_id IS NULL, NULL, coalesce(exposed_subnets, 0)) AS exposed_subnets",
        "if(network_id IS NULL, NULL, coalesce(denied_flows, 0)) AS denied_flows",
        "subnets_locked",
    )


def _aggregate_metrics(key: str, **metrics: tuple[DataFrame, Column]) -> DataFrame:
    """Aggregate each metric's DataFrame by `key` and full outer join the results."""
    metric_dfs = [
        df.groupBy(key).agg(expr.alias(name)) for name, (df, expr) in metrics.items()
    ]
    return reduce(lambda left, right: left.join(right, key, "full"), metric_dfs)
