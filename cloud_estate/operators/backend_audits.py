"""Audit the requested and configured state backends of deployments."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.conventions import BACKEND_NAME_KEYS, STATE_KEY
from cloud_estate.functions.text import all_non_empty, concat_sorted
from cloud_estate.operators.deployments import build_expected_names
from cloud_estate.operators.inventory import get_current_rows
from cloud_estate.operators.keyed import keep_first_per_key, flag_matches, lookup

_NAME_FIELDS = tuple(BACKEND_NAME_KEYS)
_STATE_FILE_KEY = ("account", "container", "state_key")
_SETTING_FIELDS = ("resource_group", *_STATE_FILE_KEY, "directory_auth")


def audit_backend_runs(
    runs: DataFrame, deployments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare each run's names with those of the best-matching deployment in its subscription.

    The status is bad_input, no_deployment, misnamed or ok. `account_count` is the number of state
    accounts requested for the subscription, which should be one.

    To avoid joining each run to every deployment in its subscription, both sides are exploded into
    all subsets of their three names. The largest common subset determines the best match.
    """
    subsets = [
        subset
        for size in range(len(_NAME_FIELDS) + 1)
        for subset in combinations(_NAME_FIELDS, size)
    ]

    def explode_subsets(df: DataFrame, prefix: str) -> DataFrame:
        names = [F.array(*[prefix + name for name in subset]) for subset in subsets]
        return df.select("*", F.posexplode(F.array(*names)).alias("subset", "names"))

    join_keys = ["subscription_id", "subset", "names"]
    candidates = keep_first_per_key(
        explode_subsets(_with_expected_names(deployments, catalog), "expected."),
        join_keys,
        "deployment_id",
    )
    is_complete = all_non_empty(*map(F.col, ("subscription_id", *_NAME_FIELDS)))
    matches = lookup(
        explode_subsets(runs.where(is_complete), ""), candidates, join_keys, "inner"
    )
    best_matches = keep_first_per_key(
        matches, ["run_id"], -F.size("names"), "deployment_id"
    )
    runs_by_subscription = runs.where(is_complete).groupBy("subscription_id")
    account_counts = runs_by_subscription.agg(
        F.count_distinct("account").alias("account_count")
    )

    joined = runs.join(
        best_matches.select("run_id", "deployment_id", "expected"), "run_id", "left"
    )
    mismatches = F.when(
        F.col("deployment_id").isNotNull(), _mismatched_fields(_NAME_FIELDS)
    )
    status = (
        F.when(~is_complete, "bad_input")
        .when(mismatches.isNull(), "no_deployment")
        .when(mismatches != "", "misnamed")
        .otherwise("ok")
    )
    return lookup(
        joined, account_counts, ["subscription_id"], where=is_complete
    ).select(
        "run_id",
        "account",
        status.alias("status"),
        "deployment_id",
        F.col("expected.account").alias("expected_account"),
        mismatches.alias("wrong_fields"),
        "account_count",
    )


def audit_backend_configs(
    configs: DataFrame, deployments: DataFrame, catalog: DataFrame, resources: DataFrame
) -> DataFrame:
    """Resolve and validate each deployment's effective state backend configuration.

    Each setting takes its latest value from the environment layer, falling back to the module
    layer. The status is incomplete, no_account, no_container or found. `shared_with` counts the
    other deployments that use the same state file and would overwrite this deployment's state.
    """
    precedence = F.struct(F.col("layer") == "environment", "config_id")
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), precedence)).alias(name)
        for name in _SETTING_FIELDS
    ]
    effective_configs = (
        configs.where("layer IN ('module', 'environment')")
        .groupBy("deployment_id")
        .agg(*latest_values)
    )
    expected = (
        F.col("expected")
        .withField("state_key", F.lit(STATE_KEY))
        .withField("directory_auth", F.lit(True))
    )
    is_complete = all_non_empty(*map(F.col, ("resource_group", *_STATE_FILE_KEY)))
    complete_configs = effective_configs.where(is_complete).join(
        deployments, "deployment_id", "left_semi"
    )
    shared_counts = complete_configs.groupBy(*_STATE_FILE_KEY).agg(
        (F.count("*") - 1).alias("shared_with")
    )

    current = get_current_rows(resources)
    accounts = current.where("resource_type = 'storage'").withColumnRenamed(
        "name", "account"
    )
    containers = current.where("resource_type = 'container'").select(
        F.try_element_at("properties", F.lit("account")).alias("account"),
        F.col("name").alias("container"),
    )
    backends = _with_expected_names(deployments, catalog).join(
        effective_configs, "deployment_id", "left"
    )
    backends = flag_matches(
        backends,
        accounts,
        ["subscription_id", "resource_group", "account"],
        "has_account",
    )
    backends = flag_matches(
        backends, containers, ["account", "container"], "has_container"
    )
    status = (
        F.when(~is_complete, "incomplete")
        .when(~F.col("has_account"), "no_account")
        .when(~F.col("has_container"), "no_container")
        .otherwise("found")
    )
    backends = lookup(backends, shared_counts, _STATE_FILE_KEY, where=is_complete)
    return backends.withColumn("expected", expected).select(
        "deployment_id",
        *_SETTING_FIELDS,
        _mismatched_fields(_SETTING_FIELDS).alias("wrong_fields"),
        status.alias("status"),
        "shared_with",
    )


def _with_expected_names(deployments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each deployment's `expected` names as a struct; names not in the catalog are null."""
    names = build_expected_names(deployments, catalog, list(BACKEND_NAME_KEYS.values()))
    fields = [
        F.max(F.when(F.col("resource_key") == key, F.col("name"))).alias(field)
        for field, key in BACKEND_NAME_KEYS.items()
    ]
    return names.groupBy("deployment_id", "subscription_id").agg(
        F.struct(*fields).alias("expected")
    )


def _mismatched_fields(fields: tuple[str, ...]) -> Column:
    def name_if_mismatched(name: str) -> Column:
        expected = F.col("expected")[name]
        return F.when(expected.isNotNull() & ~expected.eqNullSafe(F.col(name)), name)

    return concat_sorted(F.array(*map(name_if_mismatched, fields)))
