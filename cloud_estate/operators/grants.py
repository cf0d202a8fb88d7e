"""Reconcile desired and existing role grants, and compute the resulting access."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.conventions import LOGIN_TYPES, STATE_ROLE, SUBSCRIPTION_ROLE
from cloud_estate.functions.scopes import (
    scope_prefix,
    scope_depth,
    storage_scope,
    subscription_scope,
)
from cloud_estate.functions.text import all_non_empty
from cloud_estate.operators.inventory import (
    RESOURCE_KEY,
    get_current_resources,
    get_current_rows,
)
from cloud_estate.operators.keyed import (
    keep_first_per_key,
    flag_matches,
    lookup,
    prevent_broadcast,
)

GRANT_KEY = ("object_id", "role", "scope")


def resolve_principals(logins: DataFrame, identities: DataFrame) -> DataFrame:
    """Add each login's object_id and a status: ok, not_logged_in, unsupported_type or not_found."""
    join_keys = ["account_type", "login_name"]
    can_log_in = F.col("account_type").isin(*LOGIN_TYPES)
    principals = (
        identities.where(can_log_in)
        .groupBy(*join_keys)
        .agg(F.min("object_id").alias("object_id"))
    )
    status = (
        F.when(~all_non_empty(F.col("account_type")), "not_logged_in")
        .when(~can_log_in, "unsupported_type")
        .when(F.col("object_id").isNull(), "not_found")
        .otherwise("ok")
    )
    return lookup(logins, principals, join_keys).withColumn("status", status)


def build_subscription_targets(
    deployments: DataFrame, role: str = SUBSCRIPTION_ROLE
) -> DataFrame:
    """Build targets granting each project's service principals `role` on its subscriptions."""
    subscription_id = F.col("subscription_id")
    with_subscription = deployments.where(all_non_empty(subscription_id))
    return _build_targets(
        with_subscription,
        ["servicePrincipal"],
        role,
        subscription_scope(subscription_id),
    )


def build_state_account_targets(
    deployments: DataFrame, resources: DataFrame
) -> DataFrame:
    """Build targets granting each project's logins the data role on its state accounts."""
    scope_cols = [F.col(name) for name in ("subscription_id", "resource_group", "name")]
    accounts = (
        get_current_rows(resources)
        .where("resource_key = 'storage'")
        .where(all_non_empty(*scope_cols))
    )
    deployment_projects = deployments.select("deployment_id", "license_plate")
    project_accounts = lookup(accounts, deployment_projects, ["deployment_id"], "inner")
    return _build_targets(
        project_accounts, list(LOGIN_TYPES), STATE_ROLE, storage_scope(*scope_cols)
    )


def expand_grants(identities: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one desired grant per identity and distinct target of its project and account type."""
    matched = lookup(
        identities, targets.distinct(), ["license_plate", "account_type"], "inner"
    )
    return matched.select(*GRANT_KEY)


def find_missing_grants(
    desired_grants: DataFrame,
    existing_grants: DataFrame,
    match: Literal["exact", "contains"] = "exact",
) -> DataFrame:
    """Return the distinct desired grants that have no existing match at exactly the same scope.

    With `contains`, any role whose name contains the desired role counts as a match. In both modes,
    missing_by_substring reports whether the grant is missing under substring matching.
    """
    missing_col = {"exact": "missing_exactly", "contains": "missing_by_substring"}[
        match
    ]
    existing_roles = existing_grants.selectExpr(
        "object_id", "scope", "role AS held_role"
    ).distinct()
    is_substring_match = F.col("held_role").contains(F.col("role"))
    return (
        lookup(
            desired_grants,
            existing_roles,
            ["object_id", "scope"],
            where=is_substring_match,
        )
        .groupBy(*desired_grants.columns)
        .agg(
            (F.count_if(F.expr("held_role = role")) == 0).alias("missing_exactly"),
            (F.count("held_role") == 0).alias("missing_by_substring"),
        )
        .where(missing_col)
        .drop("missing_exactly")
    )


def merge_grants(existing_grants: DataFrame, desired_grants: DataFrame) -> DataFrame:
    """Merge into one row per grant, with its origin (existing or added) and earliest granted_at."""
    flagged_existing = existing_grants.withColumn("is_held", F.lit(True))
    return (
        flagged_existing.unionByName(desired_grants, allowMissingColumns=True)
        .groupBy(*GRANT_KEY)
        .agg(
            F.when(F.bool_or("is_held"), "existing").otherwise("added").alias("origin"),
            F.min("granted_at").alias("granted_at"),
        )
    )


def effective_access(resources: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Count the identities with a direct or inherited grant, per current resource and role.

    Each identity is counted only at the widest scope where it holds the role. This makes the counts
    additive across scopes and avoids joining resources to individual identities.
    """
    holder_counts = (
        _with_covering_scope(role_grants)
        .groupBy("scope", "role")
        .agg(
            F.count("*").alias("holders"),
            F.count_if(F.isnull("covered_by")).alias("widest_here"),
        )
    )
    resource_scopes = get_current_resources(resources).select(*RESOURCE_KEY, "scope")
    # Keep each resource's own scope even when unmatched, so resources with no grants still appear.
    return (
        _join_enclosing_scopes(
            _explode_enclosing_scopes(resource_scopes, role_grants),
            holder_counts,
            "left",
        )
        .where("role IS NOT NULL OR is_own")
        .groupBy(*RESOURCE_KEY, "role")
        .agg(
            F.sum("widest_here").alias("holder_count"),
            F.sum(F.expr("if(is_own, holders, 0)")).alias("direct_count"),
        )
        .withColumn("roles", F.count("role").over(Window.partitionBy(*RESOURCE_KEY)))
        .where("role IS NOT NULL OR roles = 0")
        .drop("roles")
        .fillna(0, ["holder_count", "direct_count"])
    )


def grant_review(
    role_grants: DataFrame, identities: DataFrame, resources: DataFrame
) -> DataFrame:
    """Find removable grants: deleted identity, no resource in scope or implied by a wider grant."""
    resource_scopes = _explode_enclosing_scopes(
        get_current_rows(resources), role_grants
    )
    active_scopes = resource_scopes.selectExpr("enclosing AS scope").distinct()
    flagged_grants = flag_matches(
        _with_covering_scope(role_grants), identities, ["object_id"], "known"
    )
    return (
        _join_on_scope(
            flagged_grants,
            active_scopes.withColumn("live", F.lit(True)),
            "scope",
            "left",
        )
        .selectExpr(
            *GRANT_KEY,
            "NOT known AS unknown_identity",
            "live IS NULL AS dead_scope",
            "covered_by",
        )
        .where("unknown_identity OR dead_scope OR covered_by IS NOT NULL")
    )


def state_access_audit(
    resources: DataFrame, role_grants: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compare each storage account's data role holders with its actual callers.

    The status is used (role and requests), unused (role only) or no_role (requests only).
    """
    join_keys = ["account", "object_id"]
    storage = get_current_rows(resources).where(
        "resource_type = 'storage' AND name IS NOT NULL"
    )
    accounts = keep_first_per_key(storage, ["name"], *RESOURCE_KEY).selectExpr(
        "name AS account", "scope"
    )
    grants = role_grants.where(F.col("role") == STATE_ROLE).select("object_id", "scope")
    holders = (
        _join_enclosing_scopes(
            _explode_enclosing_scopes(accounts, grants), grants.distinct(), "inner"
        )
        .select(*join_keys)
        .distinct()
        .withColumn("holds", F.lit(True))
    )
    callers = (
        requests.where("object_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("request_id").alias("request_count"),
            F.max("ts").alias("last_request_at"),
        )
    )
    storage_callers = lookup(callers, accounts.select("account"), ["account"], "inner")
    return holders.join(storage_callers, join_keys, "full").selectExpr(
        *join_keys,
        "CASE WHEN holds IS NULL THEN 'no_role' WHEN request_count IS NULL THEN 'unused'"
        " ELSE 'used' END AS status",
        "coalesce(request_count, 0) AS request_count",
        "last_request_at",
    )


def _build_targets(
    df: DataFrame, account_types: list[str], role: str, scope: Column
) -> DataFrame:
    return df.select(
        "license_plate",
        F.explode(F.lit(account_types)).alias("account_type"),
        F.lit(role).alias("role"),
        scope.alias("scope"),
    )


def _with_covering_scope(role_grants: DataFrame) -> DataFrame:
    """Deduplicate grants and add `covered_by`: the widest ancestor scope with the same grant."""
    grants = role_grants.where("role IS NOT NULL").select(*GRANT_KEY).distinct()
    exploded = _explode_enclosing_scopes(grants, role_grants)
    widest_scope = scope_prefix(F.col("scope"), F.min("depth"))
    return (
        _join_enclosing_scopes(exploded, grants, "inner", "object_id", "role")
        .groupBy(*GRANT_KEY)
        .agg(F.nullif(widest_scope, F.col("scope")).alias("covered_by"))
    )


def _explode_enclosing_scopes(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Explode each row into its own scope and every `enclosing` scope that could match a grant.

    Grant scopes have only a few distinct signatures (depth and trailing slash). Most path prefixes
    match none of them and are pruned before any shuffle.
    """

    def encode_signature(depth: Column, path: Column) -> Column:
        return 2 * depth + path.endswith("/").cast("int")

    scope, depth = F.col("scope"), F.col("depth")
    signatures = grants.agg(
        F.collect_set(encode_signature(scope_depth(scope), scope))
    ).scalar()
    return (
        df.withColumn("own_depth", F.coalesce(scope_depth(scope), F.lit(1)))
        .withColumn("depth", F.explode(F.sequence(F.lit(1), "own_depth")))
        .withColumns(
            {
                "enclosing": scope_prefix(scope, depth),
                "is_own": depth == F.col("own_depth"),
            }
        )
        .where(
            F.col("is_own")
            | F.array_contains(signatures, encode_signature(depth, F.col("enclosing")))
        )
    )


def _join_enclosing_scopes(
    df: DataFrame, lookup_df: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    enclosing_df = lookup_df.withColumnRenamed("scope", "enclosing")
    return _join_on_scope(df, enclosing_df, "enclosing", how, *extra_keys)


def _join_on_scope(
    df: DataFrame, lookup_df: DataFrame, scope_col: str, how: str, *extra_keys: str
) -> DataFrame:
    """Join on scope with a hash as the leading key, since scopes share prefixes and sort slowly."""
    left, right = (
        side.withColumn("_hash", F.xxhash64(scope_col, *extra_keys))
        for side in (df, lookup_df)
    )
    return lookup(
        prevent_broadcast(left), right, ["_hash", scope_col, *extra_keys], how
    ).drop("_hash")
