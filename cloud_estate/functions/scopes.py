"""Helpers for Azure scope paths, which identify a subscription, resource group or resource."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloud_estate.conventions import PROVIDERS


def subscription_scope(subscription_id: Column) -> Column:
    return F.concat(F.lit("/subscriptions/"), subscription_id)


def group_scope(subscription_id: Column, resource_group: Column) -> Column:
    return F.concat(
        subscription_scope(subscription_id), F.lit("/resourceGroups/"), resource_group
    )


def resource_scope(
    subscription_id: Column, resource_group: Column, resource_type: Column, name: Column
) -> Column:
    """Build the scope of a top-level resource, or null if its type has no known provider."""
    providers = F.create_map(
        *[F.lit(item) for entry in PROVIDERS.items() for item in entry]
    )
    provider = F.try_element_at(providers, resource_type)
    return F.concat(
        group_scope(subscription_id, resource_group),
        F.lit("/providers/"),
        provider,
        F.lit("/"),
        name,
    )


def storage_scope(
    subscription_id: Column, resource_group: Column, account: Column
) -> Column:
    return resource_scope(subscription_id, resource_group, F.lit("storage"), account)


def scope_depth(scope: Column) -> Column:
    """Count the slash-delimited segments in the scope."""
    return F.octet_length(scope) - F.octet_length(F.replace(scope, F.lit("/"))) + 1


def scope_prefix(scope: Column, depth: Column) -> Column:
    """Return the first `depth` segments of the scope.

    Generating a prefix for every depth lets an equi-join match both direct and inherited grants.
    """
    return F.call_function("substring_index", scope, F.lit("/"), depth)
