"""Tests of expected results for a single deployment, and of plan and apply invariants."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cloud_estate.jobs.deployments import UNDEPLOYABLE, apply_plan, write_plan
from cloud_estate.operators.dependencies import compute_dependency_closure
from cloud_estate.operators.deployments import (
    apply_defaults,
    get_deployment_outputs,
    expand_resources,
    prepare_deployments,
    filter_valid_deployments,
    validate_deployments,
)
from cloud_estate.operators.inventory import diff_inventories, ensure_resources
from cloud_estate.operators.planning import plan_changes
from cloud_estate.sources.store import Store
from cloud_estate.sources.tables import read_table, read_tables
from tests.support import (
    add_files,
    get_expected_rows,
    make_dataframe,
    collect_sorted_rows,
    table,
)

MINIMAL_DEPLOYMENT = {
    "deployment_id": 1,
    "subscription_id": "s",
    "tenant_id": "t",
    "address_space": [],
    "subnet_names": [],
}
NETWORK = {
    "network_id": 7,
    "name": "000000-dev-vwan-spoke",
    "resource_group": "000000-dev-networking",
    "address_space": ["10.0.0.0/16", "172.16.0.0/24"],
}


@pytest.fixture(scope="module")
def desired(spark, sample_dir):
    catalog = read_table(spark, sample_dir, "resource_catalog")
    return expand_resources(
        filter_valid_deployments(table(spark, "deployments", MINIMAL_DEPLOYMENT)),
        catalog,
    )


def test_apply_defaults_handles_missing_optional_columns(spark):
    with_defaults = apply_defaults(
        make_dataframe(spark, "deployment_id INT, location STRING", (1, ""))
    )
    columns = ("environment", "location", "location_abbr", "tags")
    assert collect_sorted_rows(with_defaults, *columns, "defaulted_count") == [
        ("dev", "", "ca", (), 7)
    ]
    assert collect_sorted_rows(
        apply_defaults(with_defaults), *columns
    ) == collect_sorted_rows(with_defaults, *columns)


def test_allowed_values_are_case_sensitive_and_validated_per_column(spark):
    deployments = table(
        spark,
        "deployments",
        MINIMAL_DEPLOYMENT | {"location": "Canada East", "location_abbr": "ca"},
        MINIMAL_DEPLOYMENT
        | {"deployment_id": 2, "environment": "Prod", "tenant_id": None},
    )
    assert collect_sorted_rows(validate_deployments(deployments)) == [
        (2, "environment", "Prod", "not_allowed"),
        (2, "tenant_id", None, "required"),
    ]


def test_address_prefixes_use_first_index_of_each_subnet_name(spark):
    subnet_lists = [["data", "core"], list("aba"), list("abcde"), []]
    deployments = [
        MINIMAL_DEPLOYMENT | {"deployment_id": n, "subnet_names": names}
        for n, names in enumerate(subnet_lists)
    ]
    networks = table(spark, "networks", NETWORK)
    outputs = get_deployment_outputs(
        prepare_deployments(table(spark, "deployments", *deployments), networks)
    )
    assert collect_sorted_rows(
        outputs, "deployment_id", "status", "address_prefixes"
    ) == [
        (0, "ok", "10.0.0.0/18,10.0.64.0/18"),
        (1, "ok", "10.0.0.0/18,10.0.64.0/18,10.0.0.0/18"),
        (2, "bad_subnet_names", None),
        (3, "ok", ""),
    ]


def test_default_deployment_has_expected_resources_and_dependencies(desired):
    names = dict(collect_sorted_rows(desired, "resource_key", "name"))
    assert len(names) == 16
    assert names["nsg.bastion"] == "nsg-app-AzureBastionSubnet-dev-ca"
    assert names["vm"] == "vm-app-jump-dev-ca"
    hops = collect_sorted_rows(compute_dependency_closure(desired), "hops")
    assert (hops.count((1,)), len(hops)) == (21, 32)


def test_ensure_resources_is_idempotent(desired):
    observed = desired.select("deployment_id", "resource_key", "name").where(
        "resource_key = 'vm'"
    )
    first_run = ensure_resources(desired, observed)
    assert first_run.where("action = 'create'").count() == 15
    second_run = ensure_resources(desired, first_run.drop("action"))
    assert collect_sorted_rows(second_run, "action") == [("existing",)] * 16


def test_identical_inventories_have_no_differences(desired):
    assert (
        collect_sorted_rows(diff_inventories(desired, desired), "status")
        == [("same",)] * 16
    )


def test_write_plan_partitions_by_environment_and_quarantines_failures(
    spark, awkward_dir, tmp_path
):
    plan = write_plan(spark, awkward_dir, tmp_path)
    partition_dirs = {path.name for path in (tmp_path / "plan").glob("environment=*")}
    assert partition_dirs == {
        f"environment={name}" for (name,) in collect_sorted_rows(plan, "environment")
    }
    expected_failures = [
        row[:2]
        for row in get_expected_rows(awkward_dir, "deploy_outputs")
        if row[1] != "ok"
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine, "deployment_id", "reason") == sorted(
        expected_failures
    )


@pytest.mark.parametrize("damage", ["absent", "corrupt", "other_table"])
def test_write_plan_fails_on_unreadable_inventory(
    spark, awkward_tables, tmp_path, damage
):
    other_tables = {
        name: rows for name, rows in awkward_tables.items() if name != "resources"
    }
    add_files(tmp_path, **other_tables)
    if damage == "corrupt":
        (tmp_path / "resources.parquet").write_text(
            "made up for the test, and not Parquet"
        )
    elif damage == "other_table":
        pq.write_table(pa.table({"deployment_id": [1]}), tmp_path / "resources.parquet")
    with pytest.raises(Exception, match="resources.parquet"):
        write_plan(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_apply_plan_converges_and_recovers_from_crash(
    spark, awkward_tables, awkward_dir, tmp_path, crash_before_publishing
):
    key_columns = ("deployment_id", "snapshot_id", "resource_key")
    state_dir = tmp_path / "state"
    no_deployments_dir = add_files(
        tmp_path / "input", **awkward_tables | {"deployments": []}
    )
    imported_keys = collect_sorted_rows(
        apply_plan(spark, no_deployments_dir, state_dir), *key_columns
    )
    assert imported_keys == collect_sorted_rows(
        read_table(spark, awkward_dir, "resources"), *key_columns
    )

    with crash_before_publishing():
        apply_plan(spark, awkward_dir, state_dir)
    inventory = apply_plan(spark, awkward_dir, state_dir)
    inventory_keys = collect_sorted_rows(inventory, *key_columns)
    expected_keys = {
        (row[0], row[2], row[1])
        for row in get_expected_rows(awkward_dir, "deploy_apply")
    }
    assert set(inventory_keys) == set(imported_keys) | expected_keys
    assert (
        collect_sorted_rows(apply_plan(spark, awkward_dir, state_dir), *key_columns)
        == inventory_keys
    )

    deployments, networks, catalog = read_tables(
        spark, awkward_dir, "deployments", "networks", "resource_catalog"
    )
    prepared = prepare_deployments(deployments, networks)
    assert set(
        collect_sorted_rows(plan_changes(prepared, catalog, inventory), "action")
    ) == {("none",)}
    quarantine = Store(spark, state_dir).read(UNDEPLOYABLE)
    assert quarantine.count() == prepared.where("status != 'ok'").count()
