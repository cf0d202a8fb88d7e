"""Tests for jobs that share state: sweeps, restores, bootstrap and migration."""

import json

import pytest
from pyspark.sql import functions as F

from cloud_estate import cli
from cloud_estate.jobs import backend, deployments, inventory, restores, sweeps
from cloud_estate.operators.allowlists import get_allowlist_state
from cloud_estate.operators.inventory import get_current_resources
from cloud_estate.operators.planning import plan_changes
from cloud_estate.operators.reconciliation import unmatched_rows
from cloud_estate.session import configured
from cloud_estate.settings import HOT_KEY_ROWS
from cloud_estate.sources.schemas import SCHEMAS_BY_TABLE
from cloud_estate.sources.store import Store
from cloud_estate.sources.tables import read_table
from tests.support import (
    add_files,
    assert_matches_definition,
    at,
    make_dataframe,
    recorded_writes,
    collect_sorted_rows,
    get_shuffle_columns,
)
from tests.test_boundaries import DEPLOYMENT, NETWORK

VAULT = {
    "deployment_id": 1,
    "resource_key": "kv",
    "resource_type": "kv",
    "environment": "prod",
}


def make_vault_snapshot(snapshot_id: int, name: str, **overrides) -> dict:
    return (
        VAULT
        | {"snapshot_id": snapshot_id, "taken_at": at(days=snapshot_id), "name": name}
        | overrides
    )


def test_apply_plan_repairs_drift_from_later_sweep(spark, tmp_path):
    catalog = [
        VAULT | {"stage": "platform", "name_template": "kv-{n}", "group_template": "g"}
    ]
    tables = {
        "deployments": [DEPLOYMENT],
        "networks": [NETWORK],
        "resource_catalog": catalog,
    }
    input_dir = add_files(
        tmp_path, resources=[make_vault_snapshot(1, "by-hand")], **tables
    )
    state_dir = tmp_path / "state"
    deployments.apply_plan(spark, input_dir, state_dir)
    add_files(tmp_path, resources=[make_vault_snapshot(2, "drifted")])
    snapshots = deployments.apply_plan(spark, input_dir, state_dir)
    assert collect_sorted_rows(snapshots, "snapshot_id", "name") == [
        (1, "by-hand"),
        (2, "kv-p"),
        (3, "drifted"),
        (4, "kv-p"),
    ]


def test_later_sweep_overrides_only_earlier_feed_records(spark, tmp_path):
    def make_feed_record(day, resource_key):
        payload = json.dumps(
            {"op": "upsert", "resource_key": resource_key, "name": "fed"}
        )
        return {
            "line_id": day,
            "deployment_id": 1,
            "ts": at(days=day),
            "payload": payload,
        }

    feed = [
        make_feed_record(2, "kv"),
        make_feed_record(3, "removed-since"),
        make_feed_record(6, "vm"),
    ]
    input_dir = add_files(
        tmp_path, resources=[make_vault_snapshot(1, "first")], inventory_feed=feed
    )
    state_dir = tmp_path / "state"
    inventory.merge_feed(spark, input_dir, state_dir)
    add_files(
        tmp_path,
        resources=[
            make_vault_snapshot(5, "swept"),
            make_vault_snapshot(5, "swept", resource_key="vm"),
        ],
    )
    merged_df = inventory.merge_feed(spark, input_dir, state_dir)
    assert collect_sorted_rows(merged_df, "resource_key", "name") == [
        ("kv", "swept"),
        ("vm", "fed"),
    ]


def test_incremental_reconciliation_repairs_each_sweep_exactly_once(
    spark, awkward_tables, awkward_dir, tmp_path, crash_before_publishing
):
    first_batch = [row for row in awkward_tables["resources"] if row["snapshot_id"] < 5]
    state_dir = tmp_path / "state"
    sweeps.reconcile_sweeps(
        spark,
        add_files(tmp_path, **awkward_tables | {"resources": first_batch}),
        state_dir,
    )
    with crash_before_publishing():
        sweeps.reconcile_sweeps(spark, awkward_dir, state_dir)
    for _ in range(2):
        repairs = sweeps.reconcile_sweeps(spark, awkward_dir, state_dir)
    assert_matches_definition(repairs, awkward_dir, "reconcile_sweeps")

    deployments_df = deployments.prepared_deployments(spark, awkward_dir)
    catalog = read_table(spark, awkward_dir, "resource_catalog")
    plan = plan_changes(
        deployments_df, catalog, sweeps.read_latest_state(Store(spark, state_dir))
    )
    assert set(collect_sorted_rows(plan, "action")) == {("none",)}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deployment_state_is_split_across_files_only_for_hot_keys(
    spark, tmp_path, broadcast_limit
):
    catalog_entry = VAULT | {
        "stage": "platform",
        "name_template": "kv-{n}",
        "group_template": "g",
    }
    catalog_entry |= {"settings": {}, "property_templates": {}, "depends_on": []}
    resources = [
        make_vault_snapshot(
            sweep_id, "drifted", deployment_id=deployment_id, resource_key=f"kv{i}"
        )
        for i in range(200)
        for sweep_id in (1, 2, 2)
        for deployment_id in range(4)
        if i < 10 or deployment_id == 0
    ]
    add_files(tmp_path, **{name: [] for name in SCHEMAS_BY_TABLE})
    input_dir = add_files(
        tmp_path,
        deployments=[DEPLOYMENT | {"deployment_id": i} for i in range(5)],
        networks=[NETWORK],
        resource_catalog=[
            catalog_entry | {"resource_key": f"kv{i}"} for i in range(12)
        ],
        resources=resources,
    )
    settings = {
        HOT_KEY_ROWS.key: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with configured(spark, settings):
        repairs = sweeps.reconcile_sweeps(spark, input_dir, tmp_path / "state")
    assert_matches_definition(repairs, input_dir, "reconcile_sweeps")

    states = Store(spark, tmp_path / "state").read(sweeps.STATES)
    snapshot_stats = (
        states.withColumn("file", F.input_file_name())
        .groupBy("deployment_id", "snapshot_id", "repaired")
        .agg(F.count("*").alias("rows"), F.expr("count(DISTINCT file) > 1 AS is_split"))
    )
    observed_stats = collect_sorted_rows(
        snapshot_stats.where("NOT repaired"), "rows", "is_split"
    )
    assert observed_stats == [(10, False)] * 6 + [(200, True)] * 2
    repaired_stats = collect_sorted_rows(
        snapshot_stats.where("repaired AND deployment_id > 0"), "rows", "is_split"
    )
    assert repaired_stats == [(12, False)] * 7
    assert (
        collect_sorted_rows(
            snapshot_stats.where("repaired AND deployment_id = 0"), "rows"
        )
        == [(12,)] * 2
    )


def test_reconciliation_shuffles_observed_rows_once_without_shuffling_desired_rows(
    spark, awkward_dir, tmp_path
):
    with recorded_writes() as writes:
        sweeps.reconcile_sweeps(spark, awkward_dir, tmp_path / "state")
    shuffles = get_shuffle_columns(*writes.values())
    payload_shuffles = [
        columns
        for columns in shuffles
        if columns & {"properties", "left", "right", "held"}
    ]
    assert len(payload_shuffles) == 1 and "taken_at" in payload_shuffles[0]


@pytest.mark.parametrize("hot_rows", ["1", "1000"])
def test_observed_state_is_deduplicated_and_excludes_carried_forward_rows(
    spark, tmp_path, hot_rows
):
    catalog_entry = VAULT | {
        "stage": "platform",
        "name_template": "kv-{n}",
        "group_template": "g",
    }
    deployment_rows = [DEPLOYMENT, {"deployment_id": 2}]
    input_dir = add_files(
        tmp_path,
        deployments=deployment_rows,
        networks=[NETWORK],
        resource_catalog=[catalog_entry],
    )
    unplannable_rows = [
        make_vault_snapshot(2, "unowned", deployment_id=None),
        make_vault_snapshot(2, None, deployment_id=2),
        make_vault_snapshot(2, "keyless", deployment_id=3, resource_key=None),
    ]
    with configured(spark, {HOT_KEY_ROWS.key: hot_rows}):
        for batch in (
            [],
            [make_vault_snapshot(1, "by-hand")] * 2,
            unplannable_rows * 2,
        ):
            add_files(tmp_path, resources=batch)
            repairs = sweeps.reconcile_sweeps(spark, input_dir, tmp_path / "state")
    assert collect_sorted_rows(repairs, "sweep_id", "deployment_id", "action") == [
        (1, 1, "update")
    ]
    states = Store(spark, tmp_path / "state").read(sweeps.STATES)
    assert collect_sorted_rows(
        states, "snapshot_id", "deployment_id", "repaired", "name"
    ) == [
        (1, 1, False, "by-hand"),
        (1, 1, True, "kv-p"),
        (2, None, False, "unowned"),
        (2, 2, False, None),
        (2, 3, False, "keyless"),
    ]


def test_restore_adds_exactly_one_snapshot_across_retries(
    spark, tmp_path, crash_before_publishing
):
    deployment_rows = [
        {"deployment_id": i, "environment": env}
        for i, env in enumerate(["dev", "prod", "prod"])
    ]
    resources = [
        make_vault_snapshot(1, "good"),
        make_vault_snapshot(3, "bad"),
        make_vault_snapshot(3, "too new", deployment_id=2),
    ]
    resources += [
        make_vault_snapshot(day, "untouched", deployment_id=0, environment="dev")
        for day in (1, 3)
    ]
    input_dir = add_files(tmp_path, deployments=deployment_rows, resources=resources)
    state_dir = str(tmp_path / "state")
    path_args = ["--input", input_dir, "--state", state_dir]
    restore_args = [
        "restore",
        *path_args,
        "--environment",
        "prod",
        "--time",
        at(days=1).isoformat(),
    ]

    cli.main(["write-snapshots", *path_args])
    with crash_before_publishing():
        cli.main(restore_args)
    for _ in range(2):
        cli.main(restore_args)
    cli.main(
        [
            "read-snapshot",
            "--state",
            state_dir,
            "--output",
            f"{tmp_path}/out",
            "--environment",
            "prod",
        ]
    )

    store = Store(spark, state_dir)
    columns = ("deployment_id", "snapshot_id", "name")
    current_resources = collect_sorted_rows(
        get_current_resources(store.read(deployments.INVENTORY)), *columns
    )
    assert current_resources == [(0, 3, "untouched"), (1, 4, "good"), (2, 3, "too new")]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), *columns)
        == current_resources[1:]
    )
    assert collect_sorted_rows(
        store.read(restores.NOT_RESTORABLE), "deployment_id"
    ) == [(2,)]


def test_bootstrap_allowlists_caller_on_new_account(spark, tmp_path):
    login = {"account_type": "user", "login_name": "ann"}
    backend_config = {
        "subscription_id": "s",
        "resource_group": "g",
        "account": "st",
        "container": "c",
    }
    requests = [(1, 0, "192.0.2.1"), (2, 1, "192.0.2.1"), (3, 1, "192.0.2.2")]
    input_dir = add_files(
        tmp_path,
        backend_runs=[
            login
            | backend_config
            | {"run_id": 1, "ts": at(hours=1), "caller_ip": "192.0.2.1"}
        ],
        identities=[login | {"object_id": "ann"}],
        control_events=[
            {
                "seq": 9,
                "ts": at(hours=1),
                "action": "remove",
                "account": "st",
                "ip": "192.0.2.1",
            }
        ],
        access_requests=[
            {"request_id": request_id, "ts": at(hours=hour), "account": "st", "ip": ip}
            for request_id, hour, ip in requests
        ],
        **dict.fromkeys(["resources", "role_grants", "resource_catalog"], []),
    )
    for _ in range(2):
        access_decisions = backend.bootstrap_access(
            spark, input_dir, tmp_path / "state"
        )
    assert collect_sorted_rows(
        access_decisions, "source", "call_id", "reason_before", "reason_after"
    ) == [
        ("request", 1, "unknown_account", "unknown_account"),
        ("request", 2, "unknown_account", "allowlisted"),
        ("request", 3, "unknown_account", "default_deny"),
        ("run", 1, "unknown_account", "allowlisted"),
    ]
    allowlist_log = Store(spark, tmp_path / "state").read(backend.ALLOWLIST_LOG)
    assert allowlist_log.count() == 2
    assert collect_sorted_rows(
        get_allowlist_state(allowlist_log), "account", "ip", "added_by"
    ) == [("st", "192.0.2.1", "ann")]


def test_unmatched_rows_counts_duplicates_and_ignores_map_key_order(spark):
    schema = "tags ARRAY<MAP<STRING, STRING>>, ts TIMESTAMP"
    left = make_dataframe(
        spark,
        schema,
        ([{"a": "1", "b": None}], at()),
        ([], at()),
        ([], at()),
        (None, None),
    )
    right = make_dataframe(
        spark,
        schema,
        ([{"b": None, "a": "1"}], at()),
        ([], at()),
        ([], at(microseconds=1)),
        (None, None),
    )
    assert unmatched_rows(left, right) == 2
    assert unmatched_rows(left, left.withColumnRenamed("ts", "time")) == 8


def test_cli_copies_and_migrates_table_with_arbitrary_schema(spark, tmp_path):
    make_dataframe(
        spark, "city STRING, people INT", ("Oslo", 7), ("Bern", 1)
    ).write.parquet(f"{tmp_path}/own")
    copy_args = [
        "--source",
        f"{tmp_path}/own",
        "--target",
        f"{tmp_path}/copy",
        "--format",
        "json",
    ]
    cli.main(["copy", *copy_args, "--where", "people > 2", "--columns", "city=name"])
    assert spark.read.json(f"{tmp_path}/copy").first().asDict() == {"name": "Oslo"}
    with pytest.raises(SystemExit, match="absent: "):
        cli.main(
            [
                "migrate",
                f"absent={tmp_path}/no",
                f"cities={tmp_path}/own",
                "--target",
                f"{tmp_path}/moved",
            ]
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/moved/cities")) == [
        ("Bern", 1),
        ("Oslo", 7),
    ]
