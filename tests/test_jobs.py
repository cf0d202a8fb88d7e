"""Stateful jobs give the same result when run incrementally, retried after a crash or rerun."""

import json
from itertools import pairwise
from cloud_estate.jobs import access, backend, inventory, subnets
from cloud_estate.jobs.reports import write_rule_usage
from cloud_estate.sources.store import Store
from tests.support import (
    add_files,
    assert_matches_definition,
    at,
    get_expected_rows,
    collect_sorted_rows,
)


def incomplete(events, actions, required_columns):
    return sorted(
        {
            (event["seq"],)
            for event in events
            if event["action"] in actions
            and any(event[column] is None for column in required_columns)
        }
    )


def test_allowlist_load_is_resumable_and_idempotent(
    spark, awkward_tables, awkward_dir, tmp_path, crash_before_publishing
):
    access.load_allowlist_changes(
        spark, awkward_dir, tmp_path, before=at(days=21).date()
    )
    with crash_before_publishing():
        access.load_allowlist_changes(spark, awkward_dir, tmp_path)
    for _ in range(2):
        changes = access.load_allowlist_changes(spark, awkward_dir, tmp_path)
        assert_matches_definition(changes, awkward_dir, "apply_allowlist_changes")
    store = Store(spark, tmp_path)
    assert_matches_definition(
        store.read(access.ALLOWLIST), awkward_dir, "stream_allowlist"
    )
    assert collect_sorted_rows(
        store.read(access.INCOMPLETE_EVENTS), "seq"
    ) == incomplete(
        awkward_tables["control_events"], ("add", "remove"), ("account", "ip")
    )


def test_next_load_completes_partially_loaded_day(
    spark, awkward_tables, awkward_dir, tmp_path
):
    batch_boundaries = [
        at(days=-1),
        at(days=21, minutes=5),
        at(days=21, minutes=45),
        at(days=99),
    ]
    for start, end in pairwise(batch_boundaries):
        batch = [
            row
            for row in awkward_tables["control_events"]
            if start <= row["received_at"] < end
        ]
        changes = access.load_allowlist_changes(
            spark, add_files(tmp_path, control_events=batch), tmp_path / "state"
        )
    assert_matches_definition(changes, awkward_dir, "apply_allowlist_changes")
    stored_allowlist = Store(spark, tmp_path / "state").read(access.ALLOWLIST)
    assert_matches_definition(stored_allowlist, awkward_dir, "stream_allowlist")


def test_lock_load_handles_overlapping_and_out_of_order_batches(
    spark, awkward_tables, awkward_dir, tmp_path
):
    access.load_lock_changes(spark, awkward_dir, tmp_path, since=at(days=14))
    locks = access.load_lock_changes(spark, awkward_dir, tmp_path, before=at(days=22))
    assert_matches_definition(locks, awkward_dir, "apply_lock_changes")
    assert collect_sorted_rows(
        Store(spark, tmp_path).read(access.INCOMPLETE_EVENTS), "seq"
    ) == incomplete(
        awkward_tables["control_events"], ("create", "delete"), access.LOCKS.key
    )


def test_grant_subscription_role_is_idempotent_per_role(spark, awkward_dir, tmp_path):
    access.grant_subscription_role(spark, awkward_dir, tmp_path)
    grants = access.grant_subscription_role(spark, awkward_dir, tmp_path)
    assert_matches_definition(grants, awkward_dir, "grant_subscription_role")
    updated_grants = access.grant_subscription_role(
        spark, awkward_dir, tmp_path, role="Reader"
    )
    assert set(
        collect_sorted_rows(updated_grants.exceptAll(grants), "role", "origin")
    ) == {("Reader", "added")}


def test_backend_bootstrap_reuses_state_from_earlier_loads(
    spark, awkward_tables, tmp_path, crash_before_publishing
):
    runs = sorted(
        awkward_tables["backend_runs"], key=lambda run: (run["ts"], run["run_id"])
    )
    first_batch = {
        "backend_runs": runs[:30],
        "resources": awkward_tables["resources"][:15],
    }
    input_dir = add_files(tmp_path / "input", **awkward_tables | first_batch)
    state_dir = tmp_path / "state"
    backend.bootstrap_backends(spark, input_dir, state_dir)
    add_files(tmp_path / "input", backend_runs=runs[30:])
    with crash_before_publishing():
        backend.bootstrap_backends(spark, input_dir, state_dir)
    backend.bootstrap_backends(spark, input_dir, state_dir)
    outcomes = backend.bootstrap_backends(spark, input_dir, state_dir)
    assert_matches_definition(outcomes, input_dir, "bootstrap_backend")

    read_state = Store(spark, state_dir).read
    created_resources = read_state(backend.INVENTORY)
    for stored_df, outcome_filter in (
        (created_resources.where("resource_type = 'rg'"), "group_created"),
        (
            created_resources.where("properties['default-action'] = 'Deny'"),
            "account_created",
        ),
        (
            created_resources.where("properties['public-access'] = 'off'"),
            "container_created",
        ),
        (read_state(backend.ALLOWLIST_LOG), "ip_allowlisted"),
        (read_state(backend.GRANTS), "role_granted"),
        (read_state(backend.QUARANTINE), "status IN ('not_logged_in', 'bad_input')"),
    ):
        assert (
            collect_sorted_rows(stored_df, "run_id")
            == collect_sorted_rows(outcomes.where(outcome_filter), "run_id")
            != []
        )
    assert set(collect_sorted_rows(created_resources, "location")) == {
        ("canadacentral",)
    }


def test_register_subnets_writes_only_changed_rows(
    spark, awkward_tables, awkward_dir, tmp_path
):
    networks_without_subnets = [
        network | {"subnets": []} for network in awkward_tables["networks"]
    ]
    state_dir = tmp_path / "state"
    subnets.register_subnets(
        spark,
        add_files(tmp_path / "bare", networks=networks_without_subnets),
        state_dir,
    )
    for _ in range(2):
        registered_subnets = subnets.register_subnets(spark, awkward_dir, state_dir)
        assert_matches_definition(
            registered_subnets, awkward_dir, "register_manual_subnets"
        )
    assert spark.read.parquet(str(state_dir / "commit=3" / "table=register")).isEmpty()
    reasons = collect_sorted_rows(
        Store(spark, state_dir).read(subnets.REJECTED), "reason"
    )
    assert set(reasons) == {("bad_block",), ("no_name",)}


def test_ingestion_quarantines_malformed_records_with_raw_payload(spark, tmp_path):
    valid_payload = {
        "op": "upsert",
        "resource_key": "kv",
        "properties": {"acl": {"open": False}},
    }
    # The last three lines are intentionally malformed.
    lines = [
        json.dumps(
            {"line_id": 1, "deployment_id": 9, "payload": json.dumps(valid_payload)}
        ),
        json.dumps({"line_id": 2, "deployment_id": 9, "payload": '{"op": "ups'}),
        "not a record",
        "nor this",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed.json").write_text("\n".join(lines))
    inventory.ingest_feed(spark, str(tmp_path / "in"), tmp_path)
    accepted_df = spark.read.parquet(str(tmp_path / "lines" / "status=accepted"))
    assert accepted_df.select("line_id", "properties").collect() == [
        (1, {"acl.open": "false"})
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "lines" / "status=quarantined"))
    assert collect_sorted_rows(quarantined_df, "payload") == [
        ("nor this",),
        ("not a record",),
        ('{"op": "ups',),
    ]


def test_rule_usage_reports_unparseable_rules(spark, awkward_dir, tmp_path):
    write_rule_usage(spark, awkward_dir, tmp_path)
    reported_rules = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unreadable_rules"))
    )
    intervals = get_expected_rows(awkward_dir, "normalize_rules")
    assert set(reported_rules) == {(*row[:3], row[-1]) for row in intervals if row[-1]}
