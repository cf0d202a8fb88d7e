"""Boundary tests for the query definitions, with hand-computed expected results."""

import json

import pytest

from cloud_estate.conventions import STATE_ROLE
from cloud_estate.plans.registry import discover_queries
from tests.support import add_files, at, collect_sorted_rows

SNAPSHOT_KEY = {"deployment_id": 1, "snapshot_id": 1}
ALLOWLIST_ENTRY = {"account": "st", "ip": "192.0.2.1"}
GROUP = {"subscription_id": "s", "resource_group": "g"}
ACCOUNT = (
    SNAPSHOT_KEY
    | GROUP
    | {"resource_key": "storage", "resource_type": "storage", "name": "st"}
)
DEPLOYMENT = {
    "deployment_id": 1,
    "license_plate": "p",
    "subscription_id": "s",
    "tenant_id": "t",
    "address_space": [],
    "subnet_names": ["data", "core", "security", "extra"],
}
NETWORK = {
    "network_id": 7,
    "name": "p-dev-vwan-spoke",
    "resource_group": "p-dev-networking",
    "address_space": ["10.0.0.0/24"],
}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a registered query on the given tables and collects its rows."""

    def run_query(query_name: str, *columns: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            discover_queries()[query_name](spark, add_files(tmp_path, **tables)),
            *columns,
        )

    return run_query


def make_lock_events(*events) -> list[dict]:
    return [
        GROUP
        | {
            "seq": seq,
            "ts": at(seconds=second),
            "action": action,
            "lock_name": lock_name,
            "lock_type": lock_type,
        }
        for seq, (second, action, lock_name, lock_type) in enumerate(events)
    ]


def grants(*assignments) -> list[dict]:
    return [
        {"object_id": object_id, "role": role, "scope": scope}
        for object_id, role, scope in assignments
    ]


def test_grant_is_inherited_by_child_scopes_but_not_siblings(answer):
    scopes = {"same": "/a/b", "below": "/a/b/c", "beside": "/a/bc"}
    resources = [
        SNAPSHOT_KEY | {"resource_key": key, "scope": scope}
        for key, scope in scopes.items()
    ]
    role_grants = grants(
        ("ann", "Reader", "/a/b"),
        ("ann", "Reader", "/a/b/c"),
        ("bob", "Reader", "/a/b"),
    )
    assert answer("effective_access", resources=resources, role_grants=role_grants) == [
        (1, "below", "Reader", 2, 1),
        (1, "beside", None, 0, 0),
        (1, "same", "Reader", 2, 2),
    ]


def test_grant_review_matches_whole_path_segments(answer):
    role_grants = grants(
        *[("ann", "Reader", scope) for scope in ("/a", "/a/bc", "/a/bc/d")],
        ("ann", "Owner", "/a/b"),
        ("ann", "Owner", "/a/bc"),
        ("gone", "Reader", "/a"),
    )
    tables = {
        "identities": [{"object_id": "ann"}],
        "resources": [SNAPSHOT_KEY | {"scope": "/a/bc/d"}],
    }
    assert answer("grant_review", role_grants=role_grants, **tables) == [
        ("ann", "Owner", "/a/b", False, True, None),
        ("ann", "Reader", "/a/bc", False, False, "/a"),
        ("ann", "Reader", "/a/bc/d", False, False, "/a"),
        ("gone", "Reader", "/a", True, False, None),
    ]


def test_state_access_requires_exact_role_at_account_or_ancestor_scope(answer):
    role_grants = grants(
        ("ann", STATE_ROLE, "/a"),
        ("bob", STATE_ROLE, "/a/bc"),
        ("cy", STATE_ROLE, "/a/b"),
        ("di", f"Old {STATE_ROLE}", "/a"),
    )
    requests = [
        ALLOWLIST_ENTRY | {"request_id": i, "ts": at(hours=i), "object_id": object_id}
        for i, object_id in enumerate(["ann", "ann", "cy", None])
    ]
    tables = {
        "resources": [ACCOUNT | {"scope": "/a/bc"}],
        "access_requests": requests * 2,
    }
    assert answer("state_access_audit", role_grants=role_grants, **tables) == [
        ("st", "ann", "used", 2, at(hours=1)),
        ("st", "bob", "unused", 0, None),
        ("st", "cy", "no_role", 1, at(hours=2)),
    ]


def test_expanded_grants_depend_on_identity_type(answer):
    account_types = {"ann": "user", "bot": "servicePrincipal", "vm": "managedIdentity"}
    identities = [
        {"object_id": object_id, "account_type": account_type, "license_plate": "p"}
        for object_id, account_type in account_types.items()
    ]
    deployments = [DEPLOYMENT, DEPLOYMENT | {"deployment_id": 2, "subscription_id": ""}]
    resources = [ACCOUNT, ACCOUNT | {"snapshot_id": 0, "name": "old"}]
    account_scope = "/subscriptions/s/resourceGroups/g/providers/Microsoft.Storage/storageAccounts/st"
    assert answer(
        "expand_grants",
        identities=identities,
        deployments=deployments,
        resources=resources,
    ) == [
        ("ann", STATE_ROLE, account_scope),
        ("bot", "Contributor", "/subscriptions/s"),
        ("bot", STATE_ROLE, account_scope),
    ]


def test_lock_gap_requires_no_delete_locks_and_may_have_zero_duration(answer):
    events = make_lock_events(
        (0, "create", "a", "CanNotDelete"),
        (5, "delete", "a", None),
        (5, "create", "b", "CanNotDelete"),
        (6, "create", "a", "CanNotDelete"),
        (7, "delete", "b", None),
        (9, "create", "a", "ReadOnly"),
    )
    assert answer(
        "lock_gaps", "start_seq", "ended_at", "gap_seconds", control_events=events
    ) == [
        (1, at(seconds=5), 0),
        (5, None, None),
    ]


def test_lock_event_applies_before_deletion_with_same_timestamp(answer):
    events = make_lock_events(
        (10, "create", "a", "CanNotDelete"), (20, "delete", "a", None)
    )
    payload = json.dumps(GROUP | {"op": "delete", "resource_key": "kv"})
    feed = [
        {"line_id": s, "deployment_id": 1, "ts": at(seconds=s), "payload": payload}
        for s in (9, 10, 20)
    ]
    columns = "line_id", "lock_count", "finding"
    assert answer(
        "deletes_against_locks", *columns, inventory_feed=feed, control_events=events
    ) == [
        (9, 0, "never_locked"),
        (10, 1, "under_lock"),
        (20, 0, "after_unlock"),
    ]


def test_denied_burst_spans_gap_of_exactly_ten_minutes_and_ends_when_allowlisted(
    answer,
):
    timestamps = [at(minutes=minute) for minute in (0, 10, 20, 30, 40)]
    timestamps += [
        at(minutes=minute, microseconds=1) for minute in (50, 51, 52, 53, 54)
    ]
    requests = [
        ALLOWLIST_ENTRY | {"request_id": i, "ts": ts} for i, ts in enumerate(timestamps)
    ]
    events = [ALLOWLIST_ENTRY | {"seq": 1, "ts": timestamps[-1], "action": "add"}]
    assert answer(
        "denied_request_bursts",
        access_requests=requests,
        control_events=events,
        resources=[ACCOUNT],
    ) == [("st", "192.0.2.1", 0, at(), at(minutes=40), 5, True)]


def test_writes_conflict_up_to_exactly_sixty_seconds(answer):
    writes = [(0, "ann"), (0, "bob"), (60, "ann"), (120.000001, "bob"), (121, "bob")]
    requests = [
        ALLOWLIST_ENTRY
        | {
            "request_id": i,
            "ts": at(seconds=second),
            "object_id": object_id,
            "operation": "write",
        }
        for i, (second, object_id) in enumerate(writes)
    ]
    assert answer("state_write_conflicts", access_requests=requests * 2) == [
        (1, "st", "bob", 0, "ann", 0),
        (2, "st", "ann", 1, "bob", 60_000_000),
    ]


def test_allowlist_interval_includes_start_and_excludes_end(answer):
    changes = [
        (0, "remove"),
        (1, "add"),
        (2, "add"),
        (3, "remove"),
        (5, "add"),
        (5, "remove"),
        (7, "add"),
    ]
    events = [
        ALLOWLIST_ENTRY | {"seq": seq, "ts": at(hours=h), "action": action}
        for seq, (h, action) in enumerate(changes)
    ]
    requests = [
        ALLOWLIST_ENTRY | {"request_id": hour, "ts": at(hours=hour)}
        for hour in range(10)
    ]
    columns = "open_seq", "closed_at", "request_count"
    assert answer(
        "allowlist_intervals", *columns, control_events=events, access_requests=requests
    ) == [
        (1, at(hours=3), 2),
        (4, at(hours=5), 0),
        (6, None, 3),
    ]


def test_admin_session_spans_gap_of_exactly_thirty_minutes(answer):
    network = NETWORK | {
        "subnets": [{"subnet_name": "AzureBastionSubnet", "cidr": "10.0.0.0/26"}]
    }
    ssh_flow = {
        "network_id": 7,
        "local_ip": "10.0.0.1",
        "remote_ip": "10.0.0.99",
        "dst_port": 22,
    }
    samples = [(at(), 5), (at(minutes=30), None), (at(minutes=60, microseconds=1), 7)]
    flows = [
        ssh_flow
        | {
            "flow_id": i,
            "ts": ts,
            "byte_count": byte_count,
            "direction": "Outbound",
            "protocol": "Tcp",
        }
        for i, (ts, byte_count) in enumerate(samples)
    ]
    columns = "started_at", "ended_at", "flow_count", "byte_total"
    assert answer("admin_sessions", *columns, flows=flows * 2, networks=[network]) == [
        (at(), at(minutes=30), 2, 5),
        (samples[2][0], samples[2][0], 1, 7),
    ]


def test_late_flow_is_lost_once_watermark_reaches_end_of_hourly_window(answer):
    minutes = [(70, 100), (59, 100), (59, 101), (60, 101)]
    flows = [
        {
            "flow_id": i,
            "ts": at(minutes=event_minute),
            "received_at": at(minutes=arrival_minute),
        }
        for i, (event_minute, arrival_minute) in enumerate(minutes)
    ]
    assert answer(
        "flow_lateness", "wait_minutes", "flow_count", "lost_count", flows=flows
    ) == [
        (0, 4, 1),
        (10, 4, 1),
        (60, 4, 0),
        (360, 4, 0),
        (1440, 4, 0),
    ]


def make_vault_snapshots(**field_by_snapshot) -> list[dict]:
    [(field, values)] = field_by_snapshot.items()
    group_rows = [
        SNAPSHOT_KEY | {"snapshot_id": n, "resource_key": "rg"} for n in values
    ]
    vault = SNAPSHOT_KEY | {"resource_key": "kv", "resource_type": "kv"}
    return group_rows + [
        vault | {"snapshot_id": n, field: value}
        for n, value in values.items()
        if value is not None
    ]


def test_recreated_or_reverted_resource_starts_new_version(answer):
    resources = make_vault_snapshots(
        name={1: "a", 3: "a", 4: "b", 5: "a", 6: None, 9: "a"}
    )
    columns = (
        "resource_key",
        "version",
        "first_snapshot_id",
        "last_snapshot_id",
        "ended_by",
    )
    assert answer("resource_history", *columns, resources=resources) == [
        ("kv", 1, 1, 3, "changed"),
        ("kv", 2, 4, 4, "changed"),
        ("kv", 3, 5, 5, "removed"),
        ("kv", 4, 9, 9, None),
        ("rg", 1, 1, 9, None),
    ]


def test_violation_intervals_are_classified_as_fixed_removed_or_open(answer):
    failing = {"public": "true"}
    missing = {}
    passing = {"public": "false"}
    resources = make_vault_snapshots(
        properties={1: failing, 3: missing, 4: passing, 5: failing, 6: None, 9: missing}
    )
    catalog = [{"resource_key": "kv", "resource_type": "kv", "settings": passing}]
    assert answer(
        "setting_fix_rates", resources=resources, resource_catalog=catalog
    ) == [("kv", "public", "false", 3, 1, 1, 1, pytest.approx(4 / 3), 1)]


def test_reordered_subnet_names_cause_misreported_prefixes(answer):
    assert answer(
        "misreported_prefixes", deployments=[DEPLOYMENT], networks=[NETWORK]
    ) == [
        (1, "core", "10.0.0.64/26", "10.0.0.0/26", "wrong_block"),
        (1, "data", "10.0.0.0/26", "10.0.0.64/26", "wrong_block"),
        (1, "extra", "10.0.0.192/26", None, "not_deployed"),
    ]


def test_single_address_overlap_obstructs_planned_subnet(answer):
    existing_subnets = [
        ("core", "10.0.0.0/26", True),
        ("edge", "10.0.0.127/32", False),
        ("old", "10.0.0.128/25", True),
    ]
    network = NETWORK | {
        "subnets": [
            dict(zip(("subnet_name", "cidr", "managed"), row))
            for row in existing_subnets
        ]
    }
    columns = "subnet_name", "obstacle_count", "hand_made_count", "first_obstacle"
    assert answer(
        "obstructed_subnets", *columns, deployments=[DEPLOYMENT], networks=[network]
    ) == [
        ("AzureBastionSubnet", 1, 0, "old"),
        ("data", 1, 1, "edge"),
        ("security", 1, 0, "old"),
    ]


def test_quantiles_preserve_integers_beyond_double_precision(answer):
    flows = [
        {"flow_id": 1, "network_id": 7, "direction": "Inbound", "byte_count": 2**53 + 3}
    ]
    assert answer("approx_flow_size_quantiles", flows=flows) == [
        (7, "Inbound", 1, *[2**53 + 3] * 4)
    ]


def test_state_account_violating_naming_convention_is_flagged(answer):
    catalog = [
        {"resource_key": "storage", "name_template": "tfstate{n}{e}"},
        {"resource_key": "container", "name_template": "tfstate"},
    ]
    deployments = [DEPLOYMENT, DEPLOYMENT | {"deployment_id": 2, "environment": "test"}]
    backends = [
        ("s", "tfstateptest"),
        ("s", "teststate"),
        ("s", ""),
        ("other", "tfstatepdev"),
    ]
    runs = [
        GROUP
        | {
            "run_id": i,
            "subscription_id": subscription,
            "account": account,
            "container": "tfstate",
        }
        for i, (subscription, account) in enumerate(backends)
    ]
    assert answer(
        "audit_backend_runs",
        backend_runs=runs,
        deployments=deployments,
        resource_catalog=catalog,
    ) == [
        (0, "tfstateptest", "ok", 2, "tfstateptest", "", 2),
        (1, "teststate", "misnamed", 1, "tfstatepdev", "account", 2),
        (2, "", "bad_input", None, None, None, None),
        (3, "tfstatepdev", "no_deployment", None, None, None, 1),
    ]


def test_service_tag_list_applies_from_publish_time_and_replaces_previous_list(answer):
    published_ranges = [
        (1, "Storage", "203.0.113.0/24"),
        (1, "Cloud", "203.0.0.0/16"),
        (2, "Storage", "unreadable"),
    ]
    service_tags = [
        {"published_at": at(days=day), "tag": tag, "cidr": cidr}
        for day, tag, cidr in published_ranges
    ]
    flow = {
        "network_id": 7,
        "local_ip": "10.0.0.1",
        "remote_ip": "203.0.113.255",
        "direction": "Outbound",
    }
    flows = [flow | {"flow_id": day, "ts": at(days=day)} for day in range(3)]
    tables = {"service_tags": service_tags, "networks": [NETWORK], "traffic_rules": []}
    assert answer(
        "match_flows_by_address",
        "flow_id",
        "src_tags",
        "dst_tags",
        flows=flows,
        **tables,
    ) == [
        (0, "VirtualNetwork", "Internet"),
        (1, "VirtualNetwork", "Cloud,Storage"),
        (2, "VirtualNetwork", "Internet"),
    ]
