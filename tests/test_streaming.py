from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cloud_estate.jobs.access import ALLOWLIST
from cloud_estate.session import configured
from cloud_estate.settings import LARGE_NETWORK_SUBNETS
from cloud_estate.sources.store import Store
from cloud_estate.sources.tables import read_table
from cloud_estate.streaming import access, flows, inventory
from cloud_estate.streaming.runner import (
    TriggerConfig,
    monitor_stream,
    read_late_row_counts,
)
from tests.support import add_files, at, collect_sorted_rows

LOGS = ("flows", "control_events", "access_requests", "inventory_feed")
LONG_WATERMARK_OPTIONS = {"delay": "60 days"}
STREAMS = {
    "stream_allowlist": (access.start_allowlist, ALLOWLIST, {}),
    "stream_denied_requests": (access.start_denied_requests, access.DENIALS, {}),
    "stream_unlock_alerts": (access.start_unlock_alerts, access.UNLOCK_ALERTS, {}),
    "stream_setting_violations": (
        inventory.start_setting_violations,
        inventory.VIOLATIONS,
        {},
    ),
    "stream_flow_verdicts": (
        flows.start_flow_verdicts,
        flows.VERDICT_COUNTS,
        LONG_WATERMARK_OPTIONS,
    ),
    "stream_port_scans": (
        flows.start_port_scans,
        flows.PORT_SCANS,
        LONG_WATERMARK_OPTIONS,
    ),
}


class StreamFeeder:
    """Writes input files for a streaming query and restarts the query after each delivery."""

    def __init__(self, spark, base_dir, start, **options):
        self.input = base_dir / "input"
        self.state = base_dir / "state"
        self.store = Store(spark, self.state)
        self.start = lambda: start(spark, str(self.input), str(self.state), **options)

    def deliver(self, **tables):
        add_files(self.input, **tables)
        monitor_stream(self.start(), self.store)

    def deliver_in_pieces(self, tables):
        """Deliver the log tables out of order, replaying one batch already committed to the store."""
        add_files(
            self.input, **{name: tables[name] for name in tables if name not in LOGS}
        )
        for batch_index in range(3):
            self.deliver(**{name: tables[name][batch_index::3] for name in LOGS})
            if batch_index == 1:
                self.forget_last_acknowledgement()

    def forget_last_acknowledgement(self):
        commits_dir = self.state / "_checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_compaction_limits_parts_read_in_long_running_stream(
    spark, awkward_tables, tmp_path, monkeypatch
):
    max_parts, num_batches = 3, 7
    monkeypatch.setattr(Store.__init__, "__defaults__", (max_parts,))
    feeder = StreamFeeder(spark, tmp_path, flows.start_flow_landing)
    tables = flows.LANDED_FLOWS, flows.REJECTED_FLOWS
    for batch_index in range(num_batches):
        feeder.deliver(flows=awkward_tables["flows"][batch_index::num_batches])
        for table in tables:
            files = feeder.store.read(table).inputFiles()
            assert 0 < len({file.split("/table=")[0] for file in files}) <= max_parts
    stored_rows = [
        row
        for table in tables
        for row in collect_sorted_rows(feeder.store.read(table), "flow_id")
    ]
    assert sorted(stored_rows) == sorted(
        {(flow["flow_id"],) for flow in awkward_tables["flows"]}
    )


def test_flows_are_landed_or_quarantined_exactly_once_and_unchanged(
    spark, awkward_tables, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, flows.start_flow_landing)
    feeder.deliver_in_pieces(awkward_tables)
    input_df = read_table(spark, str(feeder.input), "flows")
    landed_df = feeder.store.read(flows.LANDED_FLOWS)
    stored_df = landed_df.unionByName(
        feeder.store.read(flows.REJECTED_FLOWS).drop("reason")
    )
    assert collect_sorted_rows(stored_df, *input_df.columns) == collect_sorted_rows(
        input_df.distinct()
    )
    assert all("/flow_date=" in file for file in landed_df.inputFiles())


def test_late_rows_are_dropped_only_for_closed_windows(
    spark, tmp_path, crash_before_publishing
):
    def make_flow(flow_id, minutes):
        return {"flow_id": flow_id, "ts": at(minutes=minutes)}

    feeder = StreamFeeder(spark, tmp_path, flows.start_flow_verdicts)
    with crash_before_publishing():
        feeder.deliver(
            flows=[make_flow(1, 5), make_flow(2, 69)], networks=[], traffic_rules=[]
        )
    feeder.deliver(flows=[make_flow(1, 5), make_flow(3, 0), make_flow(4, 119)])
    feeder.deliver(flows=[make_flow(5, 59), make_flow(6, 60)])
    counts = collect_sorted_rows(
        feeder.store.read(flows.VERDICT_COUNTS), "window_start", "flow_count"
    )
    assert counts == [(at(hours=0), 2), (at(hours=1), 3)]
    assert list(read_late_row_counts(feeder.store).values()) == [1]


def test_late_control_events_retract_and_add_denials(spark, tmp_path):
    allowlist_entry = {"account": "st", "ip": "192.0.2.1"}
    account = {
        "deployment_id": 1,
        "snapshot_id": 1,
        "resource_type": "storage",
        "name": "st",
    }
    feeder = StreamFeeder(spark, tmp_path, access.start_denied_requests)

    def deliver_and_get_denials(**tables):
        feeder.deliver(**tables)
        return collect_sorted_rows(feeder.store.read(access.DENIALS), "request_id")

    requests = [
        allowlist_entry | {"request_id": hour, "ts": at(hours=hour)} for hour in (1, 2)
    ]
    add_event = allowlist_entry | {"seq": 1, "ts": at(hours=1), "action": "add"}
    remove_event = allowlist_entry | {"seq": 2, "ts": at(hours=2), "action": "remove"}
    add_files(feeder.input, resources=[account], control_events=[])
    assert deliver_and_get_denials(access_requests=requests) == [(1,), (2,)]
    assert deliver_and_get_denials(control_events=[add_event]) == []
    assert deliver_and_get_denials(control_events=[remove_event]) == [(2,)]


def test_unlock_alert_fires_for_idle_lock_when_event_time_passes_deadline(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, access.start_unlock_alerts)

    def deliver_and_get_alerts(*events):
        resource_group = {"subscription_id": "s", "resource_group": "g"}
        rows = [
            resource_group
            | {
                "seq": minute,
                "ts": at(minutes=minute),
                "action": action,
                "lock_name": lock,
            }
            for minute, action, lock in events
        ]
        feeder.deliver(control_events=rows)
        return collect_sorted_rows(
            feeder.store.read(access.UNLOCK_ALERTS), "lock_name", "deadline"
        )

    assert (
        deliver_and_get_alerts(
            (0, "create", "a"), (1, "delete", "a"), (61, "create", "b")
        )
        == []
    )
    assert deliver_and_get_alerts((62, "create", "b")) == [("a", at(minutes=61))]
    assert deliver_and_get_alerts((30, "create", "a")) == []


def test_running_stream_picks_up_new_files(spark, tmp_path):
    event = {"ts": at(), "action": "add", "account": "st"}
    feeder = StreamFeeder(
        spark,
        tmp_path,
        access.start_allowlist,
        pace=TriggerConfig("100 milliseconds", 1),
    )
    add_files(feeder.input, control_events=[event | {"seq": 1, "ip": "a"}])
    query = feeder.start()
    try:
        query.processAllAvailable()
        add_files(feeder.input, control_events=[event | {"seq": 2, "ip": "b"}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        feeder.store.read(ALLOWLIST).where(F.col("active")), "ip"
    ) == [("a",), ("b",)]


def test_running_stream_picks_up_network_changes(spark, tmp_path):
    flow = {"ts": at(), "network_id": 1, "local_ip": "10.0.0.1"}
    network = {
        "network_id": 1,
        "subnets": [{"subnet_name": "new", "cidr": "10.0.0.0/24"}],
    }
    feeder = StreamFeeder(
        spark,
        tmp_path,
        flows.start_flow_verdicts,
        pace=TriggerConfig("100 milliseconds"),
    )
    add_files(
        feeder.input, flows=[flow | {"flow_id": 1}], networks=[], traffic_rules=[]
    )
    query = feeder.start()
    try:
        query.processAllAvailable()
        add_files(feeder.input, networks=[network], flows=[flow | {"flow_id": 2}])
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = feeder.store.read(flows.VERDICT_COUNTS)
    assert collect_sorted_rows(counts_df, "verdict", "flow_count") == [
        ("NoSubnet", 1),
        ("Unmatched", 1),
    ]


def test_is_empty_runs_once_on_rules_and_subnets_and_never_on_cached_batches(
    spark, tmp_path
):
    flow = {"flow_id": 1, "ts": at(), "network_id": 1, "local_ip": "10.0.0.1"}
    network = {
        "network_id": 1,
        "subnets": [{"subnet_name": "a", "cidr": "10.0.0.0/24"}] * 2,
    }
    feeder = StreamFeeder(
        spark,
        tmp_path,
        flows.start_flow_verdicts,
        pace=TriggerConfig(max_files_per_batch=1),
    )
    add_files(
        feeder.input, flows=[flow, flow, flow | {"flow_id": 2, "network_id": None}]
    )
    add_files(feeder.input, flows=[flow, flow | {"flow_id": None}])
    dataframe_cls = type(spark.range(0))
    with (
        configured(spark, {LARGE_NETWORK_SUBNETS.key: "1"}),
        patch.object(
            dataframe_cls, "isEmpty", autospec=True, side_effect=dataframe_cls.isEmpty
        ) as is_empty_spy,
    ):
        feeder.deliver(flows=[], networks=[network], traffic_rules=[])
    counts_df = feeder.store.read(flows.VERDICT_COUNTS)
    assert collect_sorted_rows(counts_df, "verdict", "flow_count") == [
        ("NoSubnet", 1),
        ("Unmatched", 2),
    ]
    assert [call.args[0].columns[0] for call in is_empty_spy.call_args_list] == [
        "rule_set",
        "network_id",
    ]


def test_missing_input_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        access.start_allowlist(spark, str(tmp_path), str(tmp_path / "state"))
