"""Evaluate models on holdout data and synthetic test cases."""

from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from cloud_estate.models.anomalies import UNSEEN_PSEUDOCOUNT, score_access_anomalies
from cloud_estate.models.forecast import forecast_traffic
from cloud_estate.models.profiles import (
    SHARE_COLUMNS,
    cluster_profiles,
    build_network_profiles,
)
from cloud_estate.models.proposals import propose_rule_sets
from cloud_estate.models.threats import (
    score_flows,
    train_threat_model,
    write_threat_scores,
)
from cloud_estate.operators.flows import classify_flows
from cloud_estate.operators.subnets import build_standard_subnets, get_usable_subnets
from cloud_estate.plans.learning import queries
from cloud_estate.plans.period import PERIOD_START, end_of_week
from cloud_estate.sources.tables import read_table, read_tables
from tests.support import add_files, at, collect_sorted_rows, table

HOLDOUT_START = end_of_week(3)


def numbered(id_column, rows):
    return [row | {id_column: row_id} for row_id, row in enumerate(rows)]


def test_threat_scores_separate_classes_on_holdout_data(spark, sample_dir, tmp_path):
    scores = write_threat_scores(spark, sample_dir, str(tmp_path), HOLDOUT_START)
    labeled_scores = collect_sorted_rows(scores, "review_label", "score")
    hostile_scores, benign_scores = (
        np.array([score for label, score in labeled_scores if label == target_label])
        for target_label in ("hostile", "benign")
    )
    auc = (np.sign(hostile_scores[:, None] - benign_scores).mean() + 1) / 2
    assert auc >= 0.85
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-6)
    assert metrics.recall == pytest.approx((hostile_scores >= 0.5).mean())


def test_all_edge_case_flows_are_scored_without_id_or_label_leakage(spark, awkward_dir):
    flows = read_table(spark, awkward_dir, "flows")
    model = train_threat_model(flows.where(F.col("ts") < HOLDOUT_START))
    scores = dict(collect_sorted_rows(score_flows(flows, model), "flow_id", "score"))
    assert len(scores) == 2500 and all(0 <= score <= 1 for score in scores.values())
    relabeled_flows = flows.withColumns(
        {"flow_id": -F.col("flow_id"), "review_label": F.lit("hostile")}
    )
    rescored_rows = collect_sorted_rows(
        score_flows(relabeled_flows, model), "flow_id", "score"
    )
    assert {-flow_id: score for flow_id, score in rescored_rows} == scores


def test_single_class_training_data_yields_zero_score(spark, tmp_path):
    flows = [
        {"ts": at(), "review_label": "hostile"},
        {"ts": HOLDOUT_START, "review_label": "benign"},
    ]
    scores = queries.flow_threat_model(
        spark, add_files(tmp_path, flows=numbered("flow_id", flows))
    )
    assert collect_sorted_rows(scores) == [(1, "benign", 0.0, False)]


def test_clusters_are_compact_and_networks_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    clustered_df = queries.network_profile_clusters(spark, sample_dir)
    rows = np.array(
        collect_sorted_rows(
            clustered_df, *SHARE_COLUMNS.values(), "cluster", "distance"
        )
    )
    profiles = rows[:, :5]
    labels = rows[:, 5].astype(int)
    distances = rows[:, 6]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert profiles.sum(axis=1) == pytest.approx(1)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-6
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (distances**2).sum() <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "ports", [[], [443, 80], [443, None, 22, 22], [443, 22, 1433, 8080, 80]]
)
def test_few_distinct_profiles_each_get_a_cluster(spark, ports):
    flows = [
        {"network_id": network_id, "dst_port": port}
        for network_id, port in enumerate(ports)
    ] * 20
    low_volume_flows = [{"network_id": 99, "dst_port": 1}] * 19
    flows_df = table(spark, "flows", *numbered("flow_id", flows + low_volume_flows) * 2)
    rows = collect_sorted_rows(
        cluster_profiles(build_network_profiles(flows_df), attempts=1)
    )
    assert [row[:2] for row in rows] == [
        (network_id, 20) for network_id in range(len(ports))
    ]
    assert len({row[7] for row in rows}) == len({row[2:7] for row in rows})
    assert all(row[8] == 0 for row in rows)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    flows = set(
        collect_sorted_rows(
            read_table(spark, sample_dir, "flows"), "flow_id", "network_id", "ts"
        )
    )
    daily_counts = Counter((network_id, ts.date()) for _, network_id, ts in flows)
    forecast_error = naive_error = 0
    for network_id, day, actual, predicted in collect_sorted_rows(
        queries.traffic_forecast(spark, sample_dir)
    ):
        assert actual == daily_counts[network_id, day] and predicted >= 0
        forecast_error += (predicted - actual) ** 2
        naive_error += (
            daily_counts[network_id, day - timedelta(weeks=1)] - actual
        ) ** 2
    assert 0 < forecast_error <= 0.9 * naive_error


def test_forecast_extrapolates_seasonality_and_trend_from_training_window_only(spark):
    daily_counts = {-1: 500, 0: 30, 5: 10, 7: 60, 12: 20, 14: 90, 19: 30, 22: 7}
    flows = [
        {"network_id": 1, "ts": at(days=day)}
        for day in Counter(daily_counts).elements()
    ]
    excluded_flows = [
        {"network_id": None, "ts": at()},
        {"network_id": 2, "ts": at(days=21)},
    ]
    flows_df = table(spark, "flows", *numbered("flow_id", flows + excluded_flows) * 2)
    forecast = collect_sorted_rows(
        forecast_traffic(flows_df, PERIOD_START.date(), weeks=3)
    )
    assert [row[2] for row in forecast] == [0, 7, 0, 0, 0, 0, 0]
    assert [row[3] for row in forecast] == pytest.approx([120, 0, 0, 0, 0, 40, 0])


def test_injected_intrusion_outranks_normal_activity_including_rotating_ips(spark):
    base_request = {"account": "st", "ip": "192.0.2.1", "operation": "read"}
    requests = [
        base_request | {"object_id": "ann", "ts": at(days=day, hours=9)}
        for day in range(12)
    ] * 3
    requests += [
        base_request
        | {"object_id": "agent", "ip": f"198.51.100.{day}", "ts": at(days=day)}
        for day in range(12)
    ] * 3
    # Inject a synthetic intrusion.
    intrusion = {
        "account": "kv",
        "ip": None,
        "operation": "delete",
        "ts": at(days=13, hours=2),
    }
    requests += [intrusion | {"object_id": "ann"}] * 3
    requests += [
        base_request | {"object_id": caller, "ts": at()} for caller in ("deleted", None)
    ]
    reader = {"account_type": "user", "role": "Reader"}
    known_identities = [reader | {"object_id": name} for name in ("ann", "agent")]
    scores = score_access_anomalies(
        table(spark, "access_requests", *numbered("request_id", requests) * 2),
        table(spark, "identities", *known_identities),
        table(spark, "role_grants", *known_identities),
    )
    top_row, unknown_caller_row, *normal_rows = scores.orderBy(
        F.desc("score")
    ).collect()
    assert (top_row.object_id, top_row.activity_date) == ("ann", at(days=13).date())
    assert (top_row.day_rank, top_row.request_count) == (1, 3)
    assert (
        unknown_caller_row.object_id,
        unknown_caller_row.score,
        unknown_caller_row.top_factor,
    ) == ("deleted", 2.0, None)
    assert len(normal_rows) == 24 and {row.score for row in normal_rows} == {0}


def test_address_surprise_matches_reference_implementation(
    spark, awkward_tables, awkward_dir
):
    ip_history = {}
    for request in {
        row["request_id"]: row for row in awkward_tables["access_requests"]
    }.values():
        ips_by_day = ip_history.setdefault(request["object_id"], {})
        ips_by_day.setdefault(request["ts"].date(), []).append(request["ip"])
    del ip_history[None]
    expected = {}
    for caller, ips_by_day in ip_history.items():
        raw_scores = {}
        for day, addresses in ips_by_day.items():
            baseline_ips = [
                ip
                for other_day in ips_by_day
                if other_day != day
                for ip in ips_by_day[other_day]
            ]
            raw_scores[day] = fmean(
                -np.log(
                    (baseline_ips.count(ip) + UNSEEN_PSEUDOCOUNT)
                    / (len(baseline_ips) + UNSEEN_PSEUDOCOUNT)
                )
                for ip in addresses
            )
        for day, addresses in ips_by_day.items():
            shrinkage_factor = len(addresses) / (len(addresses) + 1)
            expected[caller, day] = (
                max(0, raw_scores[day] - fmean(raw_scores.values())) * shrinkage_factor
            )
    scores = queries.access_anomaly_scores(spark, awkward_dir)
    rows = collect_sorted_rows(scores, "object_id", "activity_date", "address_surprise")
    assert {row[:2]: row[2] for row in rows} == pytest.approx(expected, abs=1e-5)


def test_detects_anomalous_days_injected_into_sample_data(spark, sample_dir):
    requests, identities, grants = read_tables(
        spark, sample_dir, "access_requests", "identities", "role_grants"
    )
    request_rows = [
        row.asDict()
        for row in requests.where("object_id IS NOT NULL").distinct().collect()
    ]
    request_rows.sort(key=lambda row: row["request_id"])
    top_callers = [
        caller
        for caller, _ in Counter(row["object_id"] for row in request_rows).most_common(
            41
        )
    ]
    # Synthetic anomalies: give each caller one extra day of requests copied from the next caller.
    injected_requests = [
        row
        | {
            "object_id": target_caller,
            "request_id": -row["request_id"],
            "ts": at(days=30),
        }
        for target_caller, source_caller in zip(
            top_callers[:-1], top_callers[1:], strict=True
        )
        for row in [row for row in request_rows if row["object_id"] == source_caller][
            :4
        ]
    ]
    all_requests = requests.unionByName(
        table(spark, "access_requests", *injected_requests)
    )
    scores = score_access_anomalies(all_requests, identities, grants)
    ranks = collect_sorted_rows(
        scores.where(F.col("activity_date") == at(days=30).date()), "day_rank"
    )
    assert len(ranks) == 40 and ranks.count((1,)) >= 32


def test_proposed_rules_allow_benign_and_deny_hostile_holdout_traffic(
    spark, large_sample_dir
):
    flows, networks, rules = read_tables(
        spark, large_sample_dir, "flows", "networks", "traffic_rules"
    )
    subnets = get_usable_subnets(networks)
    proposal = propose_rule_sets(
        flows.where(F.col("ts") < HOLDOUT_START), subnets, rules
    )
    proposal = spark.createDataFrame(proposal.toArrow())
    rule_set_assignments = proposal.select(
        "network_id", "position", "rule_set"
    ).distinct()
    updated_subnets = subnets.drop("rule_set").join(
        rule_set_assignments, ["network_id", "position"], "left"
    )
    verdicts = classify_flows(
        flows.where(F.col("ts") >= HOLDOUT_START),
        updated_subnets,
        proposal.select(rules.columns),
    )
    verdicts_by_label = verdicts.where("rule_set IS NOT NULL").groupBy("review_label")
    allow_rates = dict(
        collect_sorted_rows(
            verdicts_by_label.agg(F.avg(F.expr("int(verdict = 'Allow')")))
        )
    )
    assert all(
        count >= 100 for _, count in collect_sorted_rows(verdicts_by_label.count())
    )
    assert allow_rates["benign"] >= 0.75
    assert allow_rates["hostile"] <= 0.2


def test_proposal_merges_adjacent_ports_and_excludes_rare_invalid_and_hostile_flows(
    spark,
):
    base_flow = {
        "network_id": 1,
        "local_ip": "10.0.0.1",
        "direction": "Inbound",
        "protocol": "Tcp",
        "src_tag": "Internet",
        "dst_tag": "VirtualNetwork",
    }
    flows = [
        base_flow | {"dst_port": port}
        for port in [443, 7, 22, None, 70000, *[9000, 9001] * 2]
    ]
    flows += [base_flow | {"dst_port": 3389, "review_label": "hostile"}]
    flows += [base_flow | {"dst_port": 80, "src_tag": tag} for tag in ("*", "", None)]
    network = {"network_id": 1, "address_space": ["10.0.0.0/24"]}
    proposal = propose_rule_sets(
        table(spark, "flows", *numbered("flow_id", flows) * 2),
        build_standard_subnets(table(spark, "networks", network)).where("position < 2"),
        table(spark, "traffic_rules", {"rule_set": "data"}),
    )
    assert collect_sorted_rows(
        proposal, "subnet_name", "access", "direction", "dst_port_ranges"
    ) == [
        ("core", "Allow", "Inbound", ("443", "9000-9001")),
        ("core", "Deny", "Inbound", ("*",)),
        ("core", "Deny", "Outbound", ("*",)),
    ]


def test_proposal_allows_portless_protocol_and_port_with_one_benign_label(spark):
    base_flow = {
        "network_id": 1,
        "local_ip": "10.0.0.1",
        "direction": "Outbound",
        "src_tag": "a",
        "dst_tag": "b",
    }
    flows = [
        base_flow | {"protocol": "Icmp"},
        base_flow | {"protocol": "Tcp", "dst_port": 7777, "review_label": "benign"},
        base_flow | {"protocol": "Tcp", "dst_port": 8888},
        base_flow | {"protocol": "Udp"},
    ]
    network = {"network_id": 1, "address_space": ["10.0.0.0/24"]}
    proposal = propose_rule_sets(
        table(spark, "flows", *numbered("flow_id", flows)),
        build_standard_subnets(table(spark, "networks", network)),
        table(spark, "traffic_rules"),
    )
    assert collect_sorted_rows(
        proposal.where("access = 'Allow'"), "protocol", "dst_port_ranges"
    ) == [
        ("Icmp", ("*",)),
        ("Tcp", ("7777",)),
    ]
