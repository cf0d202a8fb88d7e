"""Known-answer tests for subnet allocation and traffic rules."""

from random import Random

import pytest

from cloud_estate.operators import rule_similarity
from cloud_estate.operators.flows import classify_flows
from cloud_estate.operators.rule_review import find_open_port_ranges
from cloud_estate.operators.rules import normalize_rules
from cloud_estate.operators.subnets import (
    allocate_subnets,
    build_standard_subnets,
    subnet_conflicts,
)
from cloud_estate.plans.networks.queries import similar_rule_sets
from cloud_estate.session import configured
from cloud_estate.settings import HOT_KEY_ROWS, RULES_PER_SLICE
from cloud_estate.sources.tables import read_table
from tests.support import (
    add_files,
    get_expected_rows,
    collect_sorted_rows,
    table,
)

NETWORK = {"network_id": 1, "address_space": ["10.0.0.0/16", "172.16.0.0/24"]}
QUARTER_SUBNETS = [
    ("10.0.0.0/18", "core"),
    ("10.0.64.0/18", "data"),
    ("10.0.128.0/18", "security"),
    ("10.0.192.0/18", "AzureBastionSubnet"),
]


def rule(name, port_range, **overrides):
    return {
        "rule_set": "core",
        "rule_name": name,
        "priority": 100,
        "direction": "Inbound",
        "access": "Allow",
        "protocol": "*",
        "src_prefix": "*",
        "dst_prefix": "*",
        "src_port_range": "*",
        "dst_port_range": port_range,
    } | overrides


def test_first_cidr_block_is_split_into_four_equal_subnets(spark):
    allocated_subnets = allocate_subnets(table(spark, "networks", NETWORK))
    assert collect_sorted_rows(allocated_subnets, "cidr", "subnet_name") == sorted(
        QUARTER_SUBNETS
    )


def test_custom_subnet_layout_is_allocated_only_if_it_fits(spark):
    networks = table(spark, "networks", NETWORK)
    allocated_subnets = allocate_subnets(networks, ["a", "b"], new_bits=8)
    assert collect_sorted_rows(allocated_subnets, "cidr") == [
        ("10.0.0.0/24",),
        ("10.0.1.0/24",),
    ]
    with pytest.raises(ValueError, match="do not fit"):
        allocate_subnets(networks, ["a", "b", "c"], new_bits=1)


def test_manual_subnet_inside_core_is_reported_as_one_overlap(spark):
    blocks = [*QUARTER_SUBNETS, ("10.0.1.0/24", "x")]
    subnets = [{"cidr": cidr, "subnet_name": name} for cidr, name in blocks]
    conflicts = subnet_conflicts(
        table(spark, "networks", NETWORK | {"subnets": subnets})
    )
    assert collect_sorted_rows(conflicts) == [(1, "overlap", 0, 4, "core", "x", 256)]


def test_eight_bastion_rules_normalize_to_eleven_intervals(spark, sample_dir):
    rules = read_table(spark, sample_dir, "traffic_rules").where(
        "rule_set = 'AzureBastionSubnet'"
    )
    assert (rules.count(), normalize_rules(rules).count()) == (8, 11)


@pytest.mark.parametrize("rules_per_slice", ["1", "100000"])
def test_classifies_null_and_out_of_range_ports_against_large_rule_set(
    spark, rules_per_slice
):
    single_port_rules = [rule(f"port-{port}", str(port)) for port in range(0, 6000, 2)]
    fallback_rules = [
        rule("most", "1-65535", priority=200),
        rule("all", "*", priority=300),
    ]
    expected_rule_by_port = {0: "port-0", 63: "most", 64: "port-64", 65535: "most"}
    expected_rule_by_port |= {None: "all", -1: None, 65536: None}
    base_flow = {"network_id": 1, "local_ip": "10.0.0.1", "direction": "Inbound"}
    flows = [
        base_flow | {"flow_id": flow_id, "dst_port": port}
        for flow_id, port in enumerate(expected_rule_by_port)
    ]
    with configured(spark, {RULES_PER_SLICE.key: rules_per_slice}):
        classified_flows = classify_flows(
            table(spark, "flows", *flows),
            build_standard_subnets(table(spark, "networks", NETWORK)),
            table(spark, "traffic_rules", *single_port_rules, *fallback_rules),
        )
    assert (
        dict(collect_sorted_rows(classified_flows, "dst_port", "rule_name"))
        == expected_rule_by_port
    )


@pytest.fixture(scope="module")
def tangled_dir(spark, tmp_path_factory):
    """Write a network with hundreds of nested subnets and a rule set with overlapping port ranges."""
    rng = Random(7)

    def generate_ip():
        return f"10.0.{rng.randrange(32)}.{rng.randrange(256)}"

    def generate_port_range():
        start_port = rng.randrange(65536)
        return f"{start_port}-{min(start_port + rng.choice([0, 50, 900, 4095, 20000]), 65535)}"

    subnets = [
        {
            "subnet_name": rng.choice("ab"),
            "cidr": f"{generate_ip()}/{rng.randint(25, 32)}",
            "rule_set": "core",
        }
        for _ in range(400)
    ]
    rules = [
        rule(f"r{i}", generate_port_range(), priority=rng.randrange(300))
        | {
            "access": rng.choice(["Allow", "Deny"]),
            "dst_port_ranges": [generate_port_range()],
        }
        for i in range(2000)
    ]
    base_flow = {"network_id": 1, "direction": "Inbound"}
    flows = [
        base_flow
        | {
            "flow_id": flow_id,
            "local_ip": generate_ip(),
            "dst_port": rng.randrange(65536),
        }
        for flow_id in range(3000)
    ]
    return add_files(
        tmp_path_factory.mktemp("tangled"),
        networks=[NETWORK | {"subnets": subnets}],
        traffic_rules=rules,
        flows=flows,
        backend_runs=[],
    )


def test_open_ports_exclude_higher_priority_denies_and_merge_adjacent_ranges(spark):
    rules = table(
        spark,
        "traffic_rules",
        rule("hole", "22", access="Deny", priority=1),
        rule("low", "0-99"),
        rule("high", "100-65535"),
        rule("too-late", "80", access="Deny", priority=900),
    )
    assert collect_sorted_rows(find_open_port_ranges(rules)) == [
        ("core", 0, 21),
        ("core", 23, 65535),
    ]


def assert_all_matched_sets_reported(spark, input_dir):
    expected_pairs = set(get_expected_rows(input_dir, "rule_set_partners"))
    actual_pairs = collect_sorted_rows(similar_rule_sets(spark, input_dir))
    assert actual_pairs and set(actual_pairs) <= expected_pairs
    assert [row[0] for row in actual_pairs] == sorted(
        {row[0] for row in expected_pairs}
    )


def test_finds_similar_rule_sets_in_sample_data(spark, sample_dir):
    assert_all_matched_sets_reported(spark, sample_dir)


@pytest.mark.parametrize("hot_rows", ["40", "100000"])
def test_similarity_threshold_boundary_across_rule_set_sizes(spark, tmp_path, hot_rows):
    rng = Random(2)
    rules = [rule("unreadable", "x", rule_set=name) for name in ("empty-1", "empty-2")]
    for pair_id in range(240):
        union_size = 1 + pair_id // 4
        ports = rng.sample(range(90), union_size)
        diff_size = union_size // 5 + pair_id % 2
        split_index = rng.randint(0, diff_size)
        for side, side_ports in (
            ("a", ports[split_index:]),
            ("b", ports[:split_index] + ports[diff_size:]),
        ):
            rules += [
                rule(f"r{i}", str(port), rule_set=f"{pair_id}{side}", src_prefix=None)
                for i, port in enumerate(side_ports + side_ports[:1])
            ]
    with configured(spark, {HOT_KEY_ROWS.key: hot_rows}):
        assert_all_matched_sets_reported(
            spark, add_files(tmp_path, traffic_rules=rules)
        )


def test_similarity_search_prunes_candidates_with_high_recall_on_low_cardinality_rules(
    spark, monkeypatch
):
    rng = Random(3)
    rule_sets = {}
    num_similar_pairs = 200
    for i in range(1800):
        ports = rng.sample(range(60), 22)
        rule_sets[f"{i}a"] = ports[:20]
        if i < num_similar_pairs:
            rule_sets[f"{i}b"] = ports[2:]
    rules = [
        rule(f"r{port}", str(port), rule_set=name)
        for name in rule_sets
        for port in rule_sets[name]
    ]

    candidate_counts = []
    verify_candidates = rule_similarity._confirmed

    def count_and_verify_candidates(pairs, members):
        candidate_counts.append(pairs.count())
        return verify_candidates(pairs, members)

    monkeypatch.setattr(rule_similarity, "_confirmed", count_and_verify_candidates)
    matches = collect_sorted_rows(
        rule_similarity.find_similar_rule_sets(table(spark, "traffic_rules", *rules)),
        "rule_set",
    )
    assert (
        sum(int(name[:-1]) < num_similar_pairs for (name,) in matches)
        >= 0.95 * 2 * num_similar_pairs
    )
    assert sum(candidate_counts) < 0.01 * len(rule_sets) * (len(rule_sets) - 1) / 2
