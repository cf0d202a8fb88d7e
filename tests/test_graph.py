from itertools import pairwise
from random import Random

import pytest

from cloud_estate.operators import dependencies
from cloud_estate.operators.graph import (
    by_joins,
    find_cyclic_nodes,
    find_longest_paths,
    find_reachable_nodes,
    find_shortest_paths,
)
from cloud_estate.operators.graph.components import label_components
from cloud_estate.operators.topology import compute_lateral_reach
from cloud_estate.session import configured
from cloud_estate.settings import SMALL_GRAPH_EDGES
from tests.support import make_dataframe, collect_sorted_rows, table

EDGE_SCHEMA = "graph BIGINT, node STRING, target STRING"
LINK_SCHEMA = "node BIGINT, target BIGINT"
CHAIN_LENGTH = 600


@pytest.fixture(params=["0", "500"], ids=["by_joins", "in_row"])
def either_method(spark, request):
    with configured(spark, {SMALL_GRAPH_EDGES.key: request.param}):
        yield


def make_edges_df(spark, *pairs):
    return make_dataframe(
        spark, EDGE_SCHEMA, *[(1, node, target) for node, target in pairs]
    )


def test_distance_to_self_is_shortest_cycle_length(spark, either_method):
    paths = find_shortest_paths(
        make_edges_df(spark, "ab", "bc", "ca", "ba", "dd", "ed")
    )
    cycles = collect_sorted_rows(paths.where("origin = node"), "node", "hops")
    assert cycles == [("a", 2), ("b", 2), ("c", 3), ("d", 1)]


def test_depth_is_longest_path_or_null_if_cycle_is_reachable(spark, either_method):
    depths = find_longest_paths(
        make_edges_df(spark, "ab", "bc", "cd", "ad", "xy", "yx", "yd", "zx")
    )
    assert dict(collect_sorted_rows(depths, "node", "depth")) == dict(
        a=3, b=2, c=1, x=None, y=None, z=None
    )


def test_cyclic_nodes_match_brute_force_search(spark, either_method):
    rng = Random(6)
    edges = {
        (graph, *rng.choices("abcdefg", k=2)) for graph in range(60) for _ in range(8)
    }
    closure = set(edges)
    for _ in range(7):
        closure |= {
            (g, a, c) for g, a, b in closure for c in "abcdefg" if (g, b, c) in edges
        }
    expected = sorted((graph, start) for graph, start, end in closure if start == end)
    assert (
        collect_sorted_rows(
            find_cyclic_nodes(make_dataframe(spark, EDGE_SCHEMA, *edges))
        )
        == expected
    )


def test_long_chains_are_fully_traversed(spark):
    chain = make_edges_df(spark, *[(str(i), str(i + 1)) for i in range(120)])
    assert find_shortest_paths(chain).count() == 120 * 121 // 2
    assert collect_sorted_rows(
        find_longest_paths(chain).where("node = '0'"), "depth"
    ) == [(120,)]


def test_reachable_nodes_use_nearest_origin_and_break_ties_by_lowest_id(spark):
    edges = make_dataframe(
        spark, LINK_SCHEMA, (1, 2), (2, 3), (7, 3), (8, 3), (3, 4), (4, 1), (5, 1)
    )
    reachable = find_reachable_nodes(
        edges, make_dataframe(spark, "node BIGINT", (1,), (7,), (8,), (8,))
    )
    assert collect_sorted_rows(reachable) == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 7, 1),
        (4, 7, 2),
        (7, 7, 0),
        (8, 8, 0),
    ]


def test_labels_connected_components_of_path_star_and_pairs(spark):
    nodes = Random(5).sample(range(-5000, 5000), 1500)
    path = nodes[:700]
    star = nodes[700:1400]
    pair_nodes = nodes[1400:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2], strict=True))
    edges = [*pairwise(path), *[(star[0], leaf) for leaf in star[1:]], *pairs]
    nodes_by_label = {}
    undirected_edges = make_dataframe(
        spark, LINK_SCHEMA, *edges, *[edge[::-1] for edge in edges]
    )
    for node, label in collect_sorted_rows(label_components(undirected_edges)):
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(nodes_by_label.values()) == sorted(map(sorted, [path, star, *pairs]))


def test_graph_contraction_preserves_distances_and_depths(spark):
    rng = Random(7)
    edge_specs = [
        (g, rng.randrange(12), rng.choice([-2, -1, 0, 1, 1, 1, 1, 2, 3][g % 4 :]))
        for g in range(80)
        for _ in range(18)
    ]
    edges = make_dataframe(
        spark,
        EDGE_SCHEMA,
        *{(g, str(node), str(node + step)) for g, node, step in edge_specs},
    )
    in_row_results = collect_sorted_rows(
        find_shortest_paths(edges)
    ), collect_sorted_rows(find_longest_paths(edges))
    with configured(spark, {SMALL_GRAPH_EDGES.key: "0"}):
        assert (
            collect_sorted_rows(find_shortest_paths(edges)),
            collect_sorted_rows(find_longest_paths(edges)),
        ) == in_row_results


@pytest.fixture
def few_rounds(monkeypatch):
    """Fail fast if a join-based traversal takes far more than log(CHAIN_LENGTH) iterations."""
    iterations = iter(range(30))
    original_relax = by_joins._relaxed

    def relax_with_limit(*args):
        assert next(iterations, None) is not None, "too many rounds"
        return original_relax(*args)

    monkeypatch.setattr(by_joins, "_relaxed", relax_with_limit)


@pytest.fixture
def chain(spark, few_rounds):
    """Build a dependency chain (0 depends on 1, 1 on 2, ...) where only resource 0 is protected."""
    rows = [
        (1, str(i), [str(i + 1)] * (i < CHAIN_LENGTH), i == 0)
        for i in range(CHAIN_LENGTH + 1)
    ]
    return make_dataframe(
        spark,
        "deployment_id BIGINT, resource_key STRING, depends_on ARRAY<STRING>, protected BOOLEAN",
        *rows,
    )


def test_dependency_closure_of_deep_chain(chain):
    closure = dependencies.compute_dependency_closure(chain)
    counts = closure.selectExpr(
        "count(*)", "count_if(int(ancestor) - int(resource_key) = hops)"
    )
    assert collect_sorted_rows(counts) == [
        (CHAIN_LENGTH * (CHAIN_LENGTH + 1) // 2,) * 2
    ]


def test_rebuild_waves_of_deep_chain(chain):
    waves = collect_sorted_rows(
        dependencies.assign_rebuild_waves(chain), "wave", "resource_key"
    )
    assert waves == [
        (wave, str(CHAIN_LENGTH - wave)) for wave in range(CHAIN_LENGTH + 1)
    ]


def test_change_at_end_of_deep_chain_impacts_all_dependents(spark, chain):
    plan = make_dataframe(
        spark,
        "deployment_id BIGINT, resource_key STRING, action STRING",
        (1, str(CHAIN_LENGTH), "delete"),
    )
    assert collect_sorted_rows(
        dependencies.compute_change_impact(plan, chain), "dependent_count", "max_hops"
    ) == [(CHAIN_LENGTH, CHAIN_LENGTH)]


def test_single_lock_blocks_teardown_of_deep_chain(chain):
    blocked = dependencies.find_teardown_blockers(chain).where("status = 'held'")
    assert collect_sorted_rows(blocked, "hops", "resource_key", "blocked_by") == [
        (n, str(n), "0") for n in range(1, CHAIN_LENGTH + 1)
    ]


def test_lateral_reach_traverses_deep_bidirectional_network_chain(spark, few_rounds):
    wildcard_fields = dict.fromkeys(
        ["protocol", "src_prefix", "dst_prefix", "src_port_range", "dst_port_range"],
        "*",
    )
    rules = [
        wildcard_fields
        | {
            "rule_set": rule_set,
            "rule_name": direction,
            "priority": 1,
            "direction": direction,
            "access": "Allow",
        }
        for rule_set, direction in (
            ("open", "Inbound"),
            ("open", "Outbound"),
            ("inner", "Outbound"),
        )
    ]
    networks = [
        {
            "network_id": n,
            "subnets": [
                {
                    "subnet_name": "s",
                    "cidr": "10.0.0.0/24",
                    "rule_set": "inner" if n else "open",
                }
            ],
        }
        for n in range(CHAIN_LENGTH + 1)
    ]
    connections = [(n, n + step) for n in range(CHAIN_LENGTH + 1) for step in (-1, 1)]
    flows = [
        {
            "flow_id": i,
            "network_id": network_id,
            "peer_network_id": peer_network_id,
            "local_ip": "10.0.0.1",
            "direction": "Outbound",
        }
        for i, (network_id, peer_network_id) in enumerate(connections)
    ]
    tables = {"flows": flows, "networks": networks, "traffic_rules": rules}
    reachable = compute_lateral_reach(
        *(table(spark, name, *rows) for name, rows in tables.items())
    )
    assert collect_sorted_rows(reachable) == [
        (n, n, 0) for n in range(CHAIN_LENGTH + 1)
    ]
