"""Placing flows in subnets and judging them by those subnets' rules.

Flows are joined once, to the subnets that hold them, and each subnet brings its rules along. A
single choice per flow_id then picks the subnet and drops repeated deliveries. `subnets` is always
shaped like the result of `usable_subnets`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.operators.keyed import keep_first_per_key
from cloud_estate.operators.rule_index import RuleIndex
from cloud_estate.operators.subnet_index import (
    crowded_networks,
    join_subnets,
    subnet_precedence,
)
from cloud_estate.sources.scratch import materialize


def deduplicate_flows(flows: DataFrame, *columns: str | Column) -> DataFrame:
    """The flow_id and the given columns of each flow, once."""
    return flows.select("flow_id", *columns).distinct()


def locate_addresses(
    flows: DataFrame,
    subnets: DataFrame,
    network: str = "network_id",
    address: str = "local_ip",
) -> DataFrame:
    """Each flow once, with the position, subnet_name and rule_set of the subnet of its address.

    The narrowest subnet wins, then the smallest name, then the earliest position. The three
    columns are null if no subnet of the network holds the address.
    """
    candidates = join_subnets(
        flows, subnets, crowded_networks(subnets), network, address
    )
    return keep_first_per_key(candidates, ["flow_id"], *subnet_precedence()).drop(
        "prefix_length"
    )


def classify_flows(flows: DataFrame, subnets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each flow once, located, with the rule_name and verdict of the first rule that matches.

    The verdict is that rule's access. Without a rule it is Unmatched, which does not mean blocked,
    and without a subnet it is NoSubnet. src_tag and dst_tag may be single tags or lists of them.
    """
    return FlowClassifier(subnets, rules).classify(flows)


def classify_flows_by_layout(
    flows: DataFrame, layouts: Mapping[str, DataFrame], rules: DataFrame
) -> DataFrame:
    """Each flow once, with a `<name>_verdict` for each named table of subnets, all in one pass."""
    tagged = [
        subnets.withColumn("layout", F.lit(name)) for name, subnets in layouts.items()
    ]
    guarded = FlowClassifier(reduce(DataFrame.unionByName, tagged), rules)
    judged = guarded.candidates(flows, apart_by=["layout"])
    choice = F.struct(*subnet_precedence(), "priority", "rule_name", "verdict")

    def verdict(name: str) -> Column:
        first = F.min(F.when(F.col("layout") == name, choice))
        return F.coalesce(first["verdict"], F.lit("NoSubnet")).alias(f"{name}_verdict")

    carried = [
        F.any_value(name).alias(name) for name in flows.columns if name != "flow_id"
    ]
    return judged.groupBy("flow_id").agg(*carried, *map(verdict, layouts))


class FlowClassifier:
    """Subnets with their parsed rules, prepared once for any number of batches of flows."""

    def __init__(self, subnets: DataFrame, rules: DataFrame):
        self._index = RuleIndex(rules)
        # Written out, the subnets have a known size, so flows are not shuffled for a few of them.
        self._subnets = materialize(self._index.with_rules(subnets), "guarded-subnets")
        self._crowded = crowded_networks(self._subnets)

    def classify(self, flows: DataFrame) -> DataFrame:
        """See `classify_flows`."""
        order = *subnet_precedence(), "priority", "rule_name"
        decided = keep_first_per_key(self.candidates(flows), ["flow_id"], *order)
        return decided.drop("prefix_length", "priority")

    def candidates(self, flows: DataFrame, apart_by: Sequence[str] = ()) -> DataFrame:
        """Each flow with subnets that hold it and their verdicts, the deciding one among them."""
        located = join_subnets(
            flows, self._subnets, self._crowded, "network_id", "local_ip", apart_by
        )
        verdict = F.when(F.col("position").isNull(), "NoSubnet").otherwise(
            F.coalesce("rule.access", F.lit("Unmatched"))
        )
        decision = "rule.priority", "rule.rule_name", verdict.alias("verdict")
        return self._index.join_matching(located).select("*", *decision).drop("rule")
