"""Static analysis of traffic rules, independent of any traffic data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.conventions import ADMIN_PORTS, BASTION_SUBNET
from cloud_estate.operators.keyed import lookup
from cloud_estate.operators.rule_index import RuleIndex, selects
from cloud_estate.operators.rules import RULE_CONTENT_COLUMNS, get_valid_intervals

# Synthetic connection used to test Internet exposure on every destination port.
INTERNET_PROBE = {
    "direction": "Inbound",
    "protocol": "Tcp",
    "src_tag": "Internet",
    "dst_tag": "VirtualNetwork",
    "src_port": 50000,
}


def shadowed_rules(rules: DataFrame) -> DataFrame:
    """Find port intervals that never apply because a single higher-precedence rule covers them.

    `effect` is redundant if the first covering rule has the same access, otherwise contradicted.
    """
    index = RuleIndex(rules)
    return (
        index.join_covering()
        .where("rule < struct(priority, rule_name, access)")
        .groupBy("rule_set", "rule_name", "port_spec", "access")
        .agg(F.min("rule").alias("rule"))
        .selectExpr(
            "rule_set",
            "rule_name",
            "port_spec",
            "rule.rule_name AS shadowed_by",
            "if(rule.access = access, 'redundant', 'contradicted') AS effect",
        )
    )


def find_open_port_ranges(rules: DataFrame) -> DataFrame:
    """Return the maximal contiguous port ranges on which each rule set allows the Internet probe.

    A verdict can change only at an interval's first port or just after its last, so only those
    boundaries are probed. A set has at most 65,537 of them, regardless of its rule count.
    """
    index = RuleIndex(rules)
    probe = {name: F.lit(value) for name, value in INTERNET_PROBE.items()}
    internet_intervals = index.intervals.where(
        (F.col("direction") == probe["direction"])
        & selects(F.col("src_prefix"), probe["src_tag"])
    )
    boundaries = internet_intervals.selectExpr(
        "rule_set", "explode(array(dst_first, dst_last + 1)) AS dst_port"
    )
    verdicts = (
        index.join_matching(index.with_rules(boundaries.distinct()).withColumns(probe))
        .groupBy("rule_set", "dst_port")
        .agg(F.min("rule")["access"].eqNullSafe("Allow").alias("is_open"))
    )
    port_window = Window.partitionBy("rule_set").orderBy("dst_port")
    return (
        verdicts.withColumn(
            "was_open", F.lag("is_open", default=False).over(port_window)
        )
        .where("is_open != was_open")
        .withColumn("last_port", F.lead("dst_port").over(port_window) - 1)
        .where("is_open")
        .selectExpr("rule_set", "dst_port AS first_port", "last_port")
    )


def internet_exposure(subnets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each subnet's port ranges open to the Internet, flagging those with an admin port."""
    has_admin_port = F.exists(
        F.lit(list(ADMIN_PORTS)),
        lambda port: port.between(F.col("first_port"), F.col("last_port")),
    )
    open_ranges = find_open_port_ranges(rules).withColumn("admin_port", has_admin_port)
    return lookup(subnets, open_ranges, ["rule_set"], "inner").select(
        "network_id",
        "position",
        "first_port",
        "last_port",
        "subnet_name",
        "rule_set",
        "admin_port",
    )


def detect_bastion_rule_drift(networks: DataFrame, rules: DataFrame) -> DataFrame:
    """Report missing and extra rules in each bastion subnet's rule set versus the standard set."""
    bastion_sets = (
        networks.select("network_id", F.inline("subnets"))
        .where(
            (F.col("subnet_name") == BASTION_SUBNET)
            & (F.col("rule_set") != BASTION_SUBNET)
        )
        .groupBy("rule_set", F.col("subnet_name").alias("standard_set"))
        .agg(F.count_distinct("network_id").alias("network_count"))
    )
    rule_contents = get_valid_intervals(rules).select("rule_set", *RULE_CONTENT_COLUMNS)
    baseline = rule_contents.where(F.col("rule_set") == BASTION_SUBNET).distinct()
    expected = lookup(
        bastion_sets,
        baseline.withColumnRenamed("rule_set", "standard_set"),
        ["standard_set"],
        "inner",
    )
    actual = lookup(rule_contents, bastion_sets, ["rule_set"], "inner")
    return (
        expected.withColumn("is_wanted", F.lit(True))
        .unionByName(actual.withColumn("is_wanted", F.lit(False)))
        .groupBy("rule_set", *RULE_CONTENT_COLUMNS, "network_count")
        .agg(
            F.when(F.bool_and("is_wanted"), "missing")
            .when(~F.bool_or("is_wanted"), "extra")
            .alias("drift")
        )
        .where("drift IS NOT NULL")
        .select("rule_set", *RULE_CONTENT_COLUMNS, "drift", "network_count")
    )
