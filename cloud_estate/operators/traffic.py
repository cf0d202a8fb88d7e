"""Traffic reports aggregated from the flow log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.conventions import ADMIN_PORTS, BASTION_SUBNET, SUBNET_LAYOUT
from cloud_estate.functions.times import (
    HOUR,
    MINUTE,
    elapsed_micros,
    to_micros,
    period_number,
    utc_date,
)
from cloud_estate.operators.flows import (
    deduplicate_flows,
    locate_addresses,
    classify_flows_by_layout,
)
from cloud_estate.operators.keyed import lookup

TRAFFIC_KEY = ("direction", "protocol", "src_tag", "dst_tag", "dst_port")


def flow_totals() -> list[Column]:
    """Return the flow_count and byte_total aggregates, treating a null byte_count as 0."""
    return [
        F.count("*").alias("flow_count"),
        F.sum(F.coalesce("byte_count", F.lit(0))).alias("byte_total"),
    ]


def rule_usage(classified_flows: DataFrame, rules: DataFrame) -> DataFrame:
    """Count flows and networks per rule set, rule and verdict, with zeros for unused rules."""
    all_rules = rules.selectExpr("rule_set", "rule_name", "access AS verdict")
    return (
        classified_flows.select(
            "rule_set", "rule_name", "verdict", "flow_id", "network_id", "ts"
        )
        .unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_set", "rule_name", "verdict")
        .agg(
            F.count("flow_id").alias("flow_count"),
            _network_count(),
            F.max("ts").alias("last_seen"),
        )
    )


def find_top_unmatched_traffic(
    classified_flows: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each rule set's `top_n` most frequent traffic patterns that match no rule."""
    pattern_counts = (
        classified_flows.where("verdict = 'Unmatched' AND rule_set IS NOT NULL")
        .groupBy("rule_set", *TRAFFIC_KEY)
        .agg(F.count("*").alias("flow_count"), _network_count())
    )
    rank_window = Window.partitionBy("rule_set").orderBy(
        F.desc("flow_count"), *map(F.asc_nulls_last, TRAFFIC_KEY)
    )
    return (
        pattern_counts.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .select("rule_set", "rank", *TRAFFIC_KEY, "flow_count", "network_count")
    )


def compute_subnet_utilization(flows: DataFrame, subnets: DataFrame) -> DataFrame:
    """Compute the fraction of each subnet's addresses seen in traffic, including idle subnets."""
    subnet_activity = (
        locate_addresses(flows, subnets)
        .groupBy("network_id", "position")
        .agg(
            F.count("*").alias("flow_count"),
            F.count_distinct("local_ip").alias("active_addresses"),
            F.max("ts").alias("last_seen"),
        )
    )
    return (
        subnets.withColumn("address_count", F.expr("last_ip - first_ip + 1"))
        .join(subnet_activity, ["network_id", "position"], "left")
        .fillna(0, ["flow_count", "active_addresses"])
        .selectExpr(
            "network_id",
            "position",
            "subnet_name",
            "address_count",
            "flow_count",
            "active_addresses",
            "active_addresses / address_count AS utilization",
            "last_seen",
        )
    )


def build_subnet_traffic_matrix(flows: DataFrame, subnets: DataFrame) -> DataFrame:
    """Aggregate zone-to-zone traffic within and across networks to check segmentation."""
    subnet_name = F.col("subnet_name")
    zone = (
        F.when(subnet_name.isNull(), "unlocated")
        .when(subnet_name.isin(*SUBNET_LAYOUT), subnet_name)
        .otherwise("other")
    )

    def with_zone(
        df: DataFrame, zone_col: str, network_col: str, address_col: str
    ) -> DataFrame:
        located = locate_addresses(df, subnets, network_col, address_col)
        return located.select(*df.columns, zone.alias(zone_col))

    internal_flows = flows.where(
        "network_id IS NOT NULL AND peer_network_id IS NOT NULL"
        " AND direction IN ('Inbound', 'Outbound')"
    )
    with_local_zone = with_zone(internal_flows, "local_zone", "network_id", "local_ip")
    with_both_zones = with_zone(
        with_local_zone, "remote_zone", "peer_network_id", "remote_ip"
    )
    return with_both_zones.groupBy(
        F.expr("if(direction = 'Outbound', local_zone, remote_zone) AS source_zone"),
        F.expr("if(direction = 'Outbound', remote_zone, local_zone) AS target_zone"),
        F.expr("network_id != peer_network_id AS cross_network"),
    ).agg(*flow_totals(), _network_count())


def compute_layout_impact(
    flows: DataFrame,
    current_subnets: DataFrame,
    planned_subnets: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Aggregate the flows whose verdict would change under the planned subnet layout."""
    return (
        classify_flows_by_layout(
            flows, {"current": current_subnets, "planned": planned_subnets}, rules
        )
        .where("current_verdict != planned_verdict")
        .groupBy("network_id", "current_verdict", "planned_verdict")
        .agg(*flow_totals())
    )


def admin_sessions(
    flows: DataFrame, subnets: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Sessionize outbound SSH and RDP connections from bastion subnets.

    Flows in the same `max_gap`-sized time bucket always belong to the same session. Pre-aggregating
    by bucket leaves the window only one row per bucket to sort, even for the busiest connection.
    """
    connection_key = ["network_id", "local_ip", "remote_ip", "dst_port"]
    admin_flows = flows.where(
        F.expr("direction = 'Outbound' AND protocol = 'Tcp' AND remote_ip IS NOT NULL")
        & F.col("dst_port").isin(*ADMIN_PORTS)
    )
    time_buckets = (
        locate_addresses(admin_flows, subnets)
        .where(F.col("subnet_name") == BASTION_SUBNET)
        .groupBy(*connection_key, period_number(F.col("ts"), max_gap).alias("period"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            *flow_totals()
        )
    )
    connection_window = Window.partitionBy(*connection_key).orderBy("period")
    gap_micros = elapsed_micros(
        F.lag("ended_at").over(connection_window), F.col("started_at")
    )
    return (
        time_buckets.withColumn("after_break", gap_micros > to_micros(max_gap))
        .withColumn("session", F.count_if("after_break").over(connection_window))
        .groupBy(*connection_key, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("flow_count").alias("flow_count"),
            F.sum("byte_total").alias("byte_total"),
        )
        .drop("session")
    )


def flow_lateness(
    flows: DataFrame, delay_minutes: Sequence[int] = (0, 10, 60, 360, 1440)
) -> DataFrame:
    """Count the late flows an hourly stream would drop, per date and watermark delay.

    An hourly window closes on the first arrival of a flow whose event time is at or after the
    window end plus the delay. Close times are computed in a lookup table with one row per calendar
    hour, which avoids sorting the flow log by arrival time.
    """
    first_arrivals = flows.groupBy(
        period_number(F.col("ts"), MINUTE).alias("minute")
    ).agg(F.min("received_at").alias("closed_at"))
    # Emit two rows per minute: the latest hour it closes (earlier hours close too), and a null
    # placeholder so that its own hour appears in the lookup table.
    close_candidates = first_arrivals.withColumn(
        "wait_minutes", F.explode(F.lit(list(delay_minutes)))
    ).selectExpr(
        "wait_minutes",
        "stack(2, floor((minute - wait_minutes) / 60) - 1, closed_at, floor(minute / 60), NULL)"
        " AS (hour, closed_at)",
    )
    hour_desc_window = Window.partitionBy("wait_minutes").orderBy(F.desc("hour"))
    close_times = (
        close_candidates.groupBy("wait_minutes", "hour")
        .agg(F.min("closed_at").alias("closed_at"))
        .withColumn("closed_at", F.min("closed_at").over(hour_desc_window))
        .groupBy("hour")
        .agg(F.collect_list(F.struct("wait_minutes", "closed_at")).alias("closings"))
    )
    flows_with_hour = deduplicate_flows(flows, "ts", "received_at").withColumns(
        {"hour": period_number(F.col("ts"), HOUR), "flow_date": utc_date(F.col("ts"))}
    )
    return (
        lookup(flows_with_hour, close_times, ["hour"])
        .select("flow_date", "received_at", F.inline("closings"))
        .groupBy("flow_date", "wait_minutes")
        .agg(
            F.count("*").alias("flow_count"),
            F.count_if(F.expr("received_at > closed_at")).alias("lost_count"),
        )
    )


def _network_count() -> Column:
    return F.count_distinct("network_id").alias("network_count")
