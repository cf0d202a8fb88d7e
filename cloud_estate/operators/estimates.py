"""Log aggregations that use bounded state per group, regardless of group size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.functions.times import utc_date
from cloud_estate.operators.flows import deduplicate_flows

# 2 ** 13 HyperLogLog registers: about 4 KB per sketch and a standard error of about 1.2%.
SKETCH_BITS = 13

# Quantile estimates have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_rule_reach(classified_flows: DataFrame) -> DataFrame:
    """Count flows and estimate distinct remote addresses per rule set and verdict."""
    return classified_flows.groupBy("rule_set", "verdict").agg(
        F.count("*").alias("flow_count"),
        F.hll_sketch_estimate(_hll_sketch("remote_ip")).alias("remote_estimate"),
    )


def estimate_flow_size_quantiles(flows: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile flow size per network and direction."""
    valid_flows = flows.where(
        "network_id IS NOT NULL AND byte_count IS NOT NULL AND direction IN ('Inbound', 'Outbound')"
    )
    group_keys = ["network_id", "direction"]
    quantiles = (
        deduplicate_flows(valid_flows, *group_keys, "byte_count")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("flow_count"),
            F.percentile_approx(
                "byte_count", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
            ).alias("sizes"),
            F.max("byte_count").alias("max_bytes"),
        )
        .selectExpr(
            "network_id",
            "direction",
            "flow_count",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p95_bytes",
            "sizes[2] AS p99_bytes",
            "max_bytes",
        )
    )
    # percentile_approx stores doubles, which lose integer precision beyond 2 ** 53, so map those
    # estimates back to an observed byte count.
    large_size_groups = valid_flows.where(
        ~F.col("byte_count").between(-(2**53), 2**53)
    ).groupBy(*group_keys, F.col("byte_count").cast("double").alias("rounded"))
    observed_sizes = large_size_groups.agg(F.min("byte_count").alias("real"))
    for name in ("p50_bytes", "p95_bytes", "p99_bytes"):
        with_join_key = quantiles.withColumn("rounded", F.col(name).cast("double"))
        joined = with_join_key.join(observed_sizes, [*group_keys, "rounded"], "left")
        quantiles = joined.withColumn(name, F.coalesce("real", name)).drop(
            "rounded", "real"
        )
    return quantiles


def find_heavy_hitter_sources(
    flows: DataFrame, threshold_divisor: int = 200
) -> DataFrame:
    """Return Internet addresses with at least 1 / `threshold_divisor` of inbound Internet flows.

    The counts are exact: counting per address shuffles less data than the preceding deduplication,
    so a sketch would save nothing.
    """
    inbound = flows.where(
        "direction = 'Inbound' AND src_tag = 'Internet' AND remote_ip IS NOT NULL"
    )
    counts = (
        deduplicate_flows(inbound, "remote_ip")
        .groupBy("remote_ip")
        .agg(F.count("*").alias("flow_estimate"))
    )
    total = counts.agg(F.sum("flow_estimate")).scalar()
    return counts.withColumn("total_flows", total).where(
        F.col("flow_estimate") * threshold_divisor >= F.col("total_flows")
    )


def summarize_daily_callers(requests: DataFrame) -> DataFrame:
    """Count requests and build a mergeable HLL sketch of caller IPs per account and date."""
    return (
        requests.where("account IS NOT NULL AND ip IS NOT NULL")
        .select(
            "request_id", "account", "ip", utc_date(F.col("ts")).alias("request_date")
        )
        .distinct()
        .groupBy("account", "request_date")
        .agg(F.count("*").alias("request_count"), _hll_sketch("ip").alias("callers"))
    )


def estimate_weekly_callers(summaries: DataFrame) -> DataFrame:
    """Estimate distinct caller IPs over the rolling 7-day window ending at each daily summary."""
    window = (
        Window.partitionBy("account")
        .orderBy(F.unix_date("request_date"))
        .rangeBetween(-6, 0)
    )
    callers = F.hll_sketch_estimate(F.hll_union_agg("callers").over(window))
    return summaries.select(
        "account", "request_date", "request_count", callers.alias("callers_7d")
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first because hll_sketch_agg ignores empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, SKETCH_BITS)
