"""Forecast daily flow counts per network.

A forecast is the network's mean weekly volume, adjusted for its linear trend and distributed by its
day-of-week seasonality. Most networks have too little traffic to estimate either reliably, so both
are shrunk towards the estate-wide estimates, more strongly for networks with fewer flows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.times import utc_date
from cloud_estate.operators.flows import deduplicate_flows
from cloud_estate.sources.scratch import materialize

DAYS_PER_WEEK = 7

# Flow counts at which a network's own seasonality or trend weighs as much as the estate-wide prior.
SEASONALITY_PRIOR_FLOWS = 5000
TREND_PRIOR_FLOWS = 1000


def forecast_traffic(flows_df: DataFrame, start_date: date, weeks: int) -> DataFrame:
    """Train on `weeks` full weeks from `start_date` and forecast the following week.

    Returns seven rows for each network with at least one training flow. actual_flows is included
    for evaluation only and does not affect predicted_flows.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two training weeks")
    day_index = F.datediff(utc_date(F.col("ts")), F.lit(start_date))
    in_range_df = flows_df.where(
        F.col("network_id").isNotNull()
        & day_index.between(0, (weeks + 1) * DAYS_PER_WEEK - 1)
    )
    week = F.floor(F.col("day") / DAYS_PER_WEEK)
    weekday = F.col("day") % DAYS_PER_WEEK
    week_mean = (weeks - 1) / 2
    week_variance = (weeks**2 - 1) / 12

    def count_by_weekday(condition: Column) -> Column:
        return F.array(
            *[F.count_if(condition & (weekday == n)) for n in range(DAYS_PER_WEEK)]
        )

    # Least-squares trend: `growth` divided by the training flow count is the relative weekly slope.
    network_stats_df = materialize(
        deduplicate_flows(in_range_df, "network_id", day_index.alias("day"))
        .groupBy("network_id")
        .agg(
            F.count_if(week < weeks).alias("total"),
            F.sum(F.when(week < weeks, (week - week_mean) / week_variance)).alias(
                "growth"
            ),
            count_by_weekday(week < weeks).alias("rhythm"),
            count_by_weekday(week == weeks).alias("actuals"),
        )
        .where("total > 0"),
        "network-weeks",
    )
    total_flows = F.sum("total")
    estate_prior = network_stats_df.agg(
        F.struct(
            (F.sum("growth") / total_flows).alias("growth"),
            F.array(
                *[F.sum(F.col("rhythm")[n]) / total_flows for n in range(DAYS_PER_WEEK)]
            ).alias("rhythm"),
        )
    ).scalar()

    def shrink_to_prior(metric: str, prior_flows: int) -> Column:
        weighted_sum = F.expr(metric) + prior_flows * F.expr(f"estate.{metric}")
        return weighted_sum / (F.col("total") + prior_flows)

    trend = F.greatest(
        1 + shrink_to_prior("growth", TREND_PRIOR_FLOWS) * (weeks - week_mean),
        F.lit(0.0),
    )
    predicted = (
        F.col("total")
        / weeks
        * trend
        * shrink_to_prior("rhythm[weekday]", SEASONALITY_PRIOR_FLOWS)
    )
    return (
        network_stats_df.withColumn("estate", estate_prior)
        .select("*", F.posexplode("actuals").alias("weekday", "actual_flows"))
        .select(
            "network_id",
            F.date_add(
                F.lit(start_date), F.col("weekday") + weeks * DAYS_PER_WEEK
            ).alias("flow_date"),
            "actual_flows",
            predicted.alias("predicted_flows"),
        )
    )
