"""Detect access anomalies by ranking each identity's days against its own behavioral baseline.

Each day is compared with all of the identity's other days (leave-one-out), so an intrusion cannot
contaminate its own baseline. Requests are aggregated by day first, so each window partition holds
at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.functions.times import HOUR, period_number, utc_date
from cloud_estate.operators.keyed import keep_first_per_key, lookup

BEHAVIOR_FEATURES = ("project", "account", "address", "hour", "operation")

# Additive smoothing: the count assumed for a value that appears on no other day.
UNSEEN_PSEUDOCOUNT = 0.25

# Added to every score for callers missing from the directory, and for callers with no role.
PRIVILEGE_PENALTY = 1.0


def score_access_anomalies(
    requests_df: DataFrame, identities_df: DataFrame, role_grants_df: DataFrame
) -> DataFrame:
    """Return an anomaly score for each identity and UTC date with requests.

    The score sums the surprisal of each behavior feature and of the day's request volume, and
    top_factor names the largest contributor. day_rank 1 is the identity's most anomalous day.
    Callers that are missing from the directory or have no role are penalized on every day.
    """
    surprisals = {
        factor: F.col(f"{factor}_surprise") for factor in (*BEHAVIOR_FEATURES, "volume")
    }
    max_surprisal = F.greatest(*surprisals.values())
    top_factor = F.coalesce(
        *[F.when(value == max_surprisal, name) for name, value in surprisals.items()]
    )
    total_surprisal = sum(surprisals.values())
    rank_window = Window.partitionBy("object_id").orderBy(
        total_surprisal.desc(), "activity_date"
    )
    daily_df = _with_surprisal_scores(
        _compute_log_frequencies(_with_project(requests_df, identities_df))
    )
    ranked_df = daily_df.withColumn("day_rank", F.row_number().over(rank_window))

    role_flags_df = role_grants_df.groupBy("object_id").agg(
        (F.count("role") > 0).alias("holds_role")
    )
    privileges_df = identities_df.select("object_id", "account_type").join(
        role_flags_df, "object_id", "full"
    )
    penalty_count = F.isnull("account_type").cast("int") + (~F.col("holds_role")).cast(
        "int"
    )
    return (
        lookup(ranked_df, privileges_df, ["object_id"])
        .fillna(False, ["holds_role"])
        .select(
            "object_id",
            "activity_date",
            "account_type",
            "holds_role",
            "request_count",
            *surprisals.values(),
            F.when(max_surprisal > 0, top_factor).alias("top_factor"),
            (total_surprisal + penalty_count * PRIVILEGE_PENALTY).alias("score"),
            "day_rank",
        )
    )


def _with_project(requests_df: DataFrame, identities_df: DataFrame) -> DataFrame:
    """Add each account's project, inferred as the one with the most identity-days of access.

    This distinguishes first-time access to another environment of the same project from first-time
    access to an unrelated account.
    """
    daily_access_df = requests_df.select(
        "account", "object_id", utc_date(F.col("ts")).alias("day")
    ).distinct()
    members_df = identities_df.selectExpr(
        "object_id", "license_plate AS project"
    ).dropna()
    usage_df = (
        lookup(daily_access_df, members_df, ["object_id"], "inner")
        .groupBy("account", "project")
        .count()
    )
    owners_df = keep_first_per_key(
        usage_df, ["account"], F.desc("count"), "project"
    ).drop("count")
    return lookup(requests_df, owners_df, ["account"])


def _compute_log_frequencies(requests_df: DataFrame) -> DataFrame:
    """Compute the mean leave-one-out log frequency of each feature per identity and date."""
    feature_columns = {
        "address": F.col("ip"),
        "hour": F.pmod(period_number(F.col("ts"), 4 * HOUR), F.lit(6)).cast("string"),
        "operation": F.col("operation"),
    }
    group_keys = ["object_id", "activity_date"]
    value_counts_df = (
        requests_df.where("object_id IS NOT NULL")
        .withColumns({**feature_columns, "activity_date": utc_date(F.col("ts"))})
        .select("request_id", *group_keys, *BEHAVIOR_FEATURES)
        .distinct()
        .unpivot(group_keys, list(BEHAVIOR_FEATURES), "habit", "value")
        .groupBy(*group_keys, "habit", "value")
        .agg(F.count("*").alias("uses"))
    )
    total_uses = F.sum("uses").over(Window.partitionBy("object_id", "habit", "value"))
    weighted_log_frequency = F.col("uses") * F.log(
        total_uses - F.col("uses") + UNSEEN_PSEUDOCOUNT
    )

    def sum_for_feature(column: str, feature: str) -> Column:
        return F.sum(F.when(F.col("habit") == feature, F.col(column)))

    return (
        value_counts_df.withColumn("familiarity", weighted_log_frequency)
        .groupBy(*group_keys)
        .agg(
            sum_for_feature("uses", BEHAVIOR_FEATURES[0]).alias("request_count"),
            *[
                (
                    sum_for_feature("familiarity", name) / sum_for_feature("uses", name)
                ).alias(name)
                for name in BEHAVIOR_FEATURES
            ],
        )
    )


def _with_surprisal_scores(daily_df: DataFrame) -> DataFrame:
    """Add a surprisal score for each behavior feature and for request volume.

    A feature's score is the negative log-probability of the day's values in excess of the
    identity's average, so a build agent whose IP address changes daily is not flagged for it. The
    score is scaled down on days with few requests, which provide little evidence. The volume score
    is the log ratio of the day's request count to the identity's mean on other days.
    """
    identity_window = Window.partitionBy("object_id")
    day_requests = F.col("request_count")
    other_requests = F.sum("request_count").over(identity_window) - day_requests
    other_days = F.count("*").over(identity_window) - 1
    neg_log_probs = {
        feature: F.log(other_requests + UNSEEN_PSEUDOCOUNT) - F.col(feature)
        for feature in BEHAVIOR_FEATURES
    }
    weight = day_requests / (day_requests + 1)
    excess = {
        feature: weight * (F.col(feature) - F.avg(feature).over(identity_window))
        for feature in BEHAVIOR_FEATURES
    }
    excess["volume"] = F.log(F.try_divide(day_requests * other_days, other_requests))
    surprisals = {
        f"{factor}_surprise": F.round(F.greatest(value, F.lit(0.0)), 6)
        for factor, value in excess.items()
    }
    return daily_df.withColumns(neg_log_probs).withColumns(surprisals)
