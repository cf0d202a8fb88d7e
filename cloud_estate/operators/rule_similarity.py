"""Find a near-duplicate for each rule set without an all-pairs comparison.

Sets are compared by the Jaccard similarity of their distinct rule contents. Every reported match
(`partner`) is verified against the actual rules.

Most sets are small and drawn from a few common rules, so blocking on a shared rule would pair
nearly everything. Instead, the subsets (`core`) left by dropping a few rules from each small set
are enumerated. Near-duplicates always share such a subset, and each subset needs only one
representative. This finds all matches among small sets, and exact duplicates of any size.

Larger sets are joined on signatures that combine several rules: a MinHash band plus one of the
set's rarest rules (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Band length grows with
the number of sets, and fewer than one in 200 near-duplicate pairs has no band in common.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.operators.keyed import keep_first_per_key, lookup, prevent_broadcast
from cloud_estate.operators.rules import RULE_CONTENT_COLUMNS, get_valid_intervals
from cloud_estate.operators.timeline import Timeline
from cloud_estate.sources.scratch import materialize

# Near-duplicates differ in at most one in five rules of their union: Jaccard similarity >= 0.8.
RULES_PER_DIFFERENCE = 5

_MAX_DROPPED_RULES = 3
_MAX_ENUMERATED_SET_SIZE = RULES_PER_DIFFERENCE * (_MAX_DROPPED_RULES + 1) - 1
_MIN_LARGE_SET_PARTNER_SIZE = _MAX_ENUMERATED_SET_SIZE - _MAX_DROPPED_RULES
_MIN_BAND_LENGTH = 7
_FALSE_NEGATIVE_RATE = 0.002


def find_similar_rule_sets(rules: DataFrame) -> DataFrame:
    """Return one near-duplicate per rule set that has any, with their exact Jaccard similarity."""
    content = F.to_json(
        F.array(*[F.col(name).cast("string") for name in RULE_CONTENT_COLUMNS])
    )
    distinct_rules = (
        get_valid_intervals(rules)
        .select("rule_set", content.alias("content"))
        .distinct()
    )
    set_sizes = distinct_rules.groupBy("rule_set").agg(
        F.count("*").alias("tuple_count")
    )
    members = materialize(
        lookup(distinct_rules, set_sizes, ["rule_set"]), "rule-contents"
    )

    matches = materialize(
        _confirmed(_find_candidates_by_subset(members), members), "partners"
    )
    large_set_members = members.where(
        F.col("tuple_count") >= _MIN_LARGE_SET_PARTNER_SIZE
    )
    signatures = materialize(_build_signatures(large_set_members), "signatures")
    # Compare against one representative per signature first, which resolves large near-duplicate
    # clusters in linear time. Only unmatched sets are then compared with all sets sharing a signature.
    representatives = keep_first_per_key(
        signatures, ["signature"], F.xxhash64("rule_set"), "rule_set"
    )
    for targets in (representatives, signatures):
        unmatched = lookup(
            signatures, matches.select("rule_set"), ["rule_set"], "left_anti"
        )
        new_matches = _confirmed(
            _find_candidates_by_signature(unmatched, targets), large_set_members
        )
        matches = materialize(matches.unionByName(new_matches), "partners")
    return matches


def _find_candidates_by_subset(members: DataFrame) -> DataFrame:
    """Return at most one candidate per rule set by joining on subset hashes.

    The full set always counts as a subset, so exact duplicates of any size are found.
    """
    token = F.xxhash64("content")
    small_set_token = F.when(F.col("tuple_count") <= _MAX_ENUMERATED_SET_SIZE, token)
    subsets = (
        members.groupBy("rule_set", "tuple_count")
        .agg(
            F.bit_xor(token).alias("core"),
            F.collect_list(small_set_token).alias("tokens"),
        )
        .withColumns({"core_size": F.col("tuple_count"), "pick": F.size("tokens") + 1})
    )
    # Each pass drops a token at a lower index than the previous pass did, or none if `pick` is 0.
    for num_dropped in range(1, _MAX_DROPPED_RULES + 1):
        can_drop = F.col("tuple_count") >= num_dropped * RULES_PER_DIFFERENCE
        max_index = F.when(can_drop, F.greatest(F.col("pick") - 1, F.lit(0))).otherwise(
            0
        )
        subsets = subsets.withColumn(
            "pick", F.explode(F.sequence(F.lit(0), max_index))
        ).withColumns(
            {
                "core": F.expr("core ^ coalesce(get(tokens, pick - 1), 0)"),
                "core_size": F.expr("core_size - least(pick, 1)"),
            }
        )
    candidate = F.struct(
        F.col("tuple_count").alias("partner_count"), F.col("rule_set").alias("partner")
    )
    representatives = (
        subsets.groupBy("core")
        .agg(F.min(candidate).alias("holder"), F.count("*").alias("holders"))
        .where("holders > 1")
        .select("core", "holder.*")
    )
    is_similar = F.expr("rule_set != partner") & _meets_similarity_threshold(
        "core_size"
    )
    return (
        lookup(
            prevent_broadcast(subsets), representatives, ["core"], "inner", is_similar
        )
        .selectExpr(
            "stack(2, rule_set, partner, partner, rule_set) AS (rule_set, partner)"
        )
        .groupBy("rule_set")
        .agg(F.min("partner").alias("partner"))
    )


def _build_signatures(members: DataFrame) -> DataFrame:
    """Build a signature for every combination of a set's rarest rules and its MinHash bands."""
    num_sets = members.select("rule_set").distinct().count()
    band_length = max(_MIN_BAND_LENGTH, ceil(log(max(num_sets, 1), 4)))
    num_bands = ceil(
        log(_FALSE_NEGATIVE_RATE)
        / log(1 - (1 - 1 / RULES_PER_DIFFERENCE) ** band_length)
    )
    min_hashes = [
        F.min(F.xxhash64("token", "band", F.lit(seed))) for seed in range(band_length)
    ]
    bands = (
        members.select("rule_set", F.xxhash64("content").alias("token"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("rule_set", "band")
        .agg(F.xxhash64(*min_hashes).alias("minima"))
    )
    combined = lookup(
        _select_rarest_rules(members), prevent_broadcast(bands), ["rule_set"]
    )
    signature = F.xxhash64("content", "minima").alias("signature")
    return combined.select("rule_set", "tuple_count", signature, "rarer")


def _select_rarest_rules(members: DataFrame) -> DataFrame:
    """Select each set's rarest rules for prefix filtering.

    The prefix has one more rule than a near-duplicate may lack, so their prefixes must overlap.
    """
    frequencies = members.groupBy("content").agg(F.count("*").alias("frequency"))
    with_frequency = lookup(members, frequencies, ["content"])
    by_rarity = Timeline.fitted_to(
        with_frequency, ["rule_set"], ["frequency", "content"]
    )
    return (
        by_rarity.with_total_before(with_frequency, rarer=F.lit(1))
        .where(F.col("rarer") * RULES_PER_DIFFERENCE <= F.col("tuple_count"))
        .select("rule_set", "tuple_count", "content", "rarer")
    )


def _find_candidates_by_signature(probes: DataFrame, targets: DataFrame) -> DataFrame:
    candidates = targets.toDF("partner", "partner_count", "signature", "partner_rarer")
    # No shared rule sorts before the rarest shared one, so the rules remaining in each set from
    # that position give an upper bound on the intersection size.
    could_match = F.expr("rule_set != partner") & _meets_similarity_threshold(
        "least(tuple_count - rarer, partner_count - partner_rarer)"
    )
    pairs = lookup(probes, candidates, ["signature"], "inner", could_match)
    return pairs.select("rule_set", "partner").distinct()


def _confirmed(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and keep the best match per rule set."""
    partner_rules = members.selectExpr(
        "rule_set AS partner", "content", "tuple_count AS partner_count"
    )
    source_rules = lookup(members, pairs, ["rule_set"], "inner")
    matches = (
        lookup(source_rules, partner_rules, ["partner", "content"], "inner")
        .groupBy("rule_set", "tuple_count", "partner", "partner_count")
        .agg(F.count("*").alias("shared"))
        .where(_meets_similarity_threshold("shared"))
        .withColumn(
            "similarity", F.expr("shared / (tuple_count + partner_count - shared)")
        )
        .select("rule_set", "tuple_count", "partner", "similarity")
    )
    return keep_first_per_key(matches, ["rule_set"], F.desc("similarity"), "partner")


def _meets_similarity_threshold(intersection_expr: str) -> Column:
    intersection_size = F.expr(intersection_expr)
    union_size = F.col("tuple_count") + F.col("partner_count") - intersection_size
    return (union_size - intersection_size) * RULES_PER_DIFFERENCE <= union_size
