"""Compare two DataFrames by key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.functions.text import concat_sorted
from cloud_estate.operators.keyed import deduplicate, apply_colocated


def pair_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    partition_key: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per key in either input, with non-key columns in `left` and `right` structs.

    A side is null if its input lacks the key. Unlike a full outer join, this needs a single shuffle
    even with duplicate rows. For wide rows, set `partition_key` to colocate them by that key. An
    input already partitioned by `repartition_by_key` with the same key and `row_count` is not
    shuffled again.
    """

    def pair(left: DataFrame, right: DataFrame, is_gathered: bool = False) -> DataFrame:
        left_rows = left.select(*keys, _non_key_struct(left, keys).alias("left"))
        right_rows = right.select(*keys, _non_key_struct(right, keys).alias("right"))
        sides = left_rows.unionByName(right_rows, allowMissingColumns=True)
        return _merge_sides_by_key(sides, keys, is_gathered)

    if partition_key is None:
        return pair(left, right)
    pair_colocated = partial(pair, is_gathered=True)
    return apply_colocated(
        left, partition_key, pair_colocated, [right], row_count, hot_step=pair
    )


def split_and_pair_by_key(
    df: DataFrame, keys: Sequence[str], is_left: Column
) -> DataFrame:
    """Split `df` on `is_left` and pair the two sides like `pair_by_key`, in a single scan."""
    values = _non_key_struct(df, keys)
    sides = F.when(is_left, values).alias("left"), F.when(~is_left, values).alias(
        "right"
    )
    return _merge_sides_by_key(df.select(*keys, *sides), keys)


def with_outcome(
    paired: DataFrame,
    differences: Column,
    *,
    only_left: str,
    only_right: str,
    differs: str,
    same: str,
) -> DataFrame:
    """Add an `outcome` label and a `differences` string, which is empty unless both sides exist."""
    in_both = F.expr("left IS NOT NULL AND right IS NOT NULL")
    outcome = (
        F.when(F.col("right").isNull(), only_left)
        .when(F.col("left").isNull(), only_right)
        .when(F.size("differences") > 0, differs)
        .otherwise(same)
    )
    differences_text = F.coalesce(concat_sorted(F.col("differences")), F.lit(""))
    return paired.withColumn("differences", F.when(in_both, differences)).withColumns(
        {"outcome": outcome, "differences": differences_text}
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[column for column in df.columns if column not in keys])


def _merge_sides_by_key(
    sides: DataFrame, keys: Sequence[str], is_gathered: bool = False
) -> DataFrame:
    agg_exprs = {side: F.first(side, ignorenulls=True) for side in ("left", "right")}
    if not is_gathered:
        return sides.groupBy(*keys).agg(
            *[expr.alias(side) for side, expr in agg_exprs.items()]
        )
    # Colocated rows need no shuffle, so partial aggregation saves nothing and a window is cheaper.
    # The window shares its sort with `deduplicate`.
    key_window = (
        Window.partitionBy(*keys)
        .orderBy(keys[0])
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    filled = sides.withColumns(
        {side: expr.over(key_window) for side, expr in agg_exprs.items()}
    )
    return deduplicate(filled, keys)
