"""Joins, deduplication and partitioning helpers that stay parallel under key skew."""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.settings import BROADCAST_ROWS, HOT_KEY_ROWS, TASK_ROWS


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on non-null keys and an optional extra condition; `df` may have hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A plain join does not qualify when
    `lookup_df` was just aggregated by the join keys, or the result is. Null-safe equality is planned
    on expressions derived from the keys, so the join gets its own shuffles and stays splittable.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    non_null_lookup = lookup_df.where(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    return df.join(non_null_lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in `lookup_df`, which may contain duplicate keys."""
    return lookup(df, lookup_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in `lookup_df`."""
    return lookup(df, lookup_df.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row has a matching key in `lookup_df`."""
    flagged_keys = (
        lookup_df.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    )
    return lookup(df, flagged_keys, keys).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row for each key in the given sort order.

    Spark also applies the limit before the shuffle, so each task emits at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming identical duplicates. Faster than `dropDuplicates` on wide rows."""
    return keep_first_per_key(df, keys, keys[0])


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null keys with too many rows for one task (more than `HOT_KEY_ROWS`)."""
    is_hot = F.col("count") > HOT_KEY_ROWS.get(df.sparkSession)
    return df.groupBy(key).count().where(is_hot).agg(F.collect_list(key)).first()[0]


def repartition_by_key(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by `key` into enough partitions for the expected `row_count`.

    AQE sizes partitions by compressed bytes, which is a poor estimate of the memory needed
    for rows that are highly compressible or about to be exploded.
    """
    spark = df.sparkSession
    num_partitions = max(
        ceil(row_count / TASK_ROWS.get(spark)), spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, key)


def apply_colocated(
    df: DataFrame,
    key: str,
    step: Callable[..., DataFrame],
    other_dfs: Sequence[DataFrame] = (),
    row_count: int | None = None,
    hot_step: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Colocate rows by `key`, then apply a `step` that groups by `key` and additional columns.

    Wide rows then reach the shuffle unsorted, and rows with the same string values stay adjacent,
    so they compress well in shuffle and output files. Hot keys skip the repartition and rely on the
    finer-grained shuffle in `step`, or in `hot_step` if provided.

    `other_dfs` are co-partitioned with `df` and passed to the step as additional arguments. An input
    already partitioned by `repartition_by_key` with the same key and `row_count` is not reshuffled.
    """
    tables = [df, *other_dfs]
    keys = reduce(DataFrame.union, [table.select(key) for table in tables])
    rows_per_key = F.col("count")
    hot_key_expr = F.when(rows_per_key > HOT_KEY_ROWS.get(df.sparkSession), F.col(key))
    total_rows, hot_keys = (
        keys.groupBy(key)
        .count()
        .agg(F.sum(rows_per_key), F.collect_list(hot_key_expr))
        .first()
    )
    is_hot = F.coalesce(F.col(key).isin(hot_keys), F.lit(False))
    non_hot_result = step(
        *[
            repartition_by_key(table.where(~is_hot), key, row_count or total_rows or 0)
            for table in tables
        ]
    )
    hot_step = hot_step or step
    return (
        non_hot_result.union(hot_step(*[table.where(is_hot) for table in tables]))
        if hot_keys
        else non_hot_result
    )


def prevent_broadcast(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark's size estimate does not account for the explode."""
    return exploded_df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows; otherwise return it as is."""
    max_rows = BROADCAST_ROWS.get(df.sparkSession)
    is_small = len(df.select(F.lit(0)).take(max_rows + 1)) <= max_rows
    return F.broadcast(df) if is_small else df
