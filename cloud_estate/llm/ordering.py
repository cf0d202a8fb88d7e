"""Global prefix sums and deterministic sampling without a single-partition bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.sources.scratch import materialize


def with_total_before(
    df: DataFrame, order_cols: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `weight`. A weight of 1 gives a zero-based row number.

    Rows are range-partitioned by `order_cols`, and only the partition totals go to a single task.
    The sort key should have few ties, since tied rows share a partition. The input is evaluated
    twice.
    """
    partitioned_df = df.withColumn("_weight", weight.cast("long")).repartitionByRange(
        *order_cols
    )
    materialized_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )

    def sum_preceding(window):
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_weight").over(preceding_rows), F.lit(0))

    # One row per shuffle partition, regardless of input size.
    totals_df = materialized_df.groupBy("_range").agg(F.sum("_weight").alias("_weight"))
    offsets_df = totals_df.select(
        "_range", sum_preceding(Window.orderBy("_range")).alias("_base")
    )
    local_sums_df = materialized_df.withColumn(
        output_col, sum_preceding(Window.partitionBy("_range").orderBy(*order_cols))
    )
    joined_df = local_sums_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_base")).drop(
        "_range", "_weight", "_base"
    )


def is_sampled(key_col: str, fraction: Column | float) -> Column:
    """Return a predicate that samples `fraction` of keys, stable across runs and partitionings."""
    return F.pmod(F.xxhash64(key_col), F.lit(1 << 53)) / (1 << 53) < fraction
