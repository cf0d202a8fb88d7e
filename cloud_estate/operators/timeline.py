"""Skew-aware window operations that avoid processing a hot key in a single task.

A non-skewed key uses one window partition. A hot key is range-partitioned at sampled boundaries
into slices that run in parallel, even if its rows are clustered in time. Each slice is first
aggregated to one summary row. A window over the summaries computes the value carried over from
preceding slices, which is prepended to each slice as a seed row. Results do not depend on which
keys are treated as hot or where the boundaries fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cloud_estate.functions.evaluation import optimization_barrier
from cloud_estate.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from cloud_estate.settings import HOT_KEY_ROWS

_SAMPLED_ROWS_PER_HOT_KEY = 200
_MAX_LISTED_HOT_KEYS = 1000

# Target slice count for a key at the hot-key threshold, and the cap on slices across all keys.
_SLICES_PER_HOT_KEY = 10
_MAX_SLICES = 2**14


@dataclass(frozen=True, eq=False)
class Timeline:
    """A skew-aware window partitioned by `keys` and sorted by `order`.

    `slice_number` is non-decreasing within each key. It is None when there are no hot keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    slice_number: Column | None = None

    @classmethod
    def fitted_to(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Detect hot keys in `df` and choose slice boundaries, using samples of bounded size."""
        hot_threshold = HOT_KEY_ROWS.get(df.sparkSession)
        key_hash = F.xxhash64(*keys).alias("key_hash")
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
        counts = (
            df.select(key_hash).sample(fraction, seed=0).groupBy("key_hash").count()
        )
        hot_keys = counts.where(F.col("count") >= hot_threshold * fraction).take(
            _MAX_LISTED_HOT_KEYS + 1
        )
        if not hot_keys:
            return cls(keys, order)
        is_hot = key_hash.isin([row["key_hash"] for row in hot_keys]) | (
            len(hot_keys) > _MAX_LISTED_HOT_KEYS
        )
        sort_key = F.struct(key_hash, *order)
        sort_keys = df.where(is_hot).select(sort_key.alias("place"))
        boundaries = sort_keys.sample(
            min(1.0, _SLICES_PER_HOT_KEY / hot_threshold), seed=0
        )
        return cls(keys, order, is_hot, _slice_number(sort_key, boundaries))

    def subdivided(self, *keys: str) -> "Timeline":
        """Return a timeline with extra partition keys, reusing this one's hot keys and slices."""
        return replace(self, keys=(*self.keys, *keys))

    def with_previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with the nearest preceding non-null value for the same key."""
        return self._scan(df, values, self._edge_value(F.max_by), _last_value, F.asc)

    def with_next(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with the nearest following non-null value for the same key."""
        return self._scan(df, values, self._edge_value(F.min_by), _last_value, F.desc)

    def with_total_before(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add a column per keyword with the running total of the key's preceding rows, or 0."""
        return self._scan(df, amounts, F.sum, F.sum, F.asc).fillna(0, list(amounts))

    def _edge_value(
        self, agg_func: Callable[[str, Column], Column]
    ) -> Callable[[str], Column]:
        return lambda name: agg_func(
            name, F.when(F.col(name).isNotNull(), F.struct(*self.order))
        )

    def _scan(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        slice_agg: Callable[[str], Column],
        window_agg: Callable[[str], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def aggregate_preceding(input_df: DataFrame, window: WindowSpec) -> DataFrame:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return input_df.withColumns(
                {name: window_agg(name).over(preceding_window) for name in values}
            )

        order = [direction(name) for name in self.order]
        df = df.withColumns(dict(values))
        if self.slice_number is None:
            return aggregate_preceding(
                df, Window.partitionBy(*self.keys).orderBy(*order)
            )

        df = df.withColumn(
            "_slice", optimization_barrier(F.when(self.is_hot, self.slice_number))
        )
        summaries = (
            df.where(self.is_hot)
            .groupBy(*self.keys, "_slice")
            .agg(*[slice_agg(name).alias(name) for name in values])
        )
        seed_rows = aggregate_preceding(
            summaries, Window.partitionBy(*self.keys).orderBy(direction("_slice"))
        )
        seeded = df.withColumn("_real", F.lit(True)).unionByName(
            seed_rows.withColumn("_real", F.lit(False)), allowMissingColumns=True
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy("_real", *order)
        return (
            aggregate_preceding(seeded, slice_window)
            .where("_real")
            .drop("_real", "_slice")
        )


def filter_as_of(df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return rows with ts at or before `as_of`, or all rows if `as_of` is None."""
    return df if as_of is None else df.where(F.col("ts") <= F.lit(as_of))


def join_state_as_of(
    probes: DataFrame, changes: DataFrame, keys: Sequence[str], probe_id_col: str
) -> DataFrame:
    """As-of join each distinct probe to the latest `state` for its key at or before its ts.

    `changes` has the keys, ts, seq and a non-null state. A change at exactly the probe's ts applies.
    The inputs are unioned into one event log, so the cost is a sort instead of a per-key cross join.
    """
    events = changes.withColumn("_is_probe", F.lit(False)).unionByName(
        probes.withColumnRenamed(probe_id_col, "seq").withColumn(
            "_is_probe", F.lit(True)
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.fitted_to(events, keys, ["ts", "_is_probe", "seq"])
    return (
        timeline.with_previous(events.distinct(), state=F.col("state"))
        .where("_is_probe")
        .withColumnRenamed("seq", probe_id_col)
        .select(*probes.columns, "state")
    )


def _slice_number(sort_key: Column, boundaries: DataFrame) -> Column:
    """Count the boundaries at or before `sort_key`, using binary search over an array literal."""
    sampled = boundaries.distinct().orderBy(F.xxhash64("place")).limit(_MAX_SLICES - 1)
    collected = sampled.agg(F.sort_array(F.collect_list("place")).alias("cuts"))
    boundaries_json, num_boundaries = collected.select(
        F.to_json("cuts", MICROSECOND_TIMESTAMP_OPTIONS), F.size("cuts")
    ).first()
    sorted_boundaries = F.from_json(
        F.lit(boundaries_json),
        collected.schema["cuts"].dataType,
        MICROSECOND_TIMESTAMP_OPTIONS,
    )

    def advance(offset: Column, stride: Column) -> Column:
        return offset + F.when(
            F.get(sorted_boundaries, offset + stride - 1) <= sort_key, stride
        ).otherwise(0)

    strides = [2**power for power in range(num_boundaries.bit_length(), -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _last_value(name: str) -> Column:
    return F.last(name, ignorenulls=True)
