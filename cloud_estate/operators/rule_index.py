"""Join connections to their matching rules, for rule sets of any size.

A small rule set is attached to its subnet as a sorted array and searched within the row. A large
set is indexed first: its rules are bucketed into destination port slices (larger sets get more,
narrower slices), and rules shadowed within a slice are pruned. Each distinct connection key is then
looked up in its slice once, and the result is joined back to all connections with that key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cloud_estate.functions.ports import MAX_PORT
from cloud_estate.operators.keyed import keep_first_per_key, lookup, prevent_broadcast
from cloud_estate.operators.rules import PORT_BOUNDS, SELECTORS, get_valid_intervals
from cloud_estate.settings import RULES_PER_SLICE
from cloud_estate.sources.scratch import materialize

# Represents a null port. Only intervals covering the full port range are extended to include it.
_NULL_PORT_SENTINEL = MAX_PORT + 1

# A slice spans 2 ** slice_bits ports. The minimum width limits replication of wide-range rules.
_PORT_BITS = 16
_MIN_SLICE_BITS = 6

_RULE_SET_KEY = ("rule_set", "direction")
_CONNECTION_KEY = ("dst_at", "protocol", "src_tag", "dst_tag")
_CONDITION_COLUMNS = tuple(f"rule_{name}" for name in (*SELECTORS, *PORT_BOUNDS))


def selects(selector: Column, value: Column) -> Column:
    """Check whether a rule's protocol or prefix matches the value. `*` also matches null."""
    return (selector == "*") | (selector == value)


class RuleIndex:
    """A join index over the rules of all rule sets.

    Connections need the columns added by `with_rules` before they can be matched. Each join adds
    `rule`, a struct of priority, rule_name and access that sorts by precedence.
    """

    def __init__(self, rules: DataFrame):
        large_sets = _large_sets(rules)
        self._large_sets = (
            None if large_sets.isEmpty() else materialize(large_sets, "large-sets")
        )
        self.intervals = get_valid_intervals(
            self._with_slice_bits(
                rules.where("src_prefix IS NOT NULL AND dst_prefix IS NOT NULL")
            )
        )
        extended_bounds = {
            f"{side}_last": _effective_last_port(side) for side in ("src", "dst")
        }
        self._matchable = _build_index_entries(
            self.intervals.withColumns(extended_bounds)
        )

    def with_rules(self, df: DataFrame) -> DataFrame:
        """Add a `rules` array for small rule sets, or `slice_bits` for large ones."""
        entry = F.struct("rule", "direction", *_CONDITION_COLUMNS)
        small_sets = self._matchable.where(~_is_large_rule_set()).groupBy("rule_set")
        rule_arrays = small_sets.agg(F.sort_array(F.collect_list(entry)).alias("rules"))
        return lookup(self._with_slice_bits(df), rule_arrays, ["rule_set"])

    def join_matching(self, connections: DataFrame) -> DataFrame:
        """Left join connections to matching rules, always including the highest-precedence one."""
        output_columns = [*connections.drop("rules", "slice_bits").columns, "rule"]
        probes = connections.withColumns(
            {
                "src_at": _encode_port(F.col("src_port")),
                "dst_at": _encode_port(F.col("dst_port")),
            }
        )
        has_tag_lists = isinstance(connections.schema["src_tag"].dataType, ArrayType)
        matches_tag = _matches_any_value if has_tag_lists else selects

        def matches_key(field: Callable[[str], Column]) -> Column:
            return (
                F.col("dst_at").between(field("rule_dst_first"), field("rule_dst_last"))
                & selects(field("rule_protocol"), F.col("protocol"))
                & matches_tag(field("rule_src_prefix"), F.col("src_tag"))
                & matches_tag(field("rule_dst_prefix"), F.col("dst_tag"))
            )

        def matches(field: Callable[[str], Column]) -> Column:
            in_src_range = F.col("src_at").between(
                field("rule_src_first"), field("rule_src_last")
            )
            return matches_key(field) & in_src_range

        matching_rules = F.filter(
            "rules",
            lambda entry: (entry["direction"] == F.col("direction"))
            & matches(entry.getField),
        )
        array_matches = probes.withColumn("rule", F.get(matching_rules, 0)["rule"])
        if self._large_sets is None:
            return array_matches.select(output_columns)
        rules_by_key = materialize(
            _index_by_connection_key(probes, self._matchable, matches_key(F.col)),
            "rule-index",
        )
        large_set_probes = probes.where(_is_large_rule_set()).withColumn(
            "kind", _connection_key()
        )
        index_matches = lookup(
            large_set_probes,
            rules_by_key,
            [*_RULE_SET_KEY, "kind"],
            where=matches(F.col),
        )
        return (
            array_matches.where(~_is_large_rule_set())
            .select(output_columns)
            .union(index_matches.select(output_columns))
        )

    def join_covering(self) -> DataFrame:
        """Join intervals to rules that fully cover them, including the highest-precedence one."""
        probes = self.intervals
        entries = _build_index_entries(self.intervals)
        join_keys = list(_RULE_SET_KEY)
        if self._large_sets is not None:
            join_keys.append("port_slice")
            probes = probes.withColumn(
                "port_slice", F.coalesce(_port_slice("dst_first"), F.lit(0))
            )
            small_set_entries = entries.where(~_is_large_rule_set()).withColumn(
                "port_slice", F.lit(0)
            )
            large_set_entries = _index_by_slice(entries, reach=F.col("rule_dst_last"))
            entries = prevent_broadcast(
                small_set_entries.unionByName(large_set_entries)
            )
        covers = _matches_all_selectors(*SELECTORS) & F.expr(
            "rule_dst_first <= dst_first AND dst_last <= rule_dst_last"
            " AND rule_src_first <= src_first AND src_last <= rule_src_last"
        )
        joined = lookup(probes, entries.drop("slice_bits"), join_keys, "inner", covers)
        return joined.select(*self.intervals.drop("slice_bits").columns, "rule")

    def _with_slice_bits(self, df: DataFrame) -> DataFrame:
        if self._large_sets is None:
            return df.withColumn("slice_bits", F.lit(None).cast("int"))
        return lookup(df, self._large_sets, ["rule_set"])


def _large_sets(rules: DataFrame) -> DataFrame:
    rules_per_slice = RULES_PER_SLICE.get(rules.sparkSession)
    interval_count = F.sum(F.greatest(F.array_size("dst_port_ranges"), F.lit(1)))
    slice_bits = _PORT_BITS - F.ceil(
        F.log2(F.col("interval_count") / rules_per_slice)
    ).cast("int")
    return (
        rules.groupBy("rule_set")
        .agg(interval_count.alias("interval_count"))
        .where(F.col("interval_count") > rules_per_slice)
        .select(
            "rule_set",
            F.greatest(slice_bits, F.lit(_MIN_SLICE_BITS)).alias("slice_bits"),
        )
    )


def _build_index_entries(intervals: DataFrame) -> DataFrame:
    conditions = [
        f"{name.removeprefix('rule_')} AS {name}" for name in _CONDITION_COLUMNS
    ]
    return intervals.selectExpr(
        *_RULE_SET_KEY,
        "slice_bits",
        *conditions,
        "struct(priority, rule_name, access) AS rule",
    )


def _index_by_slice(entries: DataFrame, reach: Column) -> DataFrame:
    """Explode large-set entries into every port slice they overlap and prune shadowed entries.

    Range starts are clamped to the slice's first port. Among entries that differ only in their last
    destination port, one is kept only if its `reach` exceeds that of every higher-precedence entry.
    """
    slices = F.sequence(_port_slice("rule_dst_first"), _port_slice("rule_dst_last"))
    first_in_slice = F.expr(
        "greatest(rule_dst_first, shiftleft(port_slice, slice_bits))"
    )
    partition_columns = [name for name in _CONDITION_COLUMNS if name != "rule_dst_last"]
    preceding_window = (
        Window.partitionBy("port_slice", *_RULE_SET_KEY, *partition_columns)
        .orderBy("rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        entries.where(_is_large_rule_set())
        .groupBy(*_RULE_SET_KEY, "slice_bits", *_CONDITION_COLUMNS)
        .agg(F.min("rule").alias("rule"))
        .withColumn("port_slice", F.explode(slices))
        .withColumn("rule_dst_first", first_in_slice)
        .withColumn("outdone", reach <= F.max(reach).over(preceding_window))
        .where("outdone IS NOT TRUE")
        .drop("outdone")
    )


def _index_by_connection_key(
    probes: DataFrame, entries: DataFrame, matches_key: Column
) -> DataFrame:
    """Find the highest-precedence rule per connection key and source port range in large sets."""
    connection_keys = (
        probes.where(_is_large_rule_set())
        .withColumn("port_slice", _port_slice("dst_at"))
        .select(*_RULE_SET_KEY, "port_slice", *_CONNECTION_KEY)
        .distinct()
    )
    last_in_slice = F.expr(
        "least(rule_dst_last, shiftleft(port_slice + 1, slice_bits) - 1)"
    )
    slice_index = prevent_broadcast(_index_by_slice(entries, reach=last_in_slice))
    matches = lookup(
        connection_keys,
        slice_index,
        [*_RULE_SET_KEY, "port_slice"],
        "inner",
        matches_key,
    )
    first_matches = keep_first_per_key(
        matches,
        [*_RULE_SET_KEY, *_CONNECTION_KEY, "rule_src_first", "rule_src_last"],
        "rule",
    )
    return first_matches.select(
        *_RULE_SET_KEY, _connection_key().alias("kind"), *_CONDITION_COLUMNS, "rule"
    )


def _connection_key() -> Column:
    return F.struct(*_CONNECTION_KEY)


def _is_large_rule_set() -> Column:
    return F.col("slice_bits").isNotNull()


def _port_slice(port_col: str) -> Column:
    return F.expr(f"shiftright({port_col}, slice_bits)")


def _matches_any_value(selector: Column, values: Column) -> Column:
    return (selector == "*") | F.array_contains(values, selector)


def _matches_all_selectors(protocol_col: str, src_col: str, dst_col: str) -> Column:
    return (
        selects(F.col("rule_protocol"), F.col(protocol_col))
        & selects(F.col("rule_src_prefix"), F.col(src_col))
        & selects(F.col("rule_dst_prefix"), F.col(dst_col))
    )


def _encode_port(port: Column) -> Column:
    return F.when(port.isNull(), _NULL_PORT_SENTINEL).when(
        port.between(0, MAX_PORT), port
    )


def _effective_last_port(side: str) -> Column:
    first = F.col(f"{side}_first")
    last = F.col(f"{side}_last")
    return F.when((first == 0) & (last == MAX_PORT), _NULL_PORT_SENTINEL).otherwise(
        last
    )
