"""Helpers for tag and property maps. Null values, missing keys and null maps are equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def drop_null_values(mapping: Column) -> Column:
    """Drop entries with null values. A null map becomes an empty map."""
    return F.map_filter(
        F.coalesce(mapping, empty_map()), lambda _, value: value.isNotNull()
    )


def sorted_entries(mapping: Column) -> Column:
    """Return the non-null entries sorted by key, so that maps can be compared."""
    return F.sort_array(F.map_entries(drop_null_values(mapping)))


def map_text(mapping: Column) -> Column:
    """Serialize the map as `key=value;key=value`, sorted by key."""
    pairs = F.transform(
        sorted_entries(mapping),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return F.when(F.size(mapping) > 0, F.array_join(pairs, ";")).otherwise("")


def maps_to_strings(*column_names: str) -> list[Column]:
    """Serialize each map column to a string column aliased as `<name>_text`."""
    return [map_text(F.col(name)).alias(f"{name}_text") for name in column_names]


def merge_maps(base: Column, updates: Column) -> Column:
    """Merge two maps. `updates` takes precedence, so its nulls clear existing values."""
    updates = F.coalesce(updates, empty_map())
    unchanged = F.map_filter(
        F.coalesce(base, empty_map()),
        lambda key, _: ~F.array_contains(F.map_keys(updates), key),
    )
    return F.map_concat(unchanged, updates)


def all_keys(*mappings: Column) -> Column:
    """Return the distinct keys across the given maps."""
    keys = [F.map_keys(F.coalesce(mapping, empty_map())) for mapping in mappings]
    return F.array_distinct(F.concat(*keys))


def differing_keys(
    keys: Column, left: Column, right: Column, prefix: str = ""
) -> Column:
    """Return the `keys` whose values differ between the two maps, with `prefix` prepended."""
    changed_keys = F.filter(
        keys,
        lambda key: ~F.try_element_at(left, key).eqNullSafe(
            F.try_element_at(right, key)
        ),
    )
    return F.transform(changed_keys, lambda key: F.concat(F.lit(prefix), key))
