"""Parse and flatten semi-structured JSON using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloud_estate.functions.evaluation import let
from cloud_estate.functions.maps import empty_map

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_OBJECT_TYPE = "map<string,variant>"
_ARRAY_TYPE = "array<variant>"
_LEVELS_TYPE = "array<array<struct<key:string,value:variant>>>"

# The variant type converts integers with more than 38 digits to doubles.
_LONG_NUMBER = r"-?[1-9][0-9]{38,}+(?![.eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BEFORE_LONG_NUMBER = rf'\G(?:{_STRING}|[^":]++|:(?!\s*+{_LONG_NUMBER}))*+:\s*+'


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse JSON into a struct of the given fields, or null unless it is exactly one object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with a checksum sentinel, which must parse as the second element.
    """
    checksum = F.xxhash64(text).cast("string")
    quoted = _quote_long_numbers(text)
    wrapped = F.concat(
        F.lit('{"items":['), quoted, F.lit(',{"_end":"'), checksum, F.lit('"}]}')
    )
    schema = f"items ARRAY<STRUCT<{fields_ddl}, _end STRING>>, unreadable STRING"

    def unwrap_object(envelope: Column) -> Column:
        items = envelope["items"]
        is_valid = envelope["unreadable"].isNull() & (
            F.get(items, 1)["_end"] == checksum
        )
        return F.when(is_valid, F.get(items, 0).dropFields("_end"))

    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_object)


def nesting_depth_bound(text: Column) -> Column:
    """Return an upper bound on the object nesting depth of a JSON string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("{")))


def flatten_object(value: Column, max_depth: Column) -> Column:
    """Flatten a variant object into a map from dotted paths to stringified scalar values.

    Nulls and arrays are dropped. For duplicate paths, the first value is kept.
    Non-object input returns an empty map.
    """
    top_level = F.map_entries(value.try_cast(_OBJECT_TYPE))

    def append_next_level(acc: Column, _: Column) -> Column:
        parents = F.element_at(acc, -1)
        children = F.flatten(F.transform(parents, _get_child_entries))
        return F.when(F.size(parents) > 0, F.array_append(acc, children)).otherwise(acc)

    levels = F.aggregate(
        F.array_repeat(F.lit(0), max_depth - 1),
        F.array(top_level).cast(_LEVELS_TYPE),
        append_next_level,
    )
    string_entries = F.transform(F.flatten(levels), _stringify_value)
    scalars = F.filter(string_entries, lambda entry: entry["value"].isNotNull())
    return F.coalesce(
        F.map_from_entries(let(scalars, _deduplicate_by_key)), empty_map()
    )


def _quote_long_numbers(text: Column) -> Column:
    """Quote integer field values that would lose precision when parsed as a variant."""
    quoted = F.regexp_replace(
        text, f"({_BEFORE_LONG_NUMBER})({_LONG_NUMBER})", '$1"$2"'
    )
    return F.when(text.rlike(rf":\s*+{_LONG_NUMBER}"), quoted).otherwise(text)


def _get_child_entries(entry: Column) -> Column:
    children = F.transform(
        F.map_entries(entry["value"].try_cast(_OBJECT_TYPE)),
        lambda child: child.withField(
            "key", F.concat_ws(".", entry["key"], child["key"])
        ),
    )
    return F.coalesce(children, F.array())


def _stringify_value(entry: Column) -> Column:
    value = entry["value"]
    is_scalar = (
        value.try_cast(_OBJECT_TYPE).isNull() & value.try_cast(_ARRAY_TYPE).isNull()
    )
    return entry.withField("value", F.when(is_scalar, value.try_cast("string")))


def _deduplicate_by_key(entries: Column) -> Column:
    keys = entries["key"]
    deduped = F.filter(
        entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
    )
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), deduped).otherwise(
        entries
    )
