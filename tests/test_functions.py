import ipaddress
import json
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloud_estate.functions.addresses import format_cidr, parse_address, parse_block
from cloud_estate.functions.documents import (
    flatten_object,
    nesting_depth_bound,
    parse_object,
)
from cloud_estate.functions.maps import map_text
from cloud_estate.functions.ports import parse_port_range
from cloud_estate.functions.text import compile_template, fill_template
from cloud_estate.functions.times import utc_date
from tests.awkward import INVALID_IP_ADDRESSES, INVALID_CIDR_BLOCKS, INVALID_PORT_SPECS
from tests.support import make_dataframe, table

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate(spark, column_fn, values, data_type="STRING"):
    df = make_dataframe(spark, f"value {data_type}", *[(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@few_examples
@given(st.lists(st.tuples(st.ip_addresses(v=4), st.integers(0, 32)), min_size=20))
def test_cidr_parsing_and_formatting_match_standard_library(spark, pairs):
    cidrs = [f"{address}/{prefix_length}" for address, prefix_length in pairs]
    blocks = [ipaddress.ip_network(text, strict=False) for text in cidrs]
    assert evaluate(spark, parse_block, cidrs) == [
        (block.prefixlen, int(block[0]), int(block[-1])) for block in blocks
    ]
    formatted = evaluate(spark, lambda text: format_cidr(parse_block(text)), cidrs)
    assert formatted == [str(block) for block in blocks]


def test_malformed_values_parse_to_null(spark):
    for parse, invalid_values in (
        (parse_address, INVALID_IP_ADDRESSES),
        (parse_block, INVALID_CIDR_BLOCKS),
        (parse_port_range, INVALID_PORT_SPECS),
    ):
        assert set(evaluate(spark, parse, [*invalid_values, None])) == {None}


def test_parses_port_ranges(spark):
    parsed = evaluate(spark, parse_port_range, ["*", " 80 ", "00022", "1-65535"])
    assert parsed == [(0, 65535), (80, 80), (22, 22), (1, 65535)]


def test_map_text_sorts_by_key_and_not_by_entry_text(spark):
    maps = [{"a-b": "1", "a": "2", "gone": None, "B": ""}, {}, None]
    assert evaluate(spark, map_text, maps, "MAP<STRING, STRING>") == [
        "B=;a=2;a-b=1",
        "",
        "",
    ]


def test_template_values_are_substituted_literally(spark):
    deployments = table(
        spark, "deployments", {"project_abbr": "{e}{_", "environment": "l}"}
    )
    rendered = fill_template(compile_template(F.lit("{p}|{{e}|{_|{x}|{t}")))
    assert deployments.select(rendered).first()[0] == "{e}{_|{l}|{_|{x}|"


def test_utc_date_floors_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    dates = evaluate(spark, utc_date, timestamps, "TIMESTAMP")
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    # These inputs are intentionally invalid.
    invalid = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{},0]",
        "{'a': 1}",
        '{"a": 01}',
        "[{}]",
        '"{}"',
        "",
    ]
    invalid += [
        '{"a": tru}',
        '{"b": {"c": NaN}}',
        '{"x": [1,]}',
        '{"x": "\\q"}',
        '""',
        "null",
        "1",
    ]
    valid = [" {}\n", '{"a": [1], "b": 2, "x": {"y": null}}', '{"a": "1", "a": "2"}']

    def is_parsed(text):
        return parse_object(text, "a STRING, b VARIANT").isNotNull()

    assert evaluate(spark, is_parsed, valid) == [True] * len(valid)
    assert evaluate(spark, is_parsed, [*invalid, None]) == [False] * (len(invalid) + 1)


def flattened(text):
    return flatten_object(F.parse_json(text), nesting_depth_bound(text))


def flatten_scalars(value, path=()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from flatten_scalars(child, (*path, key))
    elif isinstance(value, str | int):
        yield ".".join(path), value if isinstance(value, str) else json.dumps(value)


member_names = st.text("ab{é", min_size=1, max_size=3)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**30), 10**30) | st.text(),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(member_names, children),
    max_leaves=8,
)


@few_examples
@given(
    st.lists(
        st.dictionaries(member_names, json_values, max_size=3), min_size=5, max_size=10
    )
)
def test_flatten_object_matches_recursive_reference(spark, documents):
    json_strings = [json.dumps(document) for document in documents]
    assert evaluate(spark, flattened, json_strings) == [
        dict(flatten_scalars(document)) for document in documents
    ]


def test_large_integers_keep_full_precision(spark):
    def parse_and_flatten(text):
        parsed = parse_object(text, "v VARIANT")
        return F.when(
            parsed.isNotNull(), flatten_object(parsed["v"], nesting_depth_bound(text))
        )

    large_int = 10**39 + 7
    members = {
        "a": large_int,
        "b": f'\\":{large_int}',
        "c": {"d": -(7**2000), "e": 10**38 - 1},
        "f": 10**38,
    }
    malformed = [f'{{"v": {{{large_int}: 1}}}}', f'{{"v": {{"a": 0{large_int}}}}}']
    json_strings = [
        json.dumps({"v": members}),
        f'{{"v": {{"a": {large_int}.5}}}}',
        *malformed,
    ]
    assert evaluate(spark, parse_and_flatten, json_strings) == [
        dict(flatten_scalars(members)),
        {"a": "1.0E39"},
        None,
        None,
    ]


def test_flatten_object_handles_deep_nesting_and_duplicate_paths(spark):
    nested_result, duplicate_result = evaluate(
        spark,
        flattened,
        ['{"k":' * 60 + "true" + "}" * 60, '{"a": {"b": 1}, "a.b": 2}'],
    )
    assert nested_result == {".".join("k" * 60): "true"}
    assert list(duplicate_result) == ["a.b"]
