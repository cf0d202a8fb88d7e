from dataclasses import replace

import pytest

from cloud_estate.session import configured
from cloud_estate.sources.store import Store, Table
from tests.support import make_dataframe, collect_sorted_rows

SCHEMA = "key STRING, value INT"
LOG = Table("log", SCHEMA, key=["key"], partition_by=["value"])
STATE = Table("state", SCHEMA, key=["key"], updatable=True)


def test_new_store_is_empty(spark, tmp_path):
    store = Store(spark, tmp_path / "new")
    assert store.position == {}
    assert store.read(STATE).columns == ["key", "value"]
    assert collect_sorted_rows(store.read(STATE)) == []


def test_insert_new_keeps_first_row_per_key_including_null_keys(spark, tmp_path):
    store = Store(spark, tmp_path)
    for rows in ([], [("a", 1), ("a", 1), (None, 1)], [("a", 2), (None, 2), ("b", 2)]):
        with store.commit() as commit:
            commit.insert_new(LOG, make_dataframe(spark, SCHEMA, *rows))
    assert collect_sorted_rows(store.read(LOG)) == [(None, 1), ("a", 1), ("b", 2)]


@pytest.mark.parametrize("max_parts", [2, 32])
def test_merges_apply_in_order_with_or_without_compaction(spark, tmp_path, max_parts):
    store = Store(spark, tmp_path, max_parts)
    expected = {}
    for upserts, deletes in (
        ({"a": 1, "b": 1, None: 1}, ["c"]),
        ({"a": 2, "c": 2}, ["a", "b"]),
        ({None: 3}, ["c"]),
        ({"b": 4}, [None]),
    ):
        with store.commit() as commit:
            deletes_df = make_dataframe(
                spark, "key STRING", *[(key,) for key in deletes]
            )
            written_df = commit.merge(
                STATE, make_dataframe(spark, SCHEMA, *upserts.items()), deletes_df
            )
            assert dict(collect_sorted_rows(written_df)) == upserts
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        stored_rows = collect_sorted_rows(store.read(STATE))
        assert len(stored_rows) == len(expected) and dict(stored_rows) == expected
    parts_read = {file.split("/table=")[0] for file in store.read(STATE).inputFiles()}
    assert len(parts_read) <= max_parts


def test_compaction_limits_parts_read_after_repeated_appends(spark, tmp_path):
    store = Store(spark, tmp_path, max_parts=4)
    rows = [(f"key {i:02}", i % 2) for i in range(20)]
    for row in rows:
        with store.commit() as commit:
            assert collect_sorted_rows(
                commit.append(LOG, make_dataframe(spark, SCHEMA, row))
            ) == [row]
        assert (
            len({file.split("/table=")[0] for file in store.read(LOG).inputFiles()})
            <= 4
        )
    assert collect_sorted_rows(store.read(LOG)) == rows
    assert store.scan(LOG, range(1, 21)).count() <= 3 * len(rows)


def test_key_lookup_pushes_down_cluster_filter(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = replace(STATE, cluster_by=["key"])
    for rows in ([("a", 1), ("b", 1), ("c", 1)], [("a", 2), ("c", 2)]):
        with store.commit() as commit:
            commit.merge(table, make_dataframe(spark, SCHEMA, *rows))
    matched_df = store.read(
        table, like=make_dataframe(spark, "key STRING", ("a",), ("b",), ("z",))
    )
    assert collect_sorted_rows(matched_df) == [("a", 2), ("b", 1)]
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "In(_cluster"
            in matched_df.select("*")._jdf.queryExecution().executedPlan().toString()
        )


def test_failed_commit_is_not_visible_to_readers(
    spark, tmp_path, crash_before_publishing
):
    store = Store(spark, tmp_path)
    with crash_before_publishing(), store.commit() as commit:
        commit.append(LOG, make_dataframe(spark, SCHEMA, ("a", 1)))
        commit.position["offset"] = 1
    assert store.position == {}
    assert collect_sorted_rows(store.read(LOG)) == []


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.position["writer"] = "slow"
        with store.commit() as fast_commit:
            fast_commit.position["writer"] = "fast"
    assert store.position == {"writer": "fast"}
