"""Operator scalability tests: data skew, partitioning, shuffles, joins and scratch storage."""

import re
from itertools import groupby
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cloud_estate.operators.deployments import (
    expand_resources,
    filter_valid_deployments,
)
from cloud_estate.operators.keyed import (
    broadcast_if_small,
    deduplicate,
    apply_colocated,
    lookup,
)
from cloud_estate.operators.timeline import Timeline
from cloud_estate.plans.registry import discover_queries
from cloud_estate.session import configured
from cloud_estate.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from cloud_estate.sources import scratch
from cloud_estate.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from cloud_estate.sources.tables import write_table
from tests.support import (
    at,
    make_dataframe,
    recorded_writes,
    collect_sorted_rows,
    get_shuffle_columns,
    table,
)
from tests.test_boundaries import DEPLOYMENT

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skew_join_settings = NO_BROADCASTS | {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    key_counts = skewed_df.groupBy("key").count()
    with configured(spark, skew_join_settings):
        result = (
            lookup(skewed_df, key_counts, ["key"])
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        result.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result)


def test_deduplicate_drops_duplicates_before_shuffle(spark):
    duplicates_df = spark.range(1000, numPartitions=4).selectExpr(
        "id % 2 AS key", "map(1, 2) AS tags"
    )
    deduplicated_df = deduplicate(duplicates_df, ["key"])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "key") == [(0,), (1,)]


def test_expand_resources_sizes_partitions_by_output_row_count(spark):
    deployments = table(
        spark, "deployments", *[DEPLOYMENT | {"deployment_id": i} for i in range(2000)]
    )
    catalog_entries = [
        {"resource_key": f"vm{i}", "stage": "platform"} for i in range(20)
    ]
    with configured(spark, {"spark.cloud_estate.taskRows": "1000"}):
        catalog = table(spark, "resource_catalog", *catalog_entries)
        desired_resources = expand_resources(
            filter_valid_deployments(deployments), catalog
        )
        partition_counts = desired_resources.groupBy(F.spark_partition_id()).count()
        sizes = [size for (size,) in collect_sorted_rows(partition_counts, "count")]
    assert sum(sizes) == 40_000 and max(sizes) < 2000


def test_partitioned_write_does_not_buffer_all_rows(spark, tmp_path):
    def flag_write_started(batches):
        for batch in batches:
            write_started = any(tmp_path.rglob("folder=*"))
            yield batch.append_column("begun", pa.repeat(write_started, len(batch)))

    df = spark.range(2_000_000, numPartitions=1).selectExpr("id", "id % 5 AS folder")
    flagged_df = df.mapInArrow(
        flag_write_started, "id BIGINT, folder BIGINT, begun BOOLEAN"
    )
    written_df = write_table(flagged_df, f"{tmp_path}/rows", partition_by=["folder"])
    assert collect_sorted_rows(written_df.groupBy("folder").count()) == [
        (i, 400_000) for i in range(5)
    ]
    assert collect_sorted_rows(written_df.where("id = 1999999"), "begun") == [(True,)]


def test_apply_colocated_splits_only_hot_keys_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr(
        "if(id < 2000, -1, nullif(id % 50, 0)) AS owner", "id % 1000 AS item"
    )
    settings = {
        HOT_KEY_ROWS.key: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        deduplicated_df = apply_colocated(
            skewed_df, "owner", lambda df: deduplicate(df, ["owner", "item"])
        )
        rows_with_partition_id = collect_sorted_rows(
            deduplicated_df.withColumn("task", F.spark_partition_id())
        )
    assert [row[:2] for row in rows_with_partition_id] == collect_sorted_rows(
        skewed_df.distinct()
    )
    for owner, group in groupby(rows_with_partition_id, key=lambda row: row[0]):
        assert (len({row[2] for row in group}) > 1) == (owner == -1)


def test_lookup_does_not_match_null_join_keys(spark):
    df = make_dataframe(spark, "key STRING", (None,), ("",))
    lookup_df = make_dataframe(
        spark, "key STRING, name STRING", (None, "null"), ("", "empty")
    )
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("", "empty"),
    ]


@pytest.mark.parametrize("size, is_broadcast", [(10, True), (11, False)])
def test_table_is_broadcast_only_within_row_threshold(spark, size, is_broadcast):
    with configured(spark, NO_BROADCASTS | {BROADCAST_ROWS.key: "10"}):
        joined_df = lookup(
            spark.range(100), broadcast_if_small(spark.range(size)), ["id"], "inner"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == size


@pytest.mark.parametrize(
    "hot_rows, is_sliced", [(1, True), (100, True), (100_000, False)]
)
def test_timeline_matches_reference_implementation(spark, hot_rows, is_sliced):
    rng = Random(3)
    rows = [
        (
            rng.choice([0, seq, seq // 2]),
            at(seconds=20 * rng.randrange(60)),
            seq,
            rng.choice([None] * 20 + [seq]),
        )
        for seq in range(2400)
    ]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        history = list(group)
        for i, row in enumerate(history):
            preceding = [other[3] for other in history[:i] if other[3] is not None]
            following = [other[3] for other in history[i + 1 :] if other[3] is not None]
            expected.append(
                (
                    row[2],
                    (preceding or [None])[-1],
                    (following or [None])[0],
                    sum(preceding),
                )
            )

    events = make_dataframe(spark, "key INT, ts TIMESTAMP, seq INT, value INT", *rows)
    with configured(spark, {HOT_KEY_ROWS.key: str(hot_rows)}):
        timeline = Timeline.fitted_to(events, ["key"], ["ts", "seq"])
    result = timeline.with_previous(events, earlier=F.col("value"))
    result = timeline.with_next(result, later=F.col("value"))
    result = timeline.with_total_before(result, total=F.col("value"))
    assert (timeline.slice_number is not None) == is_sliced
    assert collect_sorted_rows(result, "seq", "earlier", "later", "total") == sorted(
        expected
    )


def test_timeline_splits_hot_key_with_identical_timestamps(spark):
    events = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "timestamp_micros(1234567) AS ts", "id AS seq"
    )
    timeline = Timeline.fitted_to(events, ["key"], ["ts", "seq"])
    slice_counts = (
        events.where(timeline.is_hot)
        .groupBy(timeline.slice_number.alias("slice"))
        .count()
    )
    assert "from_json" not in get_physical_plan(
        slice_counts
    ), "the cuts must be parsed once, not per row"
    sizes = [size for (size,) in collect_sorted_rows(slice_counts, "count")]
    assert sum(sizes) == 300_000 and max(sizes) < HOT_KEY_ROWS.default


@pytest.mark.parametrize(
    "name",
    [
        "check_access",
        "classify_flows",
        "effective_access",
        "expand_grants",
        "expand_resources",
        "flow_lateness",
        "internet_exposure",
        "network_overlaps",
        "shadowed_rules",
        "subnet_conflicts",
    ],
)
def test_range_and_prefix_matches_use_equi_joins_without_python_udfs(
    spark, sample_dir, name
):
    plan = get_physical_plan(discover_queries()[name](spark, sample_dir))
    assert not [
        operator
        for operator in ("NestedLoop", "Cartesian", "Python")
        if operator in plan
    ]


def test_classification_shuffles_flows_once_after_deduplication_and_column_pruning(
    spark, sample_dir
):
    plan = get_physical_plan(discover_queries()["classify_flows"](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "row_number(), 1, Partial" in plan
    assert "byte_count" not in plan


@pytest.mark.parametrize("name", ["classify_flows", "planned_layout_impact"])
def test_flows_are_shuffled_only_by_network_id_and_flow_id_without_broadcasts(
    spark, sample_dir, name
):
    with configured(spark, NO_BROADCASTS):
        plan = get_physical_plan(discover_queries()[name](spark, sample_dir))
    plan_above_scan, _, remaining_plan = plan.partition("FileScan parquet [flow_id")
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:coalesce\()?(\w+)#(?!.*_verdict)",
        plan_above_scan,
    )
    assert shuffle_keys == ["flow_id", "network_id"]
    assert "flow_id" not in remaining_plan.partition("\n")[2]


@pytest.mark.parametrize("name", ["deployment_health", "orphaned_resources"])
def test_inventory_is_scanned_only_twice(spark, awkward_dir, monkeypatch, name):
    scan_counts = []
    original_write = DataFrameWriter.parquet

    def count_scans(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            scan_counts.append(
                get_physical_plan(df.select("*")).count("resources.parquet")
            )

    def count_scans_and_write(writer, path):
        count_scans(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_scans_and_write)
    count_scans(discover_queries()[name](spark, awkward_dir))
    assert sum(scan_counts) == 2


def test_health_report_shuffles_inventory_once_before_planning(spark, awkward_dir):
    with configured(spark, NO_BROADCASTS), recorded_writes() as writes:
        discover_queries()["deployment_health"](spark, awkward_dir)
        shuffles = get_shuffle_columns(*writes.values())
    payload_shuffles = [columns for columns in shuffles if "properties" in columns]
    assert len(payload_shuffles) == 1 and not payload_shuffles[0] & {
        "scope",
        "depends_on",
        "taken_at",
    }


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def create_scratch_file():
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    outer_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert outer_file.is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_tables_fall_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.cloud_estate.neverSet")
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda _: None)
    assert create_scratch_folder(spark, "anything").startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
