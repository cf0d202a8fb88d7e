from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cloud_estate.llm import queries
from cloud_estate.llm.sharding import TASK_BYTES, HilbertShards, hilbert_index
from cloud_estate.session import configured
from tests.llm.support import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

SCHEMA = "doc_id long, source string, score double, text string"


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_shards_are_balanced_and_hilbert_ordered_despite_skew(spark, tmp_path):
    rng = Random(1)
    sources = [None, "", "é", "a", "b"]
    scores = [None, float("nan"), float("inf"), -0.0, 0.0, 1.5]
    rows = [
        (doc_id, rng.choice(sources), rng.choice(scores), None) for doc_id in range(600)
    ]
    rows += [(doc_id, "hot", 1.0, "same") for doc_id in range(600, 1000)] + [
        (None, "a", 2.0, "x" * 2_000_000)
    ]
    df = with_conflicting_columns(make_dataframe(spark, SCHEMA, *rows)).withColumns(
        {"shard": F.lit("x"), "slot": F.lit(1)}
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shards = HilbertShards.write(df, str(tmp_path), ["source", "score"], 7)

    stored_rows = sorted(shards.read().collect(), key=lambda row: (row.shard, row.slot))
    assert [(row.shard, row.slot) for row in stored_rows] == list(
        product(range(7), range(143))
    )
    assert [row.curve_index for row in stored_rows] == sorted(
        row.curve_index for row in stored_rows
    )
    assert {(row.doc_id, row.text, row.file) for row in stored_rows} == {
        (r[0], r[3], "extra") for r in rows
    }
    assert shards.manifest.count() > 7


def test_range_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id div 64) AS y"
    )
    shards = HilbertShards.write(grid_df, str(tmp_path), ["x", "y"], 64)
    assert (
        shards.files({"x": (8, 15)}).count()
        == shards.files({"y": (0, 1500)}).count()
        == 8
    )
    bounds = {"x": (5, 20), "y": (100, 1e9)}
    expected_df = grid_df.where("x BETWEEN 5 AND 20 AND y BETWEEN 100 AND 1e9")
    assert collect_sorted_rows(shards.read(bounds), "doc_id") == collect_sorted_rows(
        expected_df, "doc_id"
    )


def test_shard_weights_are_balanced_and_duplicate_rows_get_distinct_slots(
    spark, tmp_path
):
    rng = Random(2)
    rows = [
        (doc_id, "s", rng.random(), "x" * rng.randint(1, 100)) for doc_id in range(500)
    ]
    df = make_dataframe(spark, SCHEMA, *rows, rows[0])
    shards = HilbertShards.write(
        df, str(tmp_path), ["score"], 6, weight=F.length("text")
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in shards.read().collect():
        shard_sizes[row.shard] += len(row.text)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        abs(size - shard_sizes.total() / 6) <= 100 for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == 501


def test_large_rows_adjacent_on_curve_are_distributed_across_tasks(spark, tmp_path):
    df = spark.range(2000).selectExpr(
        "id AS doc_id",
        "repeat('x', if(id < 1950, 10, 20000)) AS text",
        "'' AS `odd.name`",
    )
    with configured(spark, {TASK_BYTES.key: "50000"}):
        shards = HilbertShards.write(df, str(tmp_path), ["doc_id"], 4, bits=11)

    assert collect_sorted_rows(shards.read(), "doc_id", "shard", "slot") == [
        (doc_id, *divmod(doc_id, 500)) for doc_id in range(2000)
    ]
    rows_by_file = spark.read.parquet(f"{tmp_path}/rows").groupBy("_metadata.file_path")
    assert (
        max(size for _, size in rows_by_file.agg(F.sum(F.length("text"))).collect())
        <= 50_000 + 20_000
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    df = make_dataframe(
        spark, SCHEMA, *((doc_id, None, None, None) for doc_id in range(count))
    )
    stored_df = HilbertShards.write(df, str(tmp_path), ["source"], 40).read()
    assert stored_df.select("shard").distinct().count() == stored_df.count() == count


def test_sample_corpus_splits_into_forty_equal_shards(spark, sample_dir):
    assignments = collect_sorted_rows(
        queries.sharded_documents(spark, sample_dir), "shard", "slot"
    )
    assert assignments == list(product(range(40), range(len(assignments) // 40)))
