from itertools import product

import pytest
from pyspark.errors import AnalysisException
from cloud_estate.sources.snapshots import read_snapshot, write_snapshot
from tests.support import at, collect_sorted_rows, table

# Includes every string of up to three characters that have special meaning in a file format.
EDGE_CASE_STRINGS = [None, "null", "\\N", "x" * 40_000] + [
    "".join(characters)
    for length in range(4)
    for characters in product(' ",\\\n\r\t#\0\ufeff🌲', repeat=length)
]


def test_snapshot_overwrite_preserves_other_partitions(spark, tmp_path):
    def write_resources(snapshot_id, **env_by_key):
        rows = [
            {"resource_key": key, "environment": env} for key, env in env_by_key.items()
        ]
        write_snapshot(table(spark, "resources", *rows), tmp_path, snapshot_id)

    def read_keys(*snapshot_args):
        snapshot_df = read_snapshot(spark, tmp_path, *snapshot_args)
        return [key for (key,) in collect_sorted_rows(snapshot_df, "resource_key")]

    write_resources(9, a="prod", b="dev")
    write_resources(10, c="prod", d="dev", e="Prod", f=None)
    write_resources(10, g="prod")
    assert (
        read_keys("prod"),
        read_keys("prod", 9),
        read_keys("dev"),
        read_keys("test"),
    ) == (["g"], ["a"], ["d"], [])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "resource_key", "environment") == [
        ("e", "Prod"),
        ("f", None),
    ]
    with pytest.raises(AnalysisException):
        read_keys("prod", 11)
