"""Test that tasks writing files directly are idempotent when retried after the write."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from pyspark import TaskContext

from cloud_estate.llm import queries
from cloud_estate.session import build_session
from tests.support import collect_sorted_rows

WRITERS = [queries.stored_tokens, queries.archived_pages]


def results_despite_lost_tasks(folder: str, scratch: Path) -> list[list[tuple]]:
    """Run the writers in a session where each mapInArrow task fails at the end of its first attempt."""
    spark_conf = {
        "spark.master": "local[4, 2]",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
    }
    with build_session("lost-tasks", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        dataframe_cls = type(spark.range(0))
        original_map_in_arrow = dataframe_cls.mapInArrow

        def map_and_fail_once(df, func, schema):
            def run_and_fail_first_attempt(batches):
                yield from func(batches)
                if (task_context := TaskContext.get()).attemptNumber() == 0:
                    (scratch / f"lost-{task_context.taskAttemptId()}").touch()
                    raise InterruptedError("lost for the test")

            return original_map_in_arrow(df, run_and_fail_first_attempt, schema)

        dataframe_cls.mapInArrow = map_and_fail_once
        return [collect_sorted_rows(writer(spark, folder)) for writer in WRITERS]


def test_task_retry_does_not_lose_or_duplicate_records(spark, sample_dir, tmp_path):
    # The task attempt limit is fixed when Spark starts, so this needs a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(results_despite_lost_tasks, sample_dir, tmp_path)
        expected = [
            collect_sorted_rows(writer(spark, sample_dir)) for writer in WRITERS
        ]
        assert retry_future.result() == expected
    assert len(list(tmp_path.glob("lost-*"))) >= 2 * len(WRITERS)
