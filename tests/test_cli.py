from inspect import signature

import pytest
from pyspark.errors import AnalysisException

from cloud_estate import cli
from cloud_estate.jobs.access import ALLOWLIST
from cloud_estate.plans.registry import discover_queries
from cloud_estate.sources.store import Store
from tests.support import assert_matches_definition


def test_every_query_is_listed(capsys):
    cli.main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(discover_queries())


def test_query_replaces_output_only_in_overwrite_mode(spark, awkward_dir, tmp_path):
    command = [
        "query",
        "allocate_subnets",
        "--input",
        awkward_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)
    cli.main([*command, "--mode", "overwrite"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_definition(output_df, awkward_dir, "allocate_subnets")


@pytest.mark.parametrize("command", [["load-allowlists"], ["stream", "allowlist"]])
def test_batch_and_streaming_jobs_store_same_allowlist(
    spark, awkward_dir, tmp_path, command
):
    cli.main([*command, "--input", awkward_dir, "--state", str(tmp_path)])
    allowlist = Store(spark, tmp_path).read(ALLOWLIST)
    assert_matches_definition(allowlist, awkward_dir, "stream_allowlist")


@pytest.mark.parametrize("name", [*cli.REPORTS, *cli.UPDATES])
def test_command_options_match_job_signature(spark, monkeypatch, name):
    is_report = name in cli.REPORTS
    commands, target_flag = (
        (cli.REPORTS, "--output") if is_report else (cli.UPDATES, "--state")
    )
    monkeypatch.setitem(commands, name, signature(commands[name]).bind)
    required_args = (
        ["--environment", "prod", "--time", "2025-03-15"] if name == "restore" else []
    )
    cli.main([name, "--input", "in", target_flag, "out", *required_args])
