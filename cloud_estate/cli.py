"""Command-line interface: `python -m cloud_estate <command> --input <folder> ...`."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from inspect import getdoc

from pyspark.sql import SparkSession

from cloud_estate.conventions import SUBSCRIPTION_ROLE
from cloud_estate.jobs import access, backend, deployments, inventory, reports, subnets
from cloud_estate.jobs.migration import migrate_tables
from cloud_estate.jobs.restores import restore_environment
from cloud_estate.jobs.sweeps import reconcile_sweeps
from cloud_estate.jobs.transfers import copy_table
from cloud_estate.models.threats import write_threat_scores
from cloud_estate.plans.registry import discover_queries
from cloud_estate.session import build_session
from cloud_estate.sources.endpoints import Files
from cloud_estate.sources.store import Store
from cloud_estate.sources.tables import write_table
from cloud_estate.streaming import access as access_streams
from cloud_estate.streaming import flows as flow_streams
from cloud_estate.streaming import inventory as inventory_streams
from cloud_estate.streaming.runner import TriggerConfig, monitor_stream

REPORTS = {
    "outputs": deployments.write_outputs,
    "plan": deployments.write_plan,
    "health": reports.write_deployment_health,
    "rule-usage": reports.write_rule_usage,
    "judge-flows": reports.write_flows_judged_by_address,
    "resource-history": reports.write_resource_history,
    "caller-summaries": reports.write_caller_summaries,
    "ingest-feed": inventory.ingest_feed,
}
UPDATES = {
    "apply": deployments.apply_plan,
    "bootstrap": backend.bootstrap_backends,
    "bootstrap-access": backend.bootstrap_access,
    "grant-role": access.grant_subscription_role,
    "load-allowlists": access.load_allowlist_changes,
    "load-locks": access.load_lock_changes,
    "merge-feed": inventory.merge_feed,
    "reconcile-sweeps": reconcile_sweeps,
    "register-subnets": subnets.register_subnets,
    "restore": restore_environment,
    "write-snapshots": deployments.store_snapshots,
}
STREAMS = {
    "flow-verdicts": flow_streams.start_flow_verdicts,
    "flow-landing": flow_streams.start_flow_landing,
    "port-scans": flow_streams.start_port_scans,
    "allowlist": access_streams.start_allowlist,
    "denied-requests": access_streams.start_denied_requests,
    "unlock-alerts": access_streams.start_unlock_alerts,
    "setting-violations": inventory_streams.start_setting_violations,
}


def run_query(
    spark: SparkSession, name: str, input_dir: str, output_dir: str | None, mode: str
) -> None:
    """Run a built-in query and write the result or show its first rows."""
    result = discover_queries()[name](spark, input_dir)
    if output_dir is None:
        result.show(truncate=False)
    else:
        write_table(result, output_dir, mode)


def run_stream(
    spark: SparkSession, name: str, input_dir: str, state_dir: str, **pace
) -> None:
    """Run a streaming query on the available data, or continuously if an interval is set."""
    monitor_stream(
        STREAMS[name](spark, input_dir, state_dir, TriggerConfig(**pace)),
        Store(spark, state_dir),
    )


def run_copy(
    spark: SparkSession,
    source: str,
    source_format: str,
    schema: str | None,
    target: str,
    format: str,
    columns: list[tuple[str, str]] | None,
    where: str | None,
) -> None:
    """Copy a table to another path or format, optionally filtering rows and renaming columns."""
    column_mapping = dict(columns) if columns else None
    copy_table(
        spark,
        Files(source, source_format, schema),
        Files(target, format),
        column_mapping,
        where,
    )


def run_migration(
    spark: SparkSession,
    tables: list[tuple[str, str]],
    source_format: str,
    target: str,
    format: str,
) -> None:
    """Migrate tables to another store and publish the copies that match their source."""
    sources = {name: Files(path, source_format) for name, path in tables}
    report = migrate_tables(spark, sources, target, format)
    problems = (
        report.where("problem IS NOT NULL").select("table_name", "problem").distinct()
    )
    if failures := problems.take(len(sources)):
        raise SystemExit("\n".join(f"{name}: {problem}" for name, problem in failures))


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    if options.pop("command") == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:28}{_get_docstring_summary(query)}")
    else:
        options.pop("run")(build_session(), **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cloud-estate")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    parsers = {}
    for name, handler in {
        "query": run_query,
        **REPORTS,
        **UPDATES,
        "stream": run_stream,
    }.items():
        parsers[name] = subparsers.add_parser(
            name, help=_get_docstring_summary(handler), description=getdoc(handler)
        )
        parsers[name].set_defaults(run=handler)
        parsers[name].add_argument("--input", dest="input_dir", required=True)
    for name in ("query", *REPORTS):
        parsers[name].add_argument(
            "--output", dest="output_dir", required=name != "query"
        )
        parsers[name].add_argument(
            "--mode", choices=["errorifexists", "overwrite"], default="errorifexists"
        )
    for name in ("stream", *UPDATES):
        parsers[name].add_argument("--state", dest="state_dir", required=True)

    parsers["query"].add_argument("name", choices=discover_queries(), metavar="name")
    parsers["stream"].add_argument("name", choices=STREAMS)
    parsers["stream"].add_argument("--interval", help='such as "1 minute"')
    parsers["stream"].add_argument("--max-files-per-batch", type=int)
    parsers["health"].add_argument("--locks-as-of", type=_parse_timestamp)
    parsers["grant-role"].add_argument("--role", default=SUBSCRIPTION_ROLE)
    parsers["load-allowlists"].add_argument(
        "--before", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    parsers["load-locks"].add_argument("--since", type=_parse_timestamp)
    parsers["load-locks"].add_argument("--before", type=_parse_timestamp)
    parsers["restore"].add_argument("--environment", required=True)
    parsers["restore"].add_argument("--time", type=_parse_timestamp, required=True)
    _add_transfer_commands(subparsers)

    scores_parser = subparsers.add_parser(
        "threat-scores", help=_get_docstring_summary(write_threat_scores)
    )
    scores_parser.set_defaults(run=write_threat_scores)
    scores_parser.add_argument("--input", dest="input_dir", required=True)
    scores_parser.add_argument("--output", dest="output_dir", required=True)
    scores_parser.add_argument("--score-from", type=_parse_timestamp, required=True)
    return parser


def _add_transfer_commands(subparsers) -> None:
    handlers = {
        "copy": run_copy,
        "migrate": run_migration,
        "read-snapshot": deployments.export_snapshot,
    }
    copy, migrate, export = (
        subparsers.add_parser(name, help=_get_docstring_summary(handlers[name]))
        for name in handlers
    )
    for parser, handler in zip((copy, migrate, export), handlers.values(), strict=True):
        parser.set_defaults(run=handler)
    for parser in (copy, migrate):
        parser.add_argument("--source-format", default="parquet")
        parser.add_argument("--target", required=True)
        parser.add_argument("--format", default="parquet")
    copy.add_argument("--source", required=True)
    copy.add_argument(
        "--schema", help='needed for CSV and JSON, such as "id BIGINT, name STRING"'
    )
    copy.add_argument("--columns", nargs="+", type=_parse_pair, metavar="OLD[=NEW]")
    copy.add_argument("--where")
    migrate.add_argument("tables", nargs="+", type=_parse_pair, metavar="NAME=PATH")
    export.add_argument("--state", dest="state_dir", required=True)
    export.add_argument("--output", dest="output_dir", required=True)
    export.add_argument("--environment")
    export.add_argument("--snapshot-id", type=int)


def _parse_pair(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value or key


def _get_docstring_summary(function: Callable) -> str:
    return getdoc(function).splitlines()[0]


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
