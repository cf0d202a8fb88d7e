"""CLI entry point: `python -m cloud_estate.llm <command> --source <table> --output <folder>`."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from inspect import getdoc, signature

from cloud_estate.llm import jobs
from cloud_estate.session import build_session
from cloud_estate.sources.scratch import scratch_scope

COMMANDS = {
    "archive": jobs.archive_pages,
    "salvage": jobs.salvage_pages,
    "extract": jobs.extract_texts,
    "languages": jobs.report_languages,
    "licenses": jobs.report_licenses,
    "deduplicate": jobs.deduplicate_documents,
    "group-embeddings": jobs.group_embeddings,
    "decontaminate": jobs.decontaminate_documents,
    "shard": jobs.shard_documents,
    "pack": jobs.pack_documents,
    "store-tokens": jobs.store_tokens,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "cloud_estate.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        summary = getdoc(job).splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=getdoc(job)), job
        )
    options = vars(parser.parse_args(argv))
    with scratch_scope():
        COMMANDS[options.pop("command")](build_session("corpus"), **options)


def _add_options(parser: ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter after the SparkSession."""
    for name, parameter in list(signature(job).parameters.items())[1:]:
        is_list = parameter.annotation == Sequence[str]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=str if is_list else parameter.annotation,
            nargs="+" if is_list else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )
