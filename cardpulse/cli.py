"""Command-line interface: ``python -m cardpulse {list,rules,run,warehouse,follow}``."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date

from cardpulse.catalog import (
    batch_jobs,
    get_required_options,
    streaming_jobs,
    warehouse_jobs,
)
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.rules import DEFAULT_RULES
from cardpulse.session import build_session
from cardpulse.sources.jdbc import Database
from cardpulse.sources.scratch import scratch_scope
from cardpulse.sources.warehouse import Warehouse, load_rules
from cardpulse.streaming.runtime import Live

log = logging.getLogger("cardpulse")

# Options that are passed as a JSON object and deserialized into the mapped type.
_STRUCTURED_OPTION_TYPES = {"database": Database}

# Required whenever a job accepts them, because a default date would silently exclude newer rows.
_DATE_OPTIONS = ("as_of", "dates", "holdout_from")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 if a job failed."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments, parser.error)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardpulse", description="Customer scoring for card issuers on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list all reports and jobs").set_defaults(
        command=_list_jobs
    )
    subparsers.add_parser("rules", help="print the default rules as JSON").set_defaults(
        command=_rules
    )

    run_parser = subparsers.add_parser("run", help="run a report or a batch job")
    run_parser.set_defaults(command=_run_batch_job, jobs=batch_jobs())
    run_parser.add_argument("name", choices=batch_jobs(), metavar="NAME")
    run_parser.add_argument(
        "--output", help="folder of the stored tables; required for jobs that write"
    )

    warehouse_parser = subparsers.add_parser(
        "warehouse", help="run a report or a job on the tables that earlier runs stored"
    )
    warehouse_parser.set_defaults(
        command=_run_batch_job, jobs=warehouse_jobs(), output=None
    )
    warehouse_parser.add_argument("name", choices=warehouse_jobs(), metavar="NAME")
    warehouse_parser.add_argument(
        "--folder", dest="input", required=True, help="the output folder of those runs"
    )

    follow_parser = subparsers.add_parser("follow", help="run a streaming job")
    follow_parser.set_defaults(command=_run_streaming_job)
    follow_parser.add_argument("name", choices=streaming_jobs(), metavar="NAME")
    follow_parser.add_argument(
        "--inbox", required=True, help="folder in which new files arrive"
    )
    follow_parser.add_argument(
        "--output",
        required=True,
        help="folder of the live tables and the job's progress",
    )
    follow_parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "csv"],
        help="format of the new files",
    )
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    follow_parser.add_argument(
        "--buckets",
        type=int,
        default=Live.buckets,
        help="parts of the state; fixed once started",
    )

    for subparser in (run_parser, follow_parser):
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
    for subparser in (run_parser, warehouse_parser):
        subparser.add_argument(
            "--save",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="any further parameter",
        )
    for subparser in (run_parser, warehouse_parser, follow_parser):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            required=subparser is not run_parser,
            help="score date, if the job has one",
        )
        subparser.add_argument("--rules", help="JSON file with scoring rules")
    return parser


def _list_jobs(_arguments: argparse.Namespace, _refuse: Callable) -> None:
    for command, jobs in (
        ("run", batch_jobs()),
        ("warehouse", warehouse_jobs()),
        ("follow", streaming_jobs()),
    ):
        for name, job in jobs.items():
            print(f"{command:9} {name:28} {inspect.getdoc(job).splitlines()[0]}")


def _rules(_arguments: argparse.Namespace, _refuse: Callable) -> None:
    print(DEFAULT_RULES.to_json())


def _run_batch_job(arguments: argparse.Namespace, refuse: Callable) -> None:
    job = arguments.jobs[arguments.name]
    job_params = inspect.signature(job).parameters
    cli_options = {
        "output_dir": arguments.output,
        "as_of": arguments.as_of,
        "rules": arguments.rules,
    }
    options = {key: value for key, value in cli_options.items() if value is not None}
    options |= {
        key: _parse_value(key, text)
        for key, _, text in (pair.partition("=") for pair in arguments.set)
    }
    if unknown_options := options.keys() - job_params.keys():
        refuse(f"{arguments.name} does not take {', '.join(sorted(unknown_options))}")
    if "output_dir" in job_params and "output_dir" not in options:
        refuse(f"{arguments.name} writes tables and needs --output")
    for name in [*get_required_options(job), *_DATE_OPTIONS]:
        if name in job_params and name not in options:
            refuse(
                f"{arguments.name} needs {'--as-of' if name == 'as_of' else f'--set {name}=...'}"
            )

    spark = build_session()
    if arguments.rules:
        options["rules"] = load_rules(spark, arguments.rules)
    with scratch_scope(spark):
        result_df = job(spark, arguments.input, **options)
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show(truncate=40)


def _run_streaming_job(arguments: argparse.Namespace, _refuse: Callable) -> None:
    spark = build_session()
    context = Live(
        arguments.inbox,
        CleanedFeeds(spark, arguments.input, arguments.as_of),
        Warehouse(spark, arguments.output),
        load_rules(spark, arguments.rules) if arguments.rules else DEFAULT_RULES,
        arguments.format,
        arguments.every,
        arguments.buckets,
    )
    streaming_jobs()[arguments.name](context).query.awaitTermination()


def _parse_value(key: str, text: str):
    """Parse an option value as JSON, falling back to plain text. Strings in yyyy-mm-dd format become dates."""
    if key in _STRUCTURED_OPTION_TYPES:
        return _STRUCTURED_OPTION_TYPES[key](**json.loads(text))

    def parse_dates(value):
        if isinstance(value, list):
            return [parse_dates(item) for item in value]
        is_date = isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value)
        return date.fromisoformat(value) if is_date else value

    try:
        return parse_dates(json.loads(text))
    except json.JSONDecodeError:
        return parse_dates(text)
