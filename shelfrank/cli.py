"""Command-line interface. See `python -m shelfrank --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfrank.features.optional import OPTIONAL_FEATURES
from shelfrank.functions.periods import UNDATED
from shelfrank.plans import (
    analysis,
    candidates,
    datasets,
    ingestion,
    learning,
    statistics,
    streams,
)
from shelfrank.plans.exchange import apply_scores, build_dataset, evaluate_results
from shelfrank.schema import InputError
from shelfrank.session import build_session
from shelfrank.storage.scratch import store_table

_JOB_MODULES = (
    datasets,
    statistics,
    candidates,
    ingestion,
    analysis,
    learning,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a directory of Parquet tables, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except InputError as error:
        parser.exit(1, f"error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfrank", description="Ranking datasets from search logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    dataset_parser = subparsers.add_parser(
        "dataset", help="turn seven raw files into a ranker's input"
    )
    dataset_parser.add_argument("input_dir")
    dataset_parser.add_argument("output_dir")
    dataset_parser.add_argument(
        "--fan-out", action="store_true", help="multiply rows by their events"
    )
    dataset_parser.add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether quoted fields hold line breaks; saying so saves a scan",
    )
    dataset_parser.add_argument(
        "--gzip", action="store_true", help="compress the train and test files"
    )
    dataset_parser.set_defaults(command=_dataset)

    rank_parser = subparsers.add_parser(
        "rank", help="turn a ranker's scores into ranked results"
    )
    rank_parser.add_argument("scores")
    rank_parser.add_argument("test_ids")
    rank_parser.add_argument("output_dir")
    rank_parser.set_defaults(command=_rank)

    evaluate_parser = subparsers.add_parser(
        "evaluate", help="score ranked results against judgments"
    )
    evaluate_parser.add_argument("ranked")
    evaluate_parser.add_argument("judgments")
    evaluate_parser.add_argument("output_dir")
    evaluate_parser.set_defaults(command=_evaluate)

    run_parser = subparsers.add_parser(
        "run", help="run a job and write its rows to OUTPUT_DIR/result"
    )
    run_parser.add_argument("job", choices=get_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--days", nargs="+", type=_day, help="rebuild only these days of a store"
    )
    run_parser.add_argument(
        "--redo-from",
        type=date.fromisoformat,
        help="build a feature store anew from this day on",
    )
    run_parser.add_argument(
        "--store-dir", help="read the leak-free matrix from this feature store"
    )
    run_parser.set_defaults(command=_run)

    for subparser in (dataset_parser, run_parser):
        subparser.add_argument(
            "--optional",
            nargs="+",
            default=(),
            choices=OPTIONAL_FEATURES,
            metavar="FEATURE",
            help="optional features to export after the 30, of: %(choices)s",
        )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _day(text: str) -> str:
    return text if text == UNDATED else date.fromisoformat(text).isoformat()


def _dataset(arguments: argparse.Namespace) -> None:
    options = (
        arguments.fan_out,
        arguments.optional,
        arguments.line_breaks,
        arguments.gzip,
    )
    build_dataset(build_session(), arguments.input_dir, arguments.output_dir, *options)


def _rank(arguments: argparse.Namespace) -> None:
    apply_scores(
        build_session(), arguments.scores, arguments.test_ids, arguments.output_dir
    )


def _evaluate(arguments: argparse.Namespace) -> None:
    evaluate_results(
        build_session(), arguments.ranked, arguments.judgments, arguments.output_dir
    )


def _run(arguments: argparse.Namespace) -> None:
    job = get_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    option_names = ("days", "optional", "redo_from", "store_dir")
    options = {
        name: value for name in option_names if (value := getattr(arguments, name))
    }
    for name in options.keys() - job_params:
        raise InputError(f"{arguments.job} takes no --{name.replace('_', '-')}")
    if "output_dir" in job_params:
        options["output_dir"] = arguments.output_dir
    store_table(
        job(build_session(), arguments.data_dir, **options),
        arguments.output_dir,
        "result",
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
