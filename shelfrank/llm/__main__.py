"""Command-line entry point for the corpus jobs: `python -m shelfrank.llm --help`."""

import argparse
from collections.abc import Sequence

from shelfrank.llm import queries
from shelfrank.session import build_session

JOBS = (
    queries.toxicity_severity,
    queries.quality_votes,
    queries.balanced_shards,
    queries.secret_ownership,
    queries.near_duplicate_documents,
    queries.license_matches,
    queries.page_texts,
    queries.benchmark_leaks,
    queries.token_round_trip,
    queries.near_duplicate_embeddings,
    queries.filter_interactions,
    queries.phrase_collocations,
    queries.language_model_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shelfrank.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
