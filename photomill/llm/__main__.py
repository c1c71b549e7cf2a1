"""Run a corpus job and write its result: ``python -m photomill.llm JOB --tables A --output B``."""

import argparse
from collections.abc import Sequence

from photomill.llm import queries
from photomill.session import get_session
from photomill.sources.tables import write_table

JOBS = (
    queries.quality_votes,
    queries.perplexity_filter,
    queries.toxicity_scores,
    queries.license_report,
    queries.near_duplicate_groups,
    queries.passage_removal,
    queries.source_mix,
    queries.token_digests,
    queries.shard_placement,
    queries.filter_interactions,
    queries.similar_documents,
    queries.benchmark_resample,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand named after each job."""
    parser = argparse.ArgumentParser(prog="python -m photomill.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--tables", required=True, help="folder of documents and labels"
        )
        command.add_argument(
            "--output", required=True, help="folder for a table named as the job"
        )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Publish its table only once fully written, backing up any previous version."""
    args = build_parser().parse_args(argv)
    write_table(args.job(get_session(), args.tables), args.output, args.job.__name__)


if __name__ == "__main__":
    main()
