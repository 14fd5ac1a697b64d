"""Run one corpus operator on a data folder with its production settings and write the full result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from spokehouse.llm import queries
from spokehouse.session import build_session
from spokehouse.storage.scratch import workspace

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.quality_rules,
    queries.url_verdicts,
    queries.jaccard_components,
    queries.substring_dedup,
    queries.embedding_components,
    queries.source_mixture,
    queries.token_counts,
    queries.piece_segmentations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` (default: the command-line arguments) and clean up its intermediate files."""
    parser = argparse.ArgumentParser(
        prog="python -m spokehouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "data_dir",
            help="the folder that holds documents.parquet and the other tables",
        )
        job_parser.add_argument(
            "output", help="a new folder to write the result to, as Parquet"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with workspace():
        args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
