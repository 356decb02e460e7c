"""CLI entry point for the corpus jobs: ``python -m lotwatch.llm JOB --data-dir FOLDER --target FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotwatch.errors import Refused
from lotwatch.llm import queries
from lotwatch.session import build_session

JOBS = (
    queries.page_texts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.license_report,
    queries.texts_without_boilerplate,
    queries.text_groups,
    queries.embedding_groups,
    queries.contamination_report,
    queries.encoded_documents,
    queries.nearest_neighbours,
    queries.conversation_prefixes,
    queries.filter_interactions,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lotwatch.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of corpus tables"
        )
        subparser.add_argument(
            "--target", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    try:
        args.job(
            SparkSession.getActiveSession() or build_session(), args.data_dir
        ).write.parquet(args.target)
    except Refused as exc:
        parser.exit(2, f"Refused: {exc}\n")


if __name__ == "__main__":
    main()
