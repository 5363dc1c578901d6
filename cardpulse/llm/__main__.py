"""Command-line entry point: ``python -m cardpulse.llm JOB --input corpus/ --save result/``."""

import argparse
import inspect
from collections.abc import Sequence

from cardpulse.llm import jobs
from cardpulse.session import build_session
from cardpulse.sources.scratch import scratch_scope

JOBS = (
    jobs.url_verdicts,
    jobs.license_labels,
    jobs.quality_verdicts,
    jobs.toxicity_grades,
    jobs.language_predictions,
    jobs.near_duplicate_classes,
    jobs.embedding_neighbours,
    jobs.formatted_conversations,
    jobs.conversation_digests,
    jobs.token_round_trip,
    jobs.training_batches,
    jobs.source_divergence_audit,
    jobs.compressed_embeddings,
    jobs.token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cardpulse.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result as Parquet"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        args.job(spark, args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
