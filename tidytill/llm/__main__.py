"""Run a corpus job from the command line: `python -m tidytill.llm --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidytill.llm import jobs
from tidytill.session import build_session
from tidytill.sources.folders import join_path
from tidytill.sources.tables import write_table

_JOBS_WITH_OUTPUT = (jobs.web_archive, jobs.token_shards)
_JOBS = (
    jobs.main_text,
    jobs.languages,
    jobs.quality_rules,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.byte_bpe_round_trip,
    jobs.packed_sequences,
    jobs.nearest_vectors,
    *_JOBS_WITH_OUTPUT,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write a job's result as <job>.parquet in the output folder, and any archive or shards to the folder <job>."""
    parser = argparse.ArgumentParser(prog="tidytill.llm", description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument("--out-dir", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    job_name = args.job.__name__
    options = (
        {"store_dir": join_path(args.out_dir, job_name)}
        if args.job in _JOBS_WITH_OUTPUT
        else {}
    )
    write_table(
        args.job(spark, args.data_dir, **options), args.out_dir, f"{job_name}.parquet"
    ).show()


if __name__ == "__main__":
    main()
