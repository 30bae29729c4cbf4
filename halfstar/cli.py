"""Command-line interface to list jobs, run a job, or analyse ratings and movies text files."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import JOBS
from halfstar.plans.analysis import run_analysis
from halfstar.session import build_session, get_local_settings
from halfstar.sources.archive import TextFiles
from halfstar.sources.store import write_table

MAX_DISPLAY_ROWS = 20

Jobs = Mapping[str, Callable[..., DataFrame]]


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Analyse and predict movie ratings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what each is for")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name from 'halfstar list'"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="the folder for the result and for any tables that the job keeps",
    )

    analyse_parser = subparsers.add_parser(
        "analyse", help="run, or finish, the whole analysis of two text files"
    )
    analyse_parser.add_argument(
        "--ratings", required=True, help="lines of user::movie::rating::seconds"
    )
    analyse_parser.add_argument(
        "--movies", required=True, help="lines of movie::title::genres"
    )
    analyse_parser.add_argument(
        "--output", required=True, help="the folder of this run"
    )

    for subparser in (run_parser, analyse_parser):
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine instead of a cluster",
        )
    return parser


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    return (
        write_table(result, f"{output_dir}/results/{job.__name__}")
        if output_dir
        else result
    )


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")
        return

    spark = build_session(get_local_settings(args.local) if args.local else None)
    if args.command == "run":
        result = _run_job(spark, jobs[args.job], args.data, args.output)
    else:
        result = run_analysis(
            spark, TextFiles(args.ratings), TextFiles(args.movies), args.output
        )
    result.show(MAX_DISPLAY_ROWS, truncate=60)
