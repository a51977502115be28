"""Command-line interface. Each job is a subcommand whose keyword parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from linekeeper.jobs import JOBS
from linekeeper.operators.delta_files import read_delta_file
from linekeeper.rules import RefreshRules
from linekeeper.session import build_session
from linekeeper.sources.deliveries import read_delivery_folder

_OPTION_HELP = {
    "out_dir": "folder to write to; default: a new one under spark.checkpoint.dir",
    "outbound_dir": "folder to deliver reports to; default: outbound in the output folder",
    "landing_dir": "folder in which new rows land; default: backfill from the stored tables",
    "first_day": "first day to take, as YYYY-MM-DD; default: no limit",
    "last_day": "last day to take, as YYYY-MM-DD; default: no limit",
    "run_date": "the day of the run, as YYYY-MM-DD; default: today",
    "buckets": "number of buckets; default: that of the shuffle partitions",
    "state_partitions": "partitions of the stream's state, fixed for good by its first start",
    "watch_dir": "folder of raw deliveries whose new and replaced files are landed first",
    "books_dir": "output folder of a job that keeps the debt books; default: book afresh",
    "rules": "JSON file with passes and excluded debtors",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then either show the first rows of its result or write it as Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    locations = options.pop("data_dir")
    delivery_dir = options.pop("delivery_dir")
    delta_file = options.pop("delta_file")
    result_dir = options.pop("result_dir")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linekeeper").setLevel(logging.INFO)
    spark = build_session()
    if delivery_dir:
        locations.insert(
            0, {"partner_files": read_delivery_folder(spark, delivery_dir)}
        )
    if delta_file:
        delta_df = read_delta_file(spark, delta_file, date.today())
        locations.insert(0, {"master_servicio_delta": delta_df})
    result_df = job(spark, locations, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir",
        action="append",
        required=True,
        help="folder of input tables or a job's output folder; may be repeated, the first wins",
    )
    common_parser.add_argument(
        "--delivery-dir", help="folder of raw files to use as partner_files"
    )
    common_parser.add_argument(
        "--delta-file", help="today's plain delta file, to use as the staged delta"
    )
    common_parser.add_argument(
        "--result-dir", help="new folder in which to save the result as Parquet"
    )

    parser = argparse.ArgumentParser(prog="linekeeper")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        _, _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.name == "run_date":
                parameter = parameter.replace(default=date.today())
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_type_converter(parameter),
                default=parameter.default,
                help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
            )
    return parser


def rules_file(path: str) -> RefreshRules:
    """Load the refresh rules from a JSON file."""
    try:
        return RefreshRules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read rules from {path}: {error!r}"
        ) from error


def _get_type_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    return {date: date.fromisoformat, RefreshRules: rules_file}.get(
        param_type, param_type
    )
