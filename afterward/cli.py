"""The command line: ``afterward JOB --data-dir DIR [--output-dir DIR] [options of the job]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from afterward import plans
from afterward.session import build_session
from afterward.sources.csv_files import write_csv
from afterward.sources.store import Outputs

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40

type Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return every public function in the ``plans`` package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser(available: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="afterward", description="Runs one Spark job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            help="where to store the result, as a table named after the job",
        )
        subparser.add_argument(
            "--csv",
            metavar="LOCATION",
            help="where to store the result as CSV files as well",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Run a job, write its result if an output location is given, and show the first rows."""
    available = available or discover_jobs()
    options = vars(build_parser(available).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("afterward").setLevel(logging.INFO)

    job_name = options.pop("job")
    csv_location = options.pop("csv")
    output_dir = options["output_dir"]
    job = available[job_name]
    if "output_dir" not in inspect.signature(job).parameters:
        del options["output_dir"]
    spark = build_session()
    result_df = job(spark, **options)
    if output_dir:
        result_df = Outputs(spark, output_dir).table(job_name).replace(result_df)
    if csv_location:
        logger.info("wrote the result to %s", write_csv(result_df, csv_location))
    result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        return {"required": True}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    is_string = parameter.annotation in (str, str | None)
    arg_type = (
        parameter.annotation
        if parameter.annotation in (int, float)
        else str if is_string else json.loads
    )
    return {
        "type": arg_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
