"""Run a job from the command line: ``python -m kinfold <job> --data-dir <folder> ...``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from kinfold import plans, streaming
from kinfold.session import build_session
from kinfold.sources.outputs import JobOutput

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in ``plans`` and ``streaming`` whose first parameter is ``spark``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("kinfold").setLevel(logging.INFO)

    spark = build_session(master)
    result_dir = (
        None
        if "output_dir" in inspect.signature(job).parameters
        else options.pop("output_dir")
    )
    result_df = job(spark, **options)
    if result_dir:
        result_df = JobOutput(spark, job.__name__, result_dir).write_table(
            "result", result_df
        )
    result_df.show(num_rows, truncate=40)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kinfold", description="Group-outcome jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        formatter = argparse.RawDescriptionHelpFormatter
        _add_job_arguments(
            subparsers.add_parser(
                name, help=summary, description=description, formatter_class=formatter
            ),
            job,
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=int if parameter.annotation in (int, int | None) else str,
            required=required,
            default=None if required else parameter.default,
        )
    if all(parameter.name != "output_dir" for parameter in parameters):
        subparser.add_argument(
            "--output-dir", help="store the result as Parquet in its subfolder 'result'"
        )
    subparser.add_argument(
        "--master", help="a Spark master; by default that of spark-submit, else local"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
