"""CLI entry point: ``python -m clinlake <job> <input_dir> [options]``. Options map to the job's keyword arguments."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from clinlake import plans
from clinlake.session import build_session

_JOB_ARGUMENTS = {("spark", "input_dir"), ("spark", "connections_path")}


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``clinlake.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, "clinlake.plans.")
    return discover_jobs(
        *(importlib.import_module(module.name) for module in module_infos)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions whose first two parameters are ``spark`` and an input path."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and tuple(inspect.signature(function).parameters)[:2] in _JOB_ARGUMENTS
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    options = vars(_build_parser(jobs or get_available_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clinlake").setLevel(logging.INFO)

    result_df = job(build_session(f"clinlake {job.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clinlake", description="Run one job on the tables of a folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in sorted(jobs.items()):
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="a new Parquet folder to write the result to, instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
