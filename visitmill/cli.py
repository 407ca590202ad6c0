"""Command-line interface: ``python -m visitmill <job> ...``. Options are derived from each job's signature."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from visitmill import plans, streaming
from visitmill.fields import SPLITS
from visitmill.models.settings import BoostingSettings
from visitmill.session import build_session

MAX_DISPLAY_ROWS = 20

Job = Callable[..., DataFrame]


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that take ``spark`` first and return a DataFrame, keyed by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_job = (
            list(signature.parameters)[:1] == ["spark"]
            and signature.return_annotation is DataFrame
        )
        if (
            is_job
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Return the batch and streaming jobs for session data, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(import_module(module_info.name))
    return jobs


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if parameter.name.endswith("folders"):
        kwargs = {
            "type": lambda root: {split: f"{root}/{split}" for split in SPLITS},
            "help": "a folder that holds the CSV files in its subfolders train and test",
        }
    elif isinstance(default, BoostingSettings):
        kwargs = {
            "type": lambda text: replace(default, **json.loads(text)),
            "help": f"a JSON object of the settings to change in {default}",
        }
    elif isinstance(default, dict):
        kwargs = {"type": json.loads, "help": "a JSON object"}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "*"}
    else:
        kwargs = {
            "type": {int: int, float: float, date: date.fromisoformat}.get(
                type(default), str
            )
        }
    option = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        option, required=default is parameter.empty, default=default, **kwargs
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="visitmill", description="Run one job on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--save-as",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and show or save its result. ``jobs`` defaults to the jobs for session data."""
    options = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    save_as = options.pop("save_as")
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result_df = job(build_session(settings=settings), **options)
    if save_as:
        result_df.write.parquet(save_as)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
