"""Command-line interface: ``shelftag <job> --source ... --output ...``.

Each job is a subcommand whose options are generated from the job function's parameters.
"""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from shelftag.plans import (
    augmentation,
    datasets,
    evaluation,
    extracts,
    keywords,
    label_reports,
    names,
    profiles,
    publishing,
    scoring,
    stacking,
    tagging,
    training,
    voting,
)
from shelftag.session import start_session
from shelftag.streaming import jobs as streaming

_JOB_MODULES = (
    extracts,
    label_reports,
    datasets,
    names,
    keywords,
    augmentation,
    training,
    scoring,
    evaluation,
    profiles,
    voting,
    stacking,
    publishing,
    tagging,
    streaming,
)


def discover_jobs(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> dict[str, Callable]:
    """Return all jobs by name: the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shelftag", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
        common_group = subparser.add_argument_group("options of every job")
        common_group.add_argument(
            "--save-to", help="also store the result as Parquet in this new folder"
        )
        common_group.add_argument(
            "--show", type=int, default=10, help="rows to print (default: 10)"
        )
        common_group.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Run one of the jobs in ``modules``. ``defaults`` supplies Spark config values that are not already set."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, save_to, show, settings = (
        options.pop(key) for key in ("job", "save_to", "show", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelftag").setLevel(logging.INFO)
    spark = start_session(
        f"shelftag {job_name}", dict(setting.split("=", 1) for setting in settings)
    )
    for key, value in (defaults or {}).items():
        spark.conf.set(key, spark.conf.get(key, value))
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if result_df is None:
        return
    if save_to:
        result_df.write.parquet(save_to)
        result_df = spark.read.parquet(save_to)
    if show:
        result_df.show(show)


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` kwargs for a parameter. Sequences take multiple values and mappings take JSON."""
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        show_default = parameter.default is not None and "\n" not in str(
            parameter.default
        )
        kwargs = {
            "default": parameter.default,
            "help": "default: %(default)s" if show_default else None,
        }
    if param_type is bool:
        return {**kwargs, "action": "store_true"}
    if typing.get_origin(param_type) is Sequence:
        return {**kwargs, "type": typing.get_args(param_type)[0], "nargs": "+"}
    return {
        **kwargs,
        "type": json.loads if typing.get_origin(param_type) is Mapping else param_type,
    }
