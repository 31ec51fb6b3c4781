"""Command-line interface: ``sigmatide JOB DATA_DIR [options]``. A job's keyword parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from sigmatide.plans import (
    anomalies,
    clustering,
    features,
    forecasting,
    market_data,
    market_models,
    options,
    regimes,
    requests,
    saved_models,
    scoring,
    trades,
    training,
    volatility,
)
from sigmatide.runtime import build_session
from sigmatide.streaming import ingestion, monitoring

JOB_MODULES = (
    market_data,
    volatility,
    features,
    options,
    trades,
    requests,
    anomalies,
    regimes,
    training,
    forecasting,
    market_models,
    saved_models,
    scoring,
    clustering,
    ingestion,
    monitoring,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="sigmatide", description="Volatility analytics for coin markets."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="folder that holds the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            command.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_options(parameter),
            )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder instead of showing it",
        )
        command.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="format of --save",
        )
    return parser


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` options for a parameter's type annotation."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": get_args(param_type)[0]}
    return {"action": "store_true"} if param_type is bool else {"type": param_type}


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job from ``modules``, then save its result or show its first rows."""
    args = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sigmatide").setLevel(logging.INFO)
    job_name, output_path, file_format = (
        args.pop(name) for name in ("job", "save", "format")
    )
    result_df = discover_jobs(modules)[job_name](build_session(), **args)
    if output_path:
        result_df.write.option("header", True).save(output_path, file_format)
    else:
        result_df.show(truncate=40)
