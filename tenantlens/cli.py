"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame

from tenantlens.plans.activity import jobs as activity
from tenantlens.plans.api import jobs as api
from tenantlens.plans.directory import jobs as directory
from tenantlens.plans.overview import jobs as overview
from tenantlens.plans.refreshes import jobs as refreshes
from tenantlens.plans.reportserver import jobs as reportserver
from tenantlens.plans.servers import jobs as servers
from tenantlens.plans.sharing import jobs as sharing
from tenantlens.plans.tenant import jobs as tenant
from tenantlens.session import API_HOST_SETTING, build_session
from tenantlens.sources.outputs import OutputFolder
from tenantlens.streaming import jobs as streaming

_JOB_MODULES = (
    api,
    directory,
    activity,
    tenant,
    reportserver,
    refreshes,
    servers,
    sharing,
    overview,
)

# Required on the CLI: a scheduled job using the defaults would always report on the same period.
_PERIOD_PARAMETERS = ("as_of", "end_date", "quarter")

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: job
    for module in (*_JOB_MODULES, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the arguments, run the selected job, and preview or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenantlens").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    if host := options.pop("api_host"):
        spark.conf.set(API_HOST_SETTING, host)
    command = options.pop("command")
    if command == "unused":
        for folder in OutputFolder(spark, options["out_dir"]).unused_folders():
            print(folder)
        return

    output_path = options.pop("save_as")
    preview_rows = options.pop("preview")
    result_df = jobs[command](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif preview_rows:
        result_df.show(preview_rows, truncate=60)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus the ``unused`` maintenance command."""
    parser = argparse.ArgumentParser(prog="tenantlens", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--api-host", help="scheme and host of the API whose calls are logged"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
        job_parser.add_argument(
            "--save-as", help="write the result to this new Parquet folder"
        )
        job_parser.add_argument(
            "--preview", type=int, default=20, help="rows to print otherwise"
        )

    unused_parser = subparsers.add_parser(
        "unused", help="List the folders that no output needs any more."
    )
    unused_parser.add_argument("--out-dir", required=True)
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` keyword arguments from a job parameter's annotation and default."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = (
            member for member in typing.get_args(param_type) if member is not NoneType
        )
    required = (
        parameter.default is parameter.empty or parameter.name in _PERIOD_PARAMETERS
    )
    kwargs = {"required": required, "default": argparse.SUPPRESS}
    if isinstance(parameter.default, str | int | float) and not required:
        kwargs["help"] = f"default: {parameter.default}"
    if param_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(param_type) is Sequence:
        (param_type,), kwargs["nargs"] = typing.get_args(param_type), "+"
    if dataclasses.is_dataclass(param_type):
        field_names = ", ".join(field.name for field in dataclasses.fields(param_type))
        kwargs["help"] = f"a JSON object of {field_names}"
        return kwargs | {"type": lambda text: param_type(**json.loads(text))}
    return kwargs | {
        "type": (
            param_type.fromisoformat if param_type in (date, datetime) else param_type
        )
    }
