"""Run any job from the command line. A job's options are the parameters of its function."""

import argparse
import inspect
import logging
import time
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reelrank.plans import (
    collaborative,
    content,
    evaluation,
    housekeeping,
    loading,
    merging,
    pages,
    rebuild,
    retraining,
    reviews,
    scoring,
    statistics,
    updating,
    views,
)
from reelrank.session import build_session
from reelrank.streaming import jobs as streams

JOB_MODULES = (
    loading,
    merging,
    rebuild,
    housekeeping,
    updating,
    statistics,
    content,
    collaborative,
    retraining,
    scoring,
    evaluation,
    reviews,
    pages,
    views,
    streams,
)


def discover_jobs(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` that take ``spark`` first and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in discover_jobs(modules).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=statistics.PREVIEW_ROWS,
            help="rows of the result to print",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> None:
    """Run the job named in ``argv``, optionally write and show its result, and log the elapsed time."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    preview_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = build_session(f"reelrank {job_name}", dict(options.pop("conf")))
    start_time = time.perf_counter()
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if preview_rows:
        result_df.show(preview_rows, truncate=80)
    logging.getLogger(__name__).info(
        "%s took %.1f s", job_name, time.perf_counter() - start_time
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    required = parameter.default is inspect.Parameter.empty
    options = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    annotation = parameter.annotation
    origin = typing.get_origin(parameter.annotation)
    if annotation is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if origin is Sequence:
        return {**options, "type": typing.get_args(annotation)[0], "nargs": "+"}
    return {
        **options,
        "type": (
            typing.get_args(annotation)[0] if origin is types.UnionType else annotation
        ),
    }
