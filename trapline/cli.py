"""Command-line interface: ``python -m trapline JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with options generated from its function signature.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import signal
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from trapline import plans, streaming
from trapline.session import build_session, working_tables

Job = Callable[..., DataFrame]

ARGUMENT_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


def discover_jobs(*modules: types.ModuleType) -> dict[str, Job]:
    """Find public functions that take a SparkSession and a directory and return a DataFrame, excluding ``read_*``."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            first, second, *_ = [*signature.parameters, "", ""]
            is_job = (
                first == "spark"
                and second.endswith("_dir")
                and signature.return_annotation == "DataFrame"
            )
            if is_job and not name.startswith(("_", "read_")):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def get_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    module_iters = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return discover_jobs(
        *(
            importlib.import_module(info.name)
            for module_iter in module_iters
            for info in module_iter
        )
    )


def _get_job_parameters(job: Job) -> list[tuple[inspect.Parameter, type]]:
    """Return the job's parameters after ``spark``, with their types.

    This is the only place where ``now`` defaults to the wall-clock time.
    """
    hints = typing.get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        (p.replace(default=datetime.now(UTC)) if p.name == "now" else p, hints[p.name])
        for p in parameters
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    """Add a CLI option, or one per field for a dataclass. Unsupported types, such as scorers, are skipped."""
    flag = f"--{name.replace('_', '-')}"
    required = default is inspect.Parameter.empty
    common = dict(
        default=argparse.SUPPRESS,
        required=required,
        help=None if required else f"default: {default}",
    )
    if dataclasses.is_dataclass(default):
        for field, field_type in typing.get_type_hints(arg_type).items():
            _add_option(parser, f"{name}_{field}", field_type, getattr(default, field))
    elif isinstance(arg_type, types.UnionType):
        _add_option(parser, name, typing.get_args(arg_type)[0], default)
    elif arg_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **common)
    elif arg_type in ARGUMENT_PARSERS:
        parser.add_argument(
            flag,
            type=ARGUMENT_PARSERS[arg_type],
            metavar=arg_type.__name__.upper(),
            **common,
        )
    elif typing.get_origin(arg_type) in (Sequence, tuple):
        item_type = typing.get_args(arg_type)[0]
        parser.add_argument(
            flag,
            type=ARGUMENT_PARSERS[item_type],
            nargs="+",
            metavar=item_type.__name__.upper(),
            **common,
        )


def _value(name: str, default: object, overrides: dict) -> object:
    if dataclasses.is_dataclass(default):
        fields = (field.name for field in dataclasses.fields(default))
        return dataclasses.replace(
            default,
            **{
                f: _value(f"{name}_{f}", getattr(default, f), overrides) for f in fields
            },
        )
    return overrides.get(name, default)


def parse_job_args(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> tuple[Job, dict, argparse.Namespace]:
    """Parse the command line into the selected job, its keyword arguments, and the options to show and save output."""
    parser = argparse.ArgumentParser(
        prog="trapline", description="Greyhound betting markets on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter, arg_type in _get_job_parameters(job):
            if (
                parameter.default is parameter.empty
                and parameter.kind is not parameter.KEYWORD_ONLY
            ):
                subparser.add_argument(parameter.name)
            else:
                _add_option(subparser, parameter.name, arg_type, parameter.default)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
    options = parser.parse_args(argv)
    job_kwargs = {
        p.name: _value(p.name, p.default, vars(options))
        for p, _ in _get_job_parameters(options.job)
    }
    return options.job, job_kwargs, options


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``offered``, which defaults to all jobs in the ``plans`` and ``streaming`` packages."""
    job, job_kwargs, options = parse_job_args(argv, offered)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trapline").setLevel(logging.INFO)
    spark = build_session()
    # Handle SIGTERM like Ctrl+C so that streaming queries shut down gracefully.
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    with working_tables(spark):
        try:
            result_df = job(spark, **job_kwargs)
        except (ValueError, LookupError, FileNotFoundError) as exc:
            raise SystemExit(f"trapline: {exc}") from exc
        except KeyboardInterrupt:
            raise SystemExit("trapline: stopped") from None
        if options.save:
            result_df.write.parquet(options.save)
            result_df = spark.read.parquet(options.save)
        result_df.show(options.show, truncate=60)
