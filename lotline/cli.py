"""Run any job from the command line: ``python -m lotline JOB DATA_DIR``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from lotline import plans, streaming
from lotline.session import SHARED_FOLDER_SETTING, build_session


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None,
    known: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the selected job, then write its result or show the first rows."""
    known = known or jobs()
    parser = _build_parser(known)
    args = parser.parse_args(argv)
    job, job_params = known[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data_dir, **job_params)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(
        args.master, {SHARED_FOLDER_SETTING: args.shared_dir} if args.shared_dir else {}
    )
    result = job(spark, args.data_dir, **job_params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser(known: dict[str, Callable]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(known.items())
    )
    parser = argparse.ArgumentParser(
        prog="lotline",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=sorted(known), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result as Parquet to this new folder",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or Spark's defaults name it",
    )
    parser.add_argument(
        "--shared-dir",
        metavar="PATH",
        help=f"use this folder as {SHARED_FOLDER_SETTING}",
    )
    return parser


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
