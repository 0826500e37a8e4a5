"""List the warehouse's jobs, or run one of them on a folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from cratehouse.session import build_session

_PACKAGES = ("sources", "plans", "reports", "analytics", "models", "streaming")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions taking ``(spark, data_dir, ...)``, keyed by job name, e.g. ``reports.sales_trend``."""
    registry = {}
    for package in _PACKAGES:
        for module_info in iter_modules(
            import_module(f"cratehouse.{package}").__path__
        ):
            module = import_module(f"cratehouse.{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_local_public and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    registry[f"{package}.{name.removeprefix('run_')}"] = function
    return registry


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    registry = jobs()
    parser = ArgumentParser(prog="cratehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=registry, metavar="job", help="a name that `list` shows"
    )
    run_parser.add_argument(
        "data_dir",
        help="folder of inputs or staged tables; for reports, also a loaded warehouse",
    )
    run_parser.add_argument(
        "--output-dir",
        help="folder for the tables that the job writes or keeps up to date",
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="finish a warehouse load that stopped"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show when the result is not saved"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, function in registry.items():
            print(f"{name:<40} {inspect.getdoc(function).splitlines()[0]}")
        return

    job = registry[args.job]
    job_kwargs = {
        name: value
        for name in ("output_dir", "resume")
        if (value := getattr(args, name))
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    try:
        inspect.signature(job).bind("spark", args.data_dir, **job_kwargs)
    except TypeError:
        parser.error(f"{args.job} needs the warehouse as --output-dir")
    result = job(build_session(), args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)
