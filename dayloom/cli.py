"""Command-line interface for listing and running jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from dayloom import plans, streaming
from dayloom.session import build_session, create_local_session
from dayloom.sources.stages import store

Job = Callable[..., DataFrame]


def _is_job(func: Job) -> bool:
    """Return whether the function is public and its required parameters are exactly ``spark`` and ``data_dir``."""
    parameters = inspect.signature(func).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "data_dir"] and not func.__name__.startswith("_")


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and _is_job(func)
    }


def find_jobs() -> dict[str, Job]:
    """Discover all of the study's batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dayloom", description="Daily features and forecasts from event logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what each does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name from the list"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out",
        help="folder for what the job stores, and for its returned table, as 'result'",
    )
    run_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the CLI with the given ``jobs``, defaulting to the study's jobs."""
    jobs = jobs or find_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return

    job = jobs[args.job]
    out_dir_param = inspect.signature(job).parameters.get("out_dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dayloom").setLevel(logging.INFO)
    spark = create_local_session(args.local) if args.local else build_session()
    result = job(spark, args.data, **({"out_dir": args.out} if out_dir_param else {}))
    if args.out:
        result = store(result, f"{args.out}/result")
    result.show(args.show, truncate=40)
