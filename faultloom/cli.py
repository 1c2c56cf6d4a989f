"""Command-line interface for listing jobs and running one on a data directory."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace

from faultloom.plans import (
    cleaning,
    evaluation,
    explanation,
    features,
    intake,
    lifecycle,
    monitoring,
    profiling,
    sampling,
    scoring,
    training,
)
from faultloom.runtime import build_session
from faultloom.sources.store import OutputFolder
from faultloom.streaming import monitoring as monitoring_streams
from faultloom.streaming import rollout
from faultloom.streaming import scoring as scoring_streams

JOB_MODULES = (
    profiling,
    cleaning,
    features,
    sampling,
    training,
    lifecycle,
    evaluation,
    scoring,
    intake,
    explanation,
    monitoring,
    scoring_streams,
    monitoring_streams,
    rollout,
)


def jobs() -> dict[str, Callable]:
    """Return the public job functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_job_options(job: Callable, settings: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into keyword arguments. Values are parsed as JSON, falling back to plain strings."""
    parameters = inspect.signature(job).parameters
    options = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in list(parameters)[2:]:
            raise ValueError(f"{job.__name__} has no option {name!r}.")
        try:
            value = json.loads(raw_value)
        except ValueError:
            value = raw_value
        default = parameters[name].default
        options[name] = replace(default, **value) if is_dataclass(default) else value
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    available_jobs = jobs()
    summaries = (
        f"  {name}: {job.__doc__.splitlines()[0]}"
        for name, job in available_jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="faultloom",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available_jobs, metavar="job")
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", help="the folder for the result and the job's other outputs"
    )
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="an option"
    )
    args = parser.parse_args(argv)

    job = available_jobs[args.job]
    try:
        options = parse_job_options(job, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        options.setdefault("output_dir", args.output)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("faultloom").setLevel(logging.INFO)
    spark = build_session(f"faultloom {args.job}")
    result = job(spark, args.data_dir, **options)
    if args.output:
        table = OutputFolder(spark, args.output).table(args.job)
        table.replace(result)
        result = table.read()
    result.show()
