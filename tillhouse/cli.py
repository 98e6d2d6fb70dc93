"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.graphs import jobs as graph_jobs
from tillhouse.incremental import jobs as incremental_jobs
from tillhouse.ingest import jobs as ingest_jobs
from tillhouse.learning import jobs as learning_jobs
from tillhouse.models import jobs as model_jobs
from tillhouse.plans import jobs as plan_jobs
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.update import update_warehouse
from tillhouse.quality import jobs as quality_jobs
from tillhouse.reports import jobs as report_jobs
from tillhouse.session import create_session
from tillhouse.streaming import jobs as streaming_jobs

JOB_MODULES = (
    ingest_jobs,
    model_jobs,
    plan_jobs,
    incremental_jobs,
    quality_jobs,
    report_jobs,
    graph_jobs,
    learning_jobs,
    streaming_jobs,
)
MAX_DISPLAY_ROWS = 50

Job = Callable[..., DataFrame | StreamingQuery]


def get_all_jobs() -> dict[str, Job]:
    """Return both warehouse pipelines and the public functions of every `jobs` module, by name."""
    pipelines = {
        "build_warehouse": build_warehouse,
        "update_warehouse": update_warehouse,
    }
    return pipelines | discover_jobs(*JOB_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    result = job(create_session(f"tillhouse {job.__name__}"), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as an option if it is boolean or has a default, else as a positional."""
    annotation = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = (typing.get_args(annotation) or [annotation])[0]
    kwargs = {
        "type": {date: _day, datetime: _moment}.get(value_type, value_type),
        "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
    }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        default = parameter.default
        parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)


def _moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _day(text: str) -> date:
    return (
        datetime.now(UTC).date()
        if text in ("now", "today")
        else date.fromisoformat(text)
    )
